"""End-to-end tests for file-based jobs. The malformed inputs are synthetic."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, expr, substring_index

from ontoprobe import audit_and_report, recorded_auditor
from ontoprobe.cli import main
from ontoprobe.jobs.rdf_folder import ingest_folder, load_dumps
from ontoprobe.operators.audit import AUDIT_COLUMNS, AUDIT_SCHEMA, LEGACY_UNKNOWN_FORMAT
from ontoprobe.sinks.audit_csv import read_audit_csv, write_audit_csv
from ontoprobe.sinks.output import write_table
from ontoprobe.sources import folders
from ontoprobe.sources.tables import read_table
from ontoprobe.sources.text_files import read_numbered_lines
from ontoprobe.vocabulary import ACCEPT_HEADERS
from tests.support import csv_rules, web
from tests.support.compare import to_multiset
from tests.support.files import read_part_files, write_files
from tests.support.tables import frame, read_rows, write_tables
from tests.support.web import HEADER, HOST, VERSIONS


def csv_records(folder) -> list[list[str]]:
    parts = [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_files(folder)
    ]
    assert parts and all(part[0] == list(AUDIT_COLUMNS) for part in parts)
    return [record for part in parts for record in part[1:]]


@pytest.fixture
def many_parts(configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, many_parts):
    lines = [f'"{n}, x' if n % 7 else "" for n in range(1, 1500)]
    parts = {
        "part-9": "\r\n".join(lines[:1000]),
        "part-10": lines[1000] + "\n",
        "part-11": "",
        "part-12": "\n".join(lines[1001:]),
    }
    assert to_multiset(
        read_numbered_lines(spark, write_files(tmp_path, parts))
    ) == to_multiset(enumerate(lines, start=1))


@pytest.mark.parametrize("part_lines", [1, 2, 5])
def test_strips_only_leading_bom_regardless_of_part_boundaries(
    spark, tmp_path, part_lines
):
    lines = ["\ufeffa:1", "\ufeffa:2", "\ufeff", "a:4", "\ufeff\ufeffa:5"]
    parts = {
        f"part {start}+%": "\n".join(lines[start : start + part_lines]) + "\n"
        for start in range(0, 5, part_lines)
    }
    assert to_multiset(
        read_numbered_lines(spark, write_files(tmp_path, parts))
    ) == to_multiset(enumerate(["a:1", *lines[1:]], 1))


@pytest.mark.parametrize(
    "name",
    ["_iris.txt", ".iris", "iris[1].txt", "{a,b}*?.csv", "a:b 100%.txt", "_SUCCESS"],
)
def test_reads_iri_list_with_special_file_name(spark, tmp_path, name):
    write_files(tmp_path, {name: b"a:1\r\n\ra:\xff", "iris1.txt": "another list"})
    assert to_multiset(read_numbered_lines(spark, str(tmp_path / name))) == to_multiset(
        [(1, "a:1"), (2, ""), (3, "a:\ufffd")]
    )


def test_reads_all_part_files_and_skips_metadata_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 7)
    parts = {
        ".a": "1\n2",
        "_b.txt": "3\n",
        "_c/d[1]": "4",
        "e.gz": gzip.compress(b"5\r\n" * 20),
    }
    folder = write_files(
        tmp_path / "_list",
        parts | {"_SUCCESS": "{}", "._b.txt.crc": "x", "_temporary/0/part": "x"},
    )
    assert to_multiset(read_numbered_lines(spark, folder)) == to_multiset(
        enumerate("1234" + "5" * 20, start=1)
    )


@pytest.mark.parametrize("name", ["_iris.txt", ".iris"])
def test_hidden_input_file_yields_five_records_per_iri(spark, tmp_path, name):
    write_files(tmp_path, {name: "a:1\n\na:2\na:1"})
    audit_and_report(
        spark,
        *(str(tmp_path / path) for path in (name, "csv", "report")),
        web.unreachable_auditor,
    )
    expected = [
        [iri, accept] for iri in ("a:1", "a:2", "a:1") for accept in ACCEPT_HEADERS
    ]
    assert [record[:2] for record in csv_records(tmp_path / "csv")] == expected
    assert "".join(read_part_files(tmp_path / "report")).count("\n") == 2 + len(
        expected
    )


@pytest.mark.parametrize(
    "name, error", [("absent.txt", FileNotFoundError), ("cut.txt.gz", ValueError)]
)
def test_unreadable_input_preserves_previous_output(spark, tmp_path, name, error):
    write_files(
        tmp_path,
        {"cut.txt.gz": gzip.compress(b"a:1\n" * 50)[:-4], "csv/part-0.csv": "earlier"},
    )
    with pytest.raises(error):
        audit_and_report(
            spark,
            *(str(tmp_path / path) for path in (name, "csv", "report")),
            web.unreachable_auditor,
        )
    assert read_part_files(tmp_path / "csv") == ["earlier"]


def test_audit_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"q"',
        '""',
        " pad ",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\r",
        "back\\",
        '\\"',
        "#c",
        "\xe9\0z",
        "nan",
        "",
        None,
    ]
    rows = [
        (n, text, "text/n3", "200", text, None, n % 2 == 0, None, None, n, text, None)
        for n, text in enumerate(texts)
    ]
    write_audit_csv(frame(spark, AUDIT_SCHEMA, rows[::-1]), str(tmp_path))
    expected_records = [
        ["" if cell is None else str(cell) for cell in row[1:-1]] for row in rows
    ]
    assert csv_records(tmp_path) == expected_records
    expected_rows = [
        (n, *(cell or None for cell in record))
        for n, record in enumerate(expected_records, start=1)
    ]
    assert to_multiset(read_audit_csv(spark, str(tmp_path))) == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize(
    "paths", [["slow", "good", "broken", 'a,"b"|', "good"] * 4, []]
)
def test_audit_and_report(spark, tmp_path, configure, paths):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_files(
        tmp_path, {"list.txt": "".join(f" {HOST}{path}\r\n\n" for path in paths)}
    )
    write_files(tmp_path / "csv", {"part-00099.csv": "from an earlier run"})
    auditor = recorded_auditor(frame(spark, "exchanges", web.exchanges()))
    audit_and_report(
        spark,
        *(str(tmp_path / name) for name in ("list.txt", "csv", "report")),
        auditor,
    )

    records = csv_records(tmp_path / "csv")
    assert [record[:2] for record in records] == [
        [HOST + path, accept] for path in paths for accept in ACCEPT_HEADERS
    ]
    broken_outcomes = {
        tuple(record[5:]) for record in records if record[0] == HOST + "broken"
    }
    assert broken_outcomes <= {
        ("False", *VERSIONS, "0", "Parse error: line 4 is not a statement")
    }
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([AUDIT_COLUMNS, *records])
    assert "".join(
        read_part_files(tmp_path / "report")
    ).splitlines() == csv_rules.reference_markdown(csv_buffer.getvalue())


@pytest.mark.parametrize("target", ["notes.txt", "."])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_ingest_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 1000)
    files = {
        "one.TTL": "_:a <p> <o>, <o> .",
        "d=1/two + 100%.nq": "_:a <a:p> <a:o> .\n_:a <a:p> <a:o> <a:g> .",
        "header.owl": web.BODIES["application/rdf+xml"],
        "empty.nt": "",
        "empty.json": "",
        "cut.nt": HEADER + "<a:s",
        "notes.txt": HEADER,
        "huge.nt": HEADER * 10,
        "_core.nt": "<a:s> <a:p> <a:o> .",
        ".hidden/a b.ttl": "<> <a:p> 1 .",
    }
    folder = write_files(tmp_path / "in put", files)
    base_iris_df = frame(
        spark, "file_path STRING, base_iri STRING", [("one.TTL", HOST)]
    )
    for _ in range(2):
        statements_df, status_df = ingest_folder(
            spark, folder, str(tmp_path / "out"), bases=base_iris_df
        )
    assert to_multiset(
        status_df.select(
            "doc_id", "message", "triple_count", "stored_statements", "current_version"
        )
    ) == to_multiset(
        [
            ("one.TTL", "Parsed", 1, 1, None),
            ("d=1/two + 100%.nq", "Parsed", 1, 2, None),
            ("header.owl", "Parsed", 3, 3, "a:2"),
            ("empty.nt", "Parsed", 0, 0, None),
            ("empty.json", "Parse error:", 0, 0, None),
            ("cut.nt", "Parse error:", 0, 0, "a:2"),
            ("notes.txt", "Unknown format", 0, 0, None),
            ("huge.nt", "Parsed", 3, 3, "a:2"),
            ("_core.nt", "Parsed", 1, 1, None),
            (".hidden/a b.ttl", "Parsed", 1, 1, None),
        ]
    )
    assert statements_df.count() == 11
    assert (
        statements_df.filter("doc_id LIKE '.hidden%'")
        .first()
        .s.endswith("/in%20put/.hidden/a%20b.ttl")
    )
    assert statements_df.filter("doc_id = 'one.TTL'").first().p == HOST + "p"
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert {row.doc_id for row in quarantine_df.collect()} == {
        "empty.json",
        "cut.nt",
        "notes.txt",
    }


def test_ingest_results_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, sample_dir
):
    files = {
        f"{row['file_id']}{Path(row['file_path']).suffix}": row["body"]
        for row in read_rows(sample_dir, "rdf_files")
        if len(row["body"]) < 20_000
    }
    turtle = """@base <http://e/> . PREFIX p: <a/> <s> p:p '''x. \n@prefix p: <no> . ''', "y. " . # z. '
        BASE <b/> @prefix p: <c/> . _:x p:BASE <o>, [ p:q 1.5 ] . p:a\\. p:p _:x .\n"""
    files |= {
        "scopes.ttl": turtle * 40,
        "late fault.ttl": turtle * 40 + "q:s",
        "mark.nt": (HEADER + "\ufeff") * 40,
    }
    files |= {
        "latin.ttl": HEADER.encode() * 40 + b"\xe9",
        "late fault.nt": HEADER.replace("\n", "\r\n") * 40 + "x",
    }
    folder = write_files(tmp_path / "in", files)
    contexts_df = read_table(spark, sample_dir, "jsonld_contexts")

    def run_ingest(split_bytes):
        monkeypatch.setattr(folders, "SPLIT_BYTES", split_bytes)
        statements_df, status_df = ingest_folder(
            spark, folder, str(tmp_path / "out"), contexts_df
        )
        masked_terms = [
            expr(f"if({term}_kind = 'bnode', NULL, {term})") for term in "so"
        ]
        bnode_counts_df = (
            statements_df.filter("s_kind = 'bnode'")
            .groupBy("doc_id")
            .agg(count_distinct("s"))
        )
        # Drop the preceding tokens quoted in Turtle errors, since that context is cut off at the split boundary.
        status_df = status_df.withColumn(
            "detail", substring_index("detail", " near ", 1)
        )
        return (
            to_multiset(status_df),
            to_multiset(statements_df.select("doc_id", "p", *masked_terms)),
            to_multiset(bnode_counts_df),
        )

    assert run_ingest(701) == run_ingest(1 << 20)


def test_load_dumps_keeps_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 13)
    sample_lines = [
        b"<a:s> <a:p> <a:o> .",
        b"# remark",
        b"",
        b"<a:s> <a:p> <a:o> <a:g> .",
        b"# \xff",
    ]
    dump = b"\xef\xbb\xbf" + b"\r\n".join(sample_lines * 100)
    files = {
        "a.nt": dump,
        "sub/b.NQUADS": dump.replace(b"\n", b""),
        "_empty.nq": "",
        "c.ntx": "x",
        "c.ttl": "x",
    }
    result = load_dumps(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert to_multiset(result.summary) == to_multiset(
        [
            ("a.nt", 100, 200, [n for n in range(1, 501) if n % 5 in (4, 0)]),
            ("sub/b.NQUADS", 200, 100, list(range(5, 501, 5))),
            ("_empty.nq", 0, 0, []),
        ]
    )
    assert {row.content for row in result.quarantine.collect()} == set(sample_lines[3:])
    assert to_multiset(result.statements.select("o", "g")) == {
        ("a:o", None): 200,
        ("a:o", "a:g"): 100,
    }


def test_cli_audit_and_plan_commands(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, exchanges=web.exchanges(), iri_lines=[(1, HOST + "page")]
    )
    write_files(tmp_path, {"list.txt": HOST + "page"})
    options = [
        "--recorded",
        f"{data_dir}/exchanges.parquet",
        "--unknown-as-error",
        "--single-file",
    ]
    main(
        [
            "audit",
            f"{tmp_path}/list.txt",
            f"{tmp_path}/audit.csv",
            "--report",
            f"{tmp_path}/audit.md",
            *options,
        ]
    )
    header, *records = csv.reader(io.StringIO((tmp_path / "audit.csv").read_text()))
    assert (tuple(header), [record[-1] for record in records]) == (
        AUDIT_COLUMNS,
        [LEGACY_UNKNOWN_FORMAT] * 5,
    )
    assert (tmp_path / "audit.md").read_text().count("\n") == 7

    main(["plan", "traffic.iri_list_check", data_dir, f"{tmp_path}/checked"])
    assert spark.read.parquet(f"{tmp_path}/checked").first().host == "example.org"
    with pytest.raises(SystemExit, match="no plan"):
        main(["plan", "traffic.nothing", data_dir, f"{tmp_path}/none"])
