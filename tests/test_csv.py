"""Tests for CSV parsing and Markdown rendering. The malformed files are synthetic."""

import gzip
import random
import re

import pytest

from ontoprobe import csv_to_markdown
from ontoprobe.jobs.csv_folder import combine_audit_csvs, report_csv_folder
from ontoprobe.operators.audit import AUDIT_COLUMNS
from ontoprobe.operators.audit_records import REQUIRED_COLUMNS, parse_audit_records
from ontoprobe.plans import stages
from ontoprobe.plans.csv_files import scan_csv_columns
from ontoprobe.sinks.markdown import render_markdown_from_scan, render_markdown
from ontoprobe.sources import csv_tables, folders
from ontoprobe.sources.tables import read_table
from tests.support import csv_rules
from tests.support.compare import to_multiset
from tests.support.files import read_part_files, write_files
from tests.support.plans import executed_plans
from tests.support.tables import START_TIME, read_rows, write_tables


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rng = random.Random(2)
    cells = [
        "",
        "",
        '""',
        "1",
        "-2",
        "+3.50",
        "4.",
        "TRUE",
        "false",
        " ",
        " a|b ",
        '"x,\r\ny"',
        '""""',
        '"5"',
        chr(0x1F600),
        *"NA -nan Null 007 -0 1234565 12345.25 0.1234565 0.00001 999999.5 123456789012345678901234567890".split(),
    ]

    def generate_csv() -> str:
        columns = [rng.sample(cells, 2) for _ in range(rng.randint(1, 3))]
        lines = [",".join(map(rng.choice, columns)) for _ in range(rng.randrange(4))]
        characters = list(
            rng.choice(["", chr(0xFEFF), "\n"])
            + rng.choice(["\n", "\r\n", "\r", "\n\n"]).join(lines)
        )
        characters.insert(
            rng.randint(0, len(characters)), rng.choice(["", "", "", "\n", ",", '"'])
        )
        return "".join(characters)

    sample_texts = [row["csv_text"] for row in read_rows(sample_dir, "csv_files")]
    return dict(
        enumerate(
            [
                *sample_texts,
                *(generate_csv() for _ in range(1500)),
                f'a\n"{"long" * 100_000}"',
            ]
        )
    )


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("csv"),
        csv_files=[(n, "", text) for n, text in texts.items()],
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return csv_tables.parse_csv(read_table(spark, data_dir, "csv_files"))


def test_profiles_columns_and_reports_unreadable_files(
    spark, data_dir, texts, tmp_path
):
    expected = [
        (
            csv_id,
            column_no,
            name,
            csv_rules.column_type(cells),
            len(cells),
            cells.count(""),
        )
        for csv_id, text in texts.items()
        for column_no, (name, *cells) in enumerate(
            zip(*csv_rules.records(text) or []), start=1
        )
    ]
    assert to_multiset(scan_csv_columns(spark, data_dir, str(tmp_path))) == to_multiset(
        expected
    )
    unreadable = dict(spark.read.parquet(str(tmp_path)).collect())
    assert unreadable.keys() == {
        csv_id for csv_id, text in texts.items() if not csv_rules.records(text)
    }
    assert len(set(unreadable.values())) == 3


def test_markdown_matches_reference(tables, texts):
    expected = [
        (n, *line)
        for n, text in texts.items()
        for line in enumerate(csv_rules.reference_markdown(text), start=1)
    ]
    assert to_multiset(render_markdown(tables)) == to_multiset(expected)


def test_parse_audit_records(tables, texts):
    expected = []
    for csv_id, text in texts.items():
        header, *rows = csv_rules.records(text) or [[]]
        for record_no, cells in enumerate(
            rows if set(REQUIRED_COLUMNS) <= set(header) else [], start=1
        ):
            row = {
                name: name in header and cells[header.index(name)] or None
                for name in AUDIT_COLUMNS
            }
            row["parsed_successfully"] = {"true": True, "false": False}.get(
                (row["parsed_successfully"] or "").lower()
            )
            row["triple_count"] = (
                int(row["triple_count"])
                if re.fullmatch("[0-9]{1,18}", row["triple_count"] or "")
                else None
            )
            expected.append(
                (
                    csv_id,
                    record_no,
                    *row.values(),
                    all(row[name] is not None for name in REQUIRED_COLUMNS),
                )
            )
    assert to_multiset(parse_audit_records(tables).drop("cells")) == to_multiset(
        expected
    )


def test_split_reads_match_whole_file_reads(spark, texts, tmp_path, monkeypatch):
    files = {
        str(n): text for n, text in texts.items() if n < 400 and len(text) < 20_000
    }
    files |= {
        "latin": b"a\n\xe9\n" * 5,
        "blank": "\n" * 9,
        "_late": "\r\n" * 9 + "a\r1\r2",
    }
    files["a.csv.gz"] = gzip.compress(b"a\n1")
    folder = write_files(tmp_path, files)
    unsplit_tables = csv_tables.read_csv_files(spark, folder)
    monkeypatch.setattr(folders, "SPLIT_BYTES", 5)
    split_tables = csv_tables.read_csv_files(spark, folder)
    for attr in ("readable", "unreadable", "readable_records"):
        assert to_multiset(getattr(split_tables, attr)) == to_multiset(
            getattr(unsplit_tables, attr)
        )
    assert to_multiset(split_tables.records.filter("csv_id = '_late'")) == to_multiset(
        [("_late", 1, ["1"]), ("_late", 2, ["2"])]
    )


def test_large_csv_is_parsed_in_linear_time(spark):
    # Copying this text once per record would move nine terabytes.
    csv_df = spark.range(1).selectExpr(
        "id AS csv_id",
        "repeat(repeat('a', 99 + int(id)) || char(10), 300000) AS csv_text",
    )
    assert csv_tables.parse_csv(csv_df).readable.first().record_count == 299_999


def test_report_layout(spark, tmp_path):
    write_files(tmp_path, {"in.csv": "name,ok,n\r\nalpha beta,TRUE,12\r\n,false,\r\n"})
    csv_to_markdown(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "report.md"), single_file=True
    )
    assert (tmp_path / "report.md").read_text() == (
        "| name       | ok    |   n |\n"
        "|:-----------|:------|----:|\n"
        "| alpha beta | True  |  12 |\n"
        "| nan        | False | nan |\n"
    )


def test_report_preserves_record_order_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 700)
    records = [f'{n},"line\n{n / 7}",{n / 8}\n' for n in range(300)]
    header = "n,text,eighths\n"
    parts = {
        "part-9": header + "".join(records[:200]),
        "part-10": header + "".join(records[200:]),
        "part-8": header,
    }
    folder = write_files(tmp_path / "in", parts | {"_SUCCESS": ""})
    write_files(tmp_path, {"report.md": "from an earlier run"})
    csv_to_markdown(spark, folder, str(tmp_path / "report.md"), single_file=True)
    assert (
        tmp_path / "report.md"
    ).read_text().splitlines() == csv_rules.reference_markdown(
        header + "".join(records)
    )

    lines_df = render_markdown_from_scan(
        csv_tables.scan_rows(folders.list_folder(spark, folder), in_order=True)
    )
    post_scan_plan, _ = (
        lines_df._jdf.queryExecution().executedPlan().toString().split("MapInArrow")
    )
    assert "Exchange" not in post_scan_plan


@pytest.mark.parametrize("parts", [{"a": 'h\n"'}, {"a": "h\n1", "b": "other\n2"}, {}])
def test_report_requires_exactly_one_readable_table(spark, tmp_path, parts):
    with pytest.raises(ValueError):
        csv_to_markdown(
            spark, write_files(tmp_path / "in", parts), str(tmp_path / "report")
        )


def test_report_csv_folder_writes_one_ordered_report_per_file(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = {
        name: "n\n" + "\n".join(map(str, range(size)))
        for name, size in (("a.csv", 700), ("b.csv", 0), ("c.csv", 90))
    }
    report_csv_folder(
        spark, write_files(tmp_path / "old", {"gone.csv": "x"}), str(tmp_path / "out")
    )
    folder = write_files(
        tmp_path / "in", files | {"empty.csv": "", "sub dir/latin+1.csv": b"\xe9"}
    )
    reports = report_csv_folder(spark, folder, str(tmp_path / "out"))
    lines_by_partition = {
        path.name: "".join(read_part_files(path)).splitlines()
        for path in (tmp_path / "out/reports").glob("csv_id=*")
    }
    assert lines_by_partition == {
        f"csv_id={name}": csv_rules.reference_markdown(text)
        for name, text in files.items()
    }
    assert dict(reports.unreadable.collect()) == {
        "empty.csv": "there is no header",
        "sub dir/latin+1.csv": "the text is not UTF-8",
    }


def test_combine_audit_csvs_quarantines_invalid_records_and_skips_invalid_files(
    spark, tmp_path
):
    audit_csv = (
        "triple_count,extra,iri,iri,accept_header,http_status,parsed_successfully\n"
    )
    audit_csv += "3,x,a,b,text/n3,200,TRUE\n" * 2 + "many,x,a,b,text/n3,200,True\n"
    folder = write_files(
        tmp_path / "in",
        {"audit.csv": audit_csv, "other.csv": "iri,http_status\n", "cut.csv": '"'},
    )
    for _ in range(2):
        combined = combine_audit_csvs(spark, folder, str(tmp_path / "out"))
    row = ("a", "text/n3", "200", None, None, True, None, None, 3, None)
    assert to_multiset(combined.valid) == to_multiset(
        [("audit.csv", 1, *row), ("audit.csv", 2, *row)]
    )
    assert to_multiset(
        combined.quarantine.selectExpr("record_no", "cells[0]")
    ) == to_multiset([(3, "many")])
    assert dict(combined.skipped.collect()) == {
        "other.csv": "no column accept_header, parsed_successfully, triple_count",
        "cut.csv": "a quote is misplaced or not closed",
    }


def test_csv_to_markdown_stages(spark, tmp_path):
    text = 'id,size,note\r\n+07,1234567,"a,\nb"\r\n8,NA\r\n'
    data_dir = write_tables(
        tmp_path, csv_files=[(1, "a.csv", text), (2, "cut.csv", 'a\n"')]
    )
    assert to_multiset(stages.scan_csv(spark, data_dir)) == to_multiset(
        [(1, 1, ["+07", "1234567", "a,\nb"]), (1, 2, ["8", "NA"])]
    )
    assert to_multiset(stages.column_widths(spark, data_dir)) == to_multiset(
        [
            (1, 1, "id", "integer", 4, True),
            (1, 2, "size", "integer", 11, True),
            (1, 3, "note", "text", 6, False),
        ]
    )
    expected_lines = [
        "|   id |        size | note   |",
        "|-----:|------------:|:-------|",
        "|    7 | 1.23457e+06 | a, b   |",
        "|    8 |         nan | nan    |",
    ]
    lines_df = stages.write_markdown(spark, data_dir, str(tmp_path / "out"))
    assert to_multiset(lines_df) == to_multiset(
        (1, *line) for line in enumerate(expected_lines, start=1)
    )
    assert (
        "".join(read_part_files(tmp_path / "out/csv_id=1")).splitlines()
        == expected_lines
    )


def test_union_of_logged_and_uploaded_audits_keeps_duplicates(spark, tmp_path):
    logged_row = (
        "a",
        "text/n3",
        "404",
        "b",
        "text/html",
        False,
        None,
        None,
        0,
        "HTTP 404",
    )
    uploaded_row = ("c", "text/n3", "200", None, None, True, None, None, 3, None)
    text = (
        ",".join(REQUIRED_COLUMNS)
        + "\nc,text/n3,200,TRUE,3" * 2
        + "\nc,text/n3,200,maybe,3"
    )
    data_dir = write_tables(
        tmp_path,
        audit_log=[(1, 1, START_TIME, *logged_row)] * 2,
        csv_files=[(1, "a.csv", text)],
    )
    assert to_multiset(stages.union_audits(spark, data_dir)) == {
        logged_row: 2,
        uploaded_row: 2,
    }


def test_wide_cells_are_padded_without_lpad_or_rpad(spark):
    text = f'name,n\n{"é" * 5000},1\n"ü\r\nb",1234\n'
    tables = csv_tables.parse_csv(
        spark.createDataFrame([(1, text)], "csv_id BIGINT, csv_text STRING")
    )
    with executed_plans(spark) as plans:
        lines = {
            row.line_no: row.line_text for row in render_markdown(tables).collect()
        }
    assert (lines[3], lines[4]) == (
        f"| {'é' * 5000} |    1 |",
        f"| {'ü b':<5000} | 1234 |",
    )
    assert plans and not any(re.search(r"\b[lr]pad\(", plan) for plan in plans)


def test_cell_type_is_inferred_once(spark):
    text = "n,ok\n1.50,tRUE\nNA,"
    tables = csv_tables.parse_csv(
        spark.createDataFrame([(1, text)], "csv_id BIGINT, csv_text STRING")
    )
    with executed_plans(spark) as plans:
        lines = {
            row.line_no: row.line_text for row in render_markdown(tables).collect()
        }
    assert (lines[3], lines[4]) == ("| 1.5 | True |", "| nan | nan  |")
    plan_lines = [line for plan in plans for line in plan.splitlines()]
    assert (
        max(line.count(csv_tables.TYPE_PATTERNS["decimal"]) for line in plan_lines) == 1
    )
    assert not any(
        "initcap" in line or line.startswith("Condition") and "transform(" in line
        for line in plan_lines
    )


def test_type_inference_and_formatting_edge_cases(spark):
    integers = [
        "0",
        "00",
        "07",
        "1",
        "10",
        "99999",
        "100000",
        "999999",
        "1000000",
        "1234567",
    ]
    fractions = [
        "",
        ".",
        ".0",
        ".000000000",
        ".5",
        ".50",
        ".05",
        ".0001",
        ".00001",
        ".000123456",
        ".0001234567",
    ]
    fractions += [".12345", ".123456", ".1234560", ".9999995"]
    cells = [
        sign + integer + fraction
        for sign in ("", "-", "+")
        for integer in integers
        for fraction in fractions
    ]
    cells += [
        "+",
        "-",
        ".5",
        "/1",
        ":",
        "1:",
        "1.2.3",
        "1e3",
        " 1",
        "٣",
        "tRuE",
        "FALSE",
        "falſe",
        "truee",
        "t",
        "",
    ]
    texts = dict(
        enumerate(
            f"a,b\n{cell},\n{extra_row}"
            for cell in cells
            for extra_row in ("", ",x", f'"{cell}",","')
        )
    )
    tables = csv_tables.parse_csv(
        spark.createDataFrame(list(texts.items()), "csv_id BIGINT, csv_text STRING")
    )
    expected = [
        (n, *line)
        for n, text in texts.items()
        for line in enumerate(csv_rules.reference_markdown(text), start=1)
    ]
    assert to_multiset(render_markdown(tables)) == to_multiset(expected)


def test_handles_null_empty_and_duplicate_inputs(spark):
    rows = [(1, "n\n07"), (1, "n\n07"), (2, None), (3, ""), (None, "n\n1")]
    tables = csv_tables.parse_csv(
        spark.createDataFrame(rows, "csv_id BIGINT, csv_text STRING")
    )
    header_lines = [
        (csv_id, *line)
        for csv_id in (1, None)
        for line in ((1, "|   n |"), (2, "|----:|"))
    ]
    assert to_multiset(render_markdown(tables)) == to_multiset(
        header_lines + [(1, 3, "|   7 |")] * 2
    )
    assert dict(tables.unreadable.collect()) == {
        2: "the text is not UTF-8",
        3: "there is no header",
    }
