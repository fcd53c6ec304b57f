"""Tests for per-host reports and the N-Quads export. All hosts and statements are synthetic."""

import csv
from datetime import timedelta

import pytest

from ontoprobe.jobs.host_reports import RETIRED_NOTICE
from ontoprobe.operators.audit import AUDIT_COLUMNS
from ontoprobe.plans.publishing import export_nquads_dump, publish_host_reports
from ontoprobe.vocabulary import XSD
from tests.support import csv_rules
from tests.support.compare import to_multiset
from tests.support.files import read_part_files, write_files
from tests.support.tables import START_TIME, write_tables


def make_log_entry(entry_id, iri, accept="text/n3", hours=0, message="Parsed"):
    return (
        entry_id,
        1,
        START_TIME + timedelta(hours=hours),
        iri,
        accept,
        "200",
        None,
        None,
        True,
        "1.50",
        None,
        7,
        message,
    )


def test_writes_csv_and_markdown_report_per_host(spark, tmp_path):
    max_length_host = "h" * 240
    log_entries = [
        make_log_entry(9, "http://A.example/x", message="older"),
        make_log_entry(1, "http://A.example/x", hours=1, message="tied"),
        *[make_log_entry(2, "http://A.example/x", hours=1, message=' two\r\n"lines", ')]
        * 2,
        make_log_entry(3, "http://A.example/x", "a/other"),
        make_log_entry(4, "http://A.example/x", "text/turtle"),
        make_log_entry(5, "http://a.example:80/"),
        *(
            make_log_entry(6 + n, iri)
            for n, iri in enumerate(
                ["urn:x", f"http://{max_length_host}h/", f"http://{max_length_host}/"]
            )
        ),
    ]
    data_dir = write_tables(tmp_path, audit_log=log_entries)
    output_dir = tmp_path / "out put"
    write_files(
        output_dir, {"audit-a.example.md": "from an earlier run", "notes.txt": "keep"}
    )
    lines_df = publish_host_reports(spark, data_dir, str(output_dir))

    row_counts = {"a.example": 4, "_other": 2, max_length_host: 1}
    report_names = {
        f"audit-{host}.{suffix}" for host in row_counts for suffix in ("csv", "md")
    }
    assert {path.name for path in output_dir.iterdir()} == report_names | {
        "notes.txt",
        "_published",
    }
    with open(output_dir / "audit-a.example.csv", newline="") as file:
        header, *records = csv.reader(file)
    assert tuple(header) == AUDIT_COLUMNS
    assert [(*record[:2], record[-1]) for record in records] == [
        ("http://A.example/x", "text/turtle", "Parsed"),
        ("http://A.example/x", "text/n3", ' two\r\n"lines", '),
        ("http://A.example/x", "a/other", "Parsed"),
        ("http://a.example:80/", "text/n3", "Parsed"),
    ]
    assert to_multiset(lines_df) == to_multiset(
        (f"audit-{host}.md", *line, f"audit-{host}.csv", row_count)
        for host, row_count in row_counts.items()
        for line in enumerate(
            csv_rules.reference_markdown(
                (output_dir / f"audit-{host}.csv").read_bytes().decode()
            ),
            start=1,
        )
    )


def test_retires_only_reports_of_removed_hosts(spark, tmp_path):
    unrelated_files = {
        "audit-2024.csv": ",".join(AUDIT_COLUMNS) + "\nkeep",
        "audit-2024.md": "keep",
    }
    output_dir = write_files(tmp_path / "out", unrelated_files)
    for hosts in (["old.example", "new.example"], ["new.example"]):
        log_entries = [
            make_log_entry(n, f"http://{host}/") for n, host in enumerate(hosts)
        ]
        lines_df = publish_host_reports(
            spark, write_tables(tmp_path, audit_log=log_entries), output_dir
        )
    assert to_multiset(lines_df.select("report_name")) == {("audit-new.example.md",): 3}
    retired_files = {
        "audit-old.example.csv": ",".join(AUDIT_COLUMNS) + "\n",
        "audit-old.example.md": RETIRED_NOTICE + "\n",
    }
    assert {
        name: (tmp_path / "out" / name).read_text()
        for name in unrelated_files | retired_files
    } == unrelated_files | retired_files


def test_exports_round_trippable_statements_and_quarantines_the_rest(spark, tmp_path):
    documents = [
        (1, 1, "a:one"),
        (2, 2, "a:one"),
        (3, 1, "a:two"),
        (4, 1, "not absolute"),
    ]
    quads = [
        (1, 0, "a:s", "iri", "a:p", "outdated", "literal"),
        (2, 5, "a:s", "iri", "a:p", 'say "a\\n"\r\n\té', "literal", XSD + "string"),
        (2, 1, "a:s", "iri", "a:p", 'say "a\\n"\r\n\té', "literal"),
        (2, 2, "b 1", "bnode", "a:p", "", "literal", None, "EN"),
        (2, 3, "a:s", "iri", "a:p", "b 1", "bnode"),
        (2, 4, "a:s", "iri", "a:p", "a:named", "iri", None, None, "a:g"),
        (3, 0, "b 1", "bnode", "a:p", "1", "literal", XSD + "int"),
        *(
            (3, n, "a:s", "iri", "a:p", o, "iri")
            for n, o in enumerate(["rel", "a:x y", "a:\\u0041", "a:\n\\"], 1)
        ),
        (3, 5, "a:s", "iri", "a:p", "x", "literal", None, "e n"),
        (4, 0, "a:s", "iri", "a:p", "a:o", "iri"),
    ]
    data_dir = write_tables(tmp_path, archive_docs=documents, quads=quads)
    for _ in range(2):
        rows = {
            row[:2]: row
            for row in export_nquads_dump(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        }
    quarantined_keys = [(3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 0)]
    assert {key: row.line_text for key, row in rows.items()} == dict.fromkeys(
        quarantined_keys
    ) | {
        (2, 1): '<a:s> <a:p> "say \\"a\\\\n\\"\\r\\n\té" <a:one> .',
        (2, 2): '_: <a:p> ""@en <a:one> .',
        (2, 3): "<a:s> <a:p> _: <a:one> .",
        (3, 0): f'_: <a:p> "1"^^<{XSD}int> <a:two> .',
    }
    assert rows[2, 2].s_label == rows[2, 3].o_label != rows[3, 0].s_label
    expected_lines = (
        row.line_text.replace("_:", row.s_label or row.o_label or "")
        for row in rows.values()
        if row.line_text
    )
    assert sorted(
        "".join(read_part_files(tmp_path / "out/dump")).splitlines()
    ) == sorted(expected_lines)
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert to_multiset(
        quarantine_df.filter("reason != ''").select("doc_id", "stmt_pos")
    ) == to_multiset(quarantined_keys)


@pytest.mark.parametrize("plan", [publish_host_reports, export_nquads_dump])
def test_empty_tables(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
