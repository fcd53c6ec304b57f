"""Audit an IRI list file into a CSV, and render a CSV as a Markdown report."""

from pyspark.sql import SparkSession

from ontoprobe.operators.audit import Auditor
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.sinks.audit_csv import write_audit_csv
from ontoprobe.sinks.markdown import render_markdown_from_scan
from ontoprobe.sinks.output import safe_overwrite_writer, write_single_file
from ontoprobe.sources.csv_tables import scan_rows
from ontoprobe.sources.folders import list_folder
from ontoprobe.sources.text_files import read_numbered_lines


def audit_file(
    spark: SparkSession,
    list_path: str,
    csv_path: str,
    auditor: Auditor,
    single_file: bool = False,
) -> None:
    """Audit a file with one IRI per line and write the result as CSV, preserving input order."""
    write_audit_csv(
        auditor(clean_iris(read_numbered_lines(spark, list_path))),
        csv_path,
        single_file,
    )


def csv_to_markdown(
    spark: SparkSession, csv_path: str, report_path: str, single_file: bool = False
) -> None:
    """Render a CSV file, or a folder of part files with one header, as a Markdown table in ordered parts or one file."""
    lines = render_markdown_from_scan(
        scan_rows(list_folder(spark, csv_path), in_order=True)
    )
    if single_file:
        write_single_file(lines, report_path, format="text")
    else:
        safe_overwrite_writer(lines, report_path).format("text").save()


def audit_and_report(
    spark: SparkSession,
    list_path: str,
    csv_path: str,
    report_path: str,
    auditor: Auditor,
    single_file: bool = False,
) -> None:
    """Run the audit, then render the report from the written CSV so the two are always consistent."""
    audit_file(spark, list_path, csv_path, auditor, single_file)
    csv_to_markdown(spark, csv_path, report_path, single_file)
