"""Jobs over a folder of CSV files whose schemas may differ. ``csv_id`` is a file's relative path.

Compressed and archived files are detected by suffix. Corrupt files are reported as unreadable and excluded
entirely.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.operators.audit_records import parse_audit_records, find_invalid_files
from ontoprobe.operators.scratch import materialize
from ontoprobe.sinks.markdown import render_markdown
from ontoprobe.sinks.output import write_lines, write_table
from ontoprobe.sources.csv_tables import read_csv_files


class Reports(NamedTuple):
    lines: DataFrame
    unreadable: DataFrame


class CombinedAudits(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


def report_csv_folder(spark: SparkSession, folder: str, output: str) -> Reports:
    """Write a Markdown table per readable file under ``output/reports``, and list the rest in ``output/unreadable``."""
    tables = read_csv_files(spark, folder)
    lines = materialize(render_markdown(tables))
    write_lines(lines, f"{output}/reports", folder_by="csv_id")
    return Reports(lines, write_table(tables.unreadable, f"{output}/unreadable"))


def combine_audit_csvs(spark: SparkSession, folder: str, output: str) -> CombinedAudits:
    """Load a folder of audit CSVs into ``output/audits`` without deduplicating.

    Records missing a required value go to ``output/quarantine`` with their raw cells. Files that
    are unreadable or are not audit CSVs are listed in ``output/skipped``.
    """
    tables = read_csv_files(spark, folder)
    records = parse_audit_records(tables)
    return CombinedAudits(
        write_table(
            records.filter("is_valid").drop("is_valid", "cells"), f"{output}/audits"
        ),
        write_table(
            records.filter("NOT is_valid").drop("is_valid"), f"{output}/quarantine"
        ),
        write_table(find_invalid_files(tables), f"{output}/skipped"),
    )
