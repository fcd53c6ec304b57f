"""Queries over the CSV file contents in ``csv_files``."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.operators.scratch import scratch_path
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.csv_tables import describe_columns, parse_csv
from ontoprobe.sources.tables import read_table


def scan_csv_columns(
    spark: SparkSession, data_dir: str, unreadable_path: str | None = None
) -> DataFrame:
    """Profile each column's inferred type and missing values. Unreadable files are listed at ``unreadable_path``."""
    tables = parse_csv(read_table(spark, data_dir, "csv_files"))
    write_table(tables.unreadable, unreadable_path or scratch_path(spark, "unreadable"))
    return describe_columns(tables)
