"""Read and write audit results as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from ontoprobe.operators.audit import AUDIT_COLUMNS, sort_by_list_order
from ontoprobe.operators.numbering import number_scanned_rows
from ontoprobe.operators.scratch import materialize
from ontoprobe.sinks.output import (
    sort_for_file_output,
    safe_overwrite_writer,
    write_single_file,
    write_files,
)

# RFC 4180. By default Spark would escape quotes with a backslash and trim the cells.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"emptyValue": "", **_DIALECT}
_HEADER = ",".join(AUDIT_COLUMNS) + "\n"
# Spark's CSV source cannot split a file with quoted line breaks, so keep part files small.
_RECORDS_PER_PART = 200_000


def write_audit_csv(audit: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``AUDIT_COLUMNS`` in list order, as a directory of part files with a header each or as a single file."""
    # Materialize first: a global sort evaluates its input twice, once to sample the range boundaries.
    records = _format_audit_columns(
        sort_by_list_order(materialize(audit)).withColumn(
            "message", concat_ws(" ", "message", "detail")
        )
    )
    if single_file:
        write_single_file(records, path, _HEADER, format="csv", **_WRITE_OPTIONS)
    else:
        safe_overwrite_writer(records, path).save(
            format="csv",
            header=True,
            maxRecordsPerFile=_RECORDS_PER_PART,
            **_WRITE_OPTIONS,
        )


def write_audit_csvs_by_path(
    audit: DataFrame, folder: str, *sort_cols: Column | str
) -> DataFrame:
    """Write one CSV file per ``file_path`` of a materialized audit, and return ``file_path``, ``uri`` and ``size``."""
    records = _format_audit_columns(
        sort_for_file_output(audit, "file_path", *sort_cols), "file_path"
    )
    return write_files(records, folder, _HEADER, format="csv", **_WRITE_OPTIONS)


def _format_audit_columns(audit: DataFrame, *extra_cols: str) -> DataFrame:
    success_text = when(col("parsed_successfully"), "True").otherwise("False")
    return audit.withColumn("parsed_successfully", success_text).select(
        *AUDIT_COLUMNS, *extra_cols
    )


def read_audit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit CSV file as string columns, with a 1-based ``record_no``. Empty cells are read as null."""
    schema = ", ".join(f"{name} STRING" for name in AUDIT_COLUMNS)
    raw_df = (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, lineSep="\n", **_DIALECT)
        .csv(path)
    )
    return number_scanned_rows(raw_df, "record_no").select("record_no", *AUDIT_COLUMNS)
