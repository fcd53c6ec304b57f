"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "iri_lines": "line_no BIGINT, line_text STRING",
    "exchanges": (
        "exchange_id BIGINT, fetched_at TIMESTAMP, url STRING, accept_header STRING, status_code INT, "
        "location_header STRING, content_type STRING, body BINARY, error_text STRING, elapsed_ms INT"
    ),
    "jsonld_contexts": "url STRING, body STRING",
    "rdf_files": "file_id BIGINT, file_path STRING, base_iri STRING, modified_at TIMESTAMP, body BINARY",
    "archive_docs": (
        "doc_id BIGINT, harvest_no INT, iri STRING, rdf_format STRING, final_url STRING, fetched_at TIMESTAMP"
    ),
    "quads": (
        "doc_id BIGINT, stmt_pos BIGINT, s STRING, s_kind STRING, p STRING, o STRING, o_kind STRING, "
        "o_datatype STRING, o_lang STRING, g STRING"
    ),
    "audit_log": (
        "entry_id BIGINT, run_no INT, audited_at TIMESTAMP, iri STRING, accept_header STRING, http_status STRING, "
        "final_url STRING, content_type STRING, parsed_successfully BOOLEAN, current_version STRING, "
        "previous_version STRING, triple_count BIGINT, message STRING"
    ),
    "csv_files": "csv_id BIGINT, file_path STRING, csv_text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived documents and their quads."""
    return read_tables(spark, data_dir, "archive_docs", "quads")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
