"""Read corpus tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
