"""List directory trees as DataFrames and read files of any size in splits. Listing and reading run on executors."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

from ontoprobe import filesystem
from ontoprobe.functions.text import natural_order
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.scratch import materialize
from ontoprobe.storage import count_delimiters, list_entries, read_whole_lines

# Affects only parallelism, not results.
SPLIT_BYTES = 16 << 20

_BYTES_PER_TASK, _FILES_PER_TASK = 32 << 20, 2000
# Non-data files that jobs write: checksums, the success marker and uncommitted task output.
_METADATA_FILE_PATTERN = (
    r"(?:\A|/)(?:\.[^/]*\.crc\z|\.[0-9a-f]{32}\.tmp\z|_SUCCESS\z|_temporary/)"
)
_LISTING_SCHEMA = "uri STRING, size BIGINT"


class Splits(NamedTuple):
    rows: DataFrame
    """One row per split, with the file's columns and the ``start`` and ``end`` byte offsets."""
    tasks: int
    most_per_file: int

    @property
    def spread(self) -> DataFrame:
        return self.rows.repartition(self.tasks, "uri", "start")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``uri``, ``size`` and relative ``file_path`` of every file under a folder, or of a single file."""

    def list_recursively(uri: str, size: int | None) -> Iterator[tuple]:
        return (
            list_entries(uri, recursive=True) if size is None else iter([(uri, size)])
        )

    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    root = filesystem.qualified_path(spark, folder)
    root_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("uri"), lit(False).alias("recursive")
    )
    top_level = flat_map(root_df, [], list_entries, root_df.columns, _LISTING_SCHEMA)
    entries = flat_map(
        top_level.repartition(spark.sparkContext.defaultParallelism, "uri"),
        [],
        list_recursively,
        top_level.columns,
        _LISTING_SCHEMA,
    )
    files = entries.filter("size IS NOT NULL").withColumn(
        "file_path", substr("uri", lit(len(root) + 2))
    )
    return materialize(files.filter(~col("file_path").rlike(_METADATA_FILE_PATTERN)))


def estimate_task_count(spark: SparkSession, pieces: int, total_bytes: int) -> int:
    """Estimate the number of tasks needed to read ``pieces`` files or splits totaling ``total_bytes``."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, pieces),
        total_bytes // _BYTES_PER_TASK + pieces // _FILES_PER_TASK,
        1,
    )


def compute_splits(files: DataFrame, split_bytes: int | None = None) -> Splits:
    """Compute fixed-size splits for a materialized listing of ``uri`` and ``size``. An empty file gets one split."""
    split_bytes = split_bytes or SPLIT_BYTES
    splits_per_file = expr(f"greatest(size - 1, 0) DIV {split_bytes} + 1")
    num_splits, total_bytes, max_splits = files.select(
        F.sum(splits_per_file), F.sum("size"), F.max(splits_per_file)
    ).first()
    start_offsets = expr(f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}))")
    rows = files.withColumn("start", start_offsets).withColumn(
        "end", col("start") + split_bytes
    )
    return Splits(
        rows,
        estimate_task_count(files.sparkSession, num_splits or 0, total_bytes or 0),
        max_splits or 1,
    )


def plan_splits(
    files: DataFrame,
    quoted: bool = False,
    in_order: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return the rows of ``compute_splits``, repartitioned across tasks.

    For multi-split files, ``marks`` and ``marks_before`` count the line endings (or quotes, if ``quoted``) within
    and before each split. With ``in_order``, partitions and their rows are ordered by ``file_path``.
    """
    splits, num_tasks, max_splits = compute_splits(files, split_bytes)
    if max_splits > 1:

        def count_split_delimiters(
            uri: str, size: int, start: int, end: int
        ) -> list[tuple]:
            return [(count_delimiters(uri, start, end, quoted) if end < size else 0,)]

        repartitioned = splits.repartition(num_tasks, "uri", "start")
        counts = flat_map(
            repartitioned,
            splits.columns,
            count_split_delimiters,
            ["uri", "size", "start", "end"],
            "marks BIGINT",
        )
        running_total = F.sum("marks").over(Window.partitionBy("uri").orderBy("start"))
        splits = materialize(
            counts.withColumn("marks_before", running_total - col("marks"))
        )
    else:
        splits = splits.selectExpr("*", "0L AS marks", "0L AS marks_before")
    if in_order:
        sort_keys = natural_order("file_path"), "file_path", "start"
        return splits.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return splits.repartition(num_tasks, "uri", "start")


def read_line_blocks(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Add ``body``, a block of complete lines, and ``skipped``, its line offset. Every file has at least one block."""

    def read_block(
        uri: str, start: int, end: int, delimiters_before: int
    ) -> list[tuple]:
        body = read_whole_lines(uri, start, end)
        return [(delimiters_before + bool(start), body)] if body or not start else []

    splits = plan_splits(files, split_bytes=split_bytes)
    input_columns = ["uri", "start", "end", "marks_before"]
    return flat_map(
        splits, files.columns, read_block, input_columns, "skipped BIGINT, body BINARY"
    )


def read_file_lines(files: DataFrame, keep_marks: bool = False) -> DataFrame:
    """Add ``line_no`` and each line's bytes as ``content``, stripping line endings and, unless ``keep_marks``, the BOM."""
    # Latin-1 maps each byte to one character, so invalid UTF-8 bytes are preserved through the split.
    text = decode("body", "ISO-8859-1")
    if not keep_marks:
        text = when(
            col("skipped") == 0, regexp_replace(text, r"\A\xEF\xBB\xBF", "")
        ).otherwise(text)
    lines = regexp_extract_all(text, lit(r"(?!\z)((?>[^\r\n]*))(?:\r\n?+|\n|\z)"), 1)
    return (
        read_line_blocks(files)
        .select(*files.columns, "skipped", posexplode(lines))
        .selectExpr(
            *files.columns,
            "skipped + pos + 1 AS line_no",
            "encode(col, 'ISO-8859-1') AS content",
        )
    )
