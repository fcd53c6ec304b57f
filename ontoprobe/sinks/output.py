"""Writers for job output that is overwritten on a rerun."""

import re
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    replace,
    sort_array,
    struct,
    url_decode,
)

from ontoprobe import filesystem
from ontoprobe.functions.text import natural_order
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.scratch import materialize, scratch_path
from ontoprobe.session import overriding, get_shuffle_partitions
from ontoprobe.sources.folders import list_folder
from ontoprobe.storage import CHUNK_BYTES, is_reachable, read_chunks, write_chunks

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-\d.*|\.?_(?:SUCCESS|temporary|started|committed).*|\.spark-staging-.*|\w+=.*"
)
# Spark's partition directory naming: the characters it escapes, and the placeholder for a null or empty value.
_PARTITION_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?[\\]^{\x7f")
}
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at ``path``. Raise if the path contains anything else.

    Overwrite mode alone would delete whatever a mistyped path points to.
    """
    for name in filesystem.list_entry_names(df.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not the output of an earlier run."
            )
    return df.write.mode("overwrite").option("path", path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return a DataFrame that reads it back."""
    safe_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Write ``line_text`` in ``line_no`` order as UTF-8 part files whose names sort in that order.

    If ``folder_by`` is given, the output is partitioned by that column, with one directory per value.
    """
    partition_cols = [folder_by] if folder_by else []
    sorted_df = (
        sort_for_file_output(lines, folder_by, "line_no")
        if folder_by
        else lines.orderBy("line_no")
    )
    text_df = sorted_df.select(*partition_cols, "line_text")
    if folder_by and is_reachable(
        folder := filesystem.qualified_path(lines.sparkSession, path)
    ):
        _write_partitions(text_df, folder, folder_by)
    else:
        safe_overwrite_writer(text_df, path).partitionBy(*partition_cols).format(
            "text"
        ).save()


def sort_for_file_output(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort rows for writing to many files. Opening files dominates the cost, so small partitions are not coalesced."""
    return rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_single_file(
    sorted_df: DataFrame, path: str, header_text: str = "", **options
) -> None:
    """Write ``header_text`` followed by the sorted rows to the single file ``path``, overwriting any previous file.

    Tasks write part files in parallel using ``format`` and the other ``options``, then one task concatenates them.
    """
    spark = sorted_df.sparkSession
    staging_dir = scratch_path(sorted_df.sparkSession, "parts")
    sorted_df.write.save(staging_dir, **options)
    folder, _, file_name = filesystem.qualified_path(spark, path).rpartition("/")
    _concatenate_parts(
        list_folder(spark, staging_dir).withColumn("file_path", lit(file_name)),
        folder,
        header_text,
    )


def write_files(
    sorted_df: DataFrame, folder: str, header_text: str = "", **options
) -> DataFrame:
    """Write one file per ``file_path``, like ``write_single_file``, and return ``file_path``, ``uri`` and ``size``.

    Rows must already be sorted by ``file_path`` with ``sort_for_file_output``.
    """
    spark = sorted_df.sparkSession
    staging_dir = scratch_path(sorted_df.sparkSession, "parts")
    # A short partition column name leaves room in the directory name for the longest file name.
    sorted_df.withColumnRenamed("file_path", "f").write.save(
        staging_dir, partitionBy="f", **options
    )
    decoded_path = url_decode(
        replace(regexp_extract("file_path", r"\Af=([^/]*+)", 1), lit("+"), lit("%2B"))
    )
    part_files = list_folder(spark, staging_dir).withColumn("file_path", decoded_path)
    return _concatenate_parts(
        part_files, filesystem.qualified_path(spark, folder), header_text
    )


def write_lines_by_path(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``line_text`` in ``line_no`` order to one file per ``file_path``. Returns the same columns as ``write_files``."""
    return write_text_files(sort_for_file_output(lines, "file_path", "line_no"), folder)


def write_text_files(sorted_df: DataFrame, folder: str) -> DataFrame:
    """Like ``write_lines_by_path``, for rows already sorted with ``sort_for_file_output``.

    A task that sees all of a file's lines writes directly to the destination. Otherwise it streams its lines to a part
    file and returns that file's URI. Spark's writer would create a directory per output file, and the driver would
    have to move and list them all.
    """
    spark = sorted_df.sparkSession
    folder, staging_dir = (
        filesystem.qualified_path(spark, path)
        for path in (folder, scratch_path(spark, "parts"))
    )

    def split_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bool, bytes]]:
        """Yield ``(file_path, is_complete, data)`` per file in a batch. A file between two others is complete."""
        path_runs = pc.run_end_encode(batch["file_path"])
        lines = batch["line"].to_pylist()
        run_ends = path_runs.run_ends.to_pylist()
        for file_path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_path, 0 < start and end < len(lines), b"".join(lines[start:end])

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_groups = groupby(
            chain.from_iterable(map(split_by_file, batches)), itemgetter(0, 1)
        )

        def write_groups() -> Iterator[dict]:
            for index, ((file_path, is_complete), chunks) in enumerate(file_groups):
                part_uri = f"{staging_dir}/{task_context.partitionId()}/{task_context.taskAttemptId()}-{index}"
                uri = f"{folder}/{file_path}" if is_complete else part_uri
                size = write_chunks(uri, map(itemgetter(2), chunks))
                yield {
                    "file_path": file_path,
                    "uri": uri,
                    "size": size,
                    "is_whole": is_complete,
                }

        return map(pa.RecordBatch.from_pylist, batched(write_groups(), 1000))

    encoded_lines = sorted_df.select(
        "file_path", concat("line_text", lit("\n")).cast("binary").alias("line")
    )
    written_files = materialize(
        encoded_lines.mapInArrow(
            write_batches, "file_path STRING, uri STRING, size BIGINT, is_whole BOOLEAN"
        )
    )
    return (
        written_files.filter("is_whole")
        .drop("is_whole")
        .union(_concatenate_parts(written_files.filter("NOT is_whole"), folder, ""))
    )


def _write_partitions(sorted_df: DataFrame, folder: str, folder_by: str) -> None:
    """Write text in the layout of Spark's partitioned writer, with each task writing directly to the destination.

    Spark's writer would stage a directory and a checksum for every partition value, and the driver would move them one
    by one. Here it receives no rows: it only clears previous output before the tasks start and marks their success.
    """

    def split_by_partition(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        value_runs = pc.run_end_encode(batch["value"])
        lines = batch["line"].to_pylist()
        run_ends = value_runs.run_ends.to_pylist()
        for value, start, end in zip(
            value_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield f"{folder_by}={value.translate(_PARTITION_PATH_ESCAPES)}", b"".join(
                lines[start:end]
            )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Retries are idempotent: another task attempt gets the same rows and overwrites the same part files.
        part_name = f"part-{TaskContext.get().partitionId():05}.txt"
        for partition_dir, chunks in groupby(
            chain.from_iterable(map(split_by_partition, batches)), itemgetter(0)
        ):
            write_chunks(
                f"{folder}/{partition_dir}/{part_name}", map(itemgetter(1), chunks)
            )
        return iter(())

    partition_value = coalesce(
        nullif(col(folder_by).cast("string"), lit("")), lit(_DEFAULT_PARTITION_NAME)
    )
    line = concat_ws("", "line_text", lit("\n")).cast("binary")
    empty_df = sorted_df.select(
        partition_value.alias("value"), line.alias("line")
    ).mapInArrow(write_batches, sorted_df.schema)
    with overriding(
        sorted_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES},
    ):
        safe_overwrite_writer(empty_df, folder).save(
            format="text", partitionBy=folder_by, partitionOverwriteMode="static"
        )


def _concatenate_parts(
    part_files: DataFrame, folder: str, header_text: str
) -> DataFrame:
    def concatenate(file_path: str, part_uris: list[str]) -> list[tuple]:
        uri = f"{folder}/{file_path}"
        return [
            (
                uri,
                write_chunks(
                    uri, chain([header_text.encode()], *map(read_chunks, part_uris))
                ),
            )
        ]

    sorted_uris = sort_array(collect_list(struct(natural_order("uri"), "uri")))["uri"]
    files = part_files.repartition(
        get_shuffle_partitions(part_files.sparkSession), "file_path"
    ).groupBy("file_path")
    files = files.agg(sorted_uris.alias("uris"))
    return materialize(
        flat_map(
            files, ["file_path"], concatenate, files.columns, "uri STRING, size BIGINT"
        )
    )
