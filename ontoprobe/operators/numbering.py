"""Compute running totals and row numbers without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, zeroifnull

from ontoprobe.functions.text import natural_order
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` per group, ordered by ``order_col``.

    ``block_col`` must be non-decreasing in ``order_col``. Rows are summed within their block, and a second
    window over the block subtotals supplies each block's offset.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = df.groupBy(*group_cols, block_col).agg(
        F.sum(value_col).alias("subtotal")
    )
    offsets = subtotals.select(
        *group_cols,
        block_col,
        zeroifnull(F.sum("subtotal").over(preceding_window)).alias("offset")
    )
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, block_col).orderBy(order_col)
    )
    return (
        df.join(offsets, [*group_cols, block_col])
        .withColumn("running_total", block_cumsum + col("offset"))
        .drop("offset")
    )


def number_scanned_rows(scan: DataFrame, output_col: str) -> DataFrame:
    """Add the source ``path`` and a 1-based row number, in file order, to each row of a file scan.

    Rows in the same file split get consecutive IDs when scanned, so only one row per split needs sorting.
    The IDs are materialized before use, since another scan could pack the splits into partitions differently.
    """
    rows_with_ids = materialize(
        scan.select(
            "*",
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("scan_id"),
        )
    )
    splits = rows_with_ids.groupBy("path", "split").agg(
        F.min("scan_id").alias("first_id"), count("*").alias("size")
    )
    split_window = Window.orderBy(natural_order("path"), "path", "split")
    offset = F.sum("size").over(split_window) - col("size") - col("first_id") + 1
    rows_with_offsets = join_lookup(
        rows_with_ids,
        splits.select("path", "split", offset.alias("shift")),
        ["path", "split"],
    )
    return rows_with_offsets.withColumn(output_col, col("scan_id") + col("shift")).drop(
        "split", "scan_id", "shift"
    )
