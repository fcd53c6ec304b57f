"""Split a corpus into contiguous shards of nearly equal size using global prefix sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from ontoprobe.llm.corpus import DOCUMENT_KEY, null_to_empty
from ontoprobe.llm.prefix_sums import RangePartitioner
from ontoprobe.operators.scratch import materialize
from ontoprobe.session import get_shuffle_partitions

_RANGE_BYTES = 128 << 20


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return each input row as ``document``, with its ``shard``, ``slot`` (zero-based index in it) and ``size``.

    A document's size is the UTF-8 byte length of its text (0 if null), plus one for a separator. Documents are
    ordered by id, the total byte range is split evenly, and each document goes to the shard containing its
    midpoint. A shard therefore deviates from the target size by at most the largest document, and can be empty
    only if a document exceeds the target size.

    Null ids sort first, and ties on id are broken by text hash. Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = null_to_empty("text")
    keyed_df = documents.select(
        "doc_id",
        xxhash64(text).alias("text_key"),
        (octet_length(text).cast("long") + 1).alias("size"),
        struct("*").alias("document"),
    ).withColumn("position", key_position())
    sizes_df = materialize(keyed_df.drop("document"))
    num_rows, total_bytes = sizes_df.selectExpr(
        "count(*)", "coalesce(sum(size), 1)"
    ).first()
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    partitioner = RangePartitioner(
        sizes_df, num_rows, max(num_partitions, total_bytes // _RANGE_BYTES)
    )

    def add_shard_column(df: DataFrame) -> DataFrame:
        prefix_sums_df = partitioner.sums_before(
            df, {"bytes_before": col("size"), "rows_before": lit(1)}, *DOCUMENT_KEY
        )
        doubled_midpoint_sql = "CAST(2 * bytes_before + size AS DECIMAL(20))"
        return prefix_sums_df.withColumn(
            "shard",
            expr(
                f"CAST({doubled_midpoint_sql} * {num_shards} DIV {2 * total_bytes} AS INT)"
            ),
        )

    # Compute shard starts from the sizes alone, so texts are shuffled only once and no task needs a whole shard.
    shard_starts_df = (
        add_shard_column(sizes_df)
        .groupBy("shard")
        .agg(F.min("rows_before").alias("first_row"))
    )
    sharded_df = add_shard_column(keyed_df).join(
        broadcast(shard_starts_df), "shard", "left"
    )
    return sharded_df.selectExpr(
        "shard", "rows_before - first_row AS slot", "size", "document"
    )


def key_position() -> Column:
    """Return a double that is non-decreasing in ``DOCUMENT_KEY``, so rows with equal or null ids can span ranges."""
    hash_fraction = col("text_key") / 2.0**64 + 0.5
    # An offset of at most 0.25 is rounded away wherever two ids map to the same double, so it never reorders them.
    return coalesce(
        col("doc_id").cast("double") + hash_fraction / 4, (hash_fraction - 2) * 2.0**64
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write ``assign_shards`` output to a new directory as Parquet partitioned by ``shard``, and read it back."""
    sharded_df = assign_shards(documents, num_shards)
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        documents.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*sharded_df.columns)
    )
