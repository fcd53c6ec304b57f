"""Skew-resistant joins that salt hot keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ontoprobe.operators.scratch import materialize
from ontoprobe.session import get_shuffle_partitions

# A hash table of this many 64-bit IDs takes a few tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

_MAX_HOT_KEYS = 1000
_SALTS_PER_PARTITION = 8
# Types that Spark cannot hash, or that are too expensive to hash.
_UNHASHABLE_TYPE_PATTERN = r"\b(?:map<|(?:variant|binary)\b)"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Equi-join possibly skewed ``rows`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    If either side can be broadcast, this is a plain join. Otherwise one pass over the join keys of ``rows``
    detects the hot keys, and only those are salted, in proportion to their row counts. With ``costly_rows``,
    ``rows`` is materialized before that pass to avoid computing it twice.

    Prefer a plain join between two materialized tables, since adaptive query execution (AQE) splits skewed
    partitions without the extra pass. AQE does not do so if an aggregation on the same key precedes the join
    or, by default, follows it.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, join_keys, how)

    rows = materialize(rows) if costly_rows else rows
    # Cast the keys so both sides agree on which are hot: equal numbers of different widths hash differently.
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in join_keys)})"
    salt_counts = _hot_key_salt_counts(rows, key_hash)
    if not salt_counts:
        return rows.join(lookup, join_keys, how)

    map_entries = ", ".join(
        f"{hash_value}L, {count}" for hash_value, count in salt_counts.items()
    )
    num_salts = expr(f"coalesce(try_element_at(map({map_entries}), {key_hash}), 1)")
    # Hashing the partition ID also spreads duplicate rows and, unlike a random salt, is stable across task retries.
    hashable_columns = [
        name
        for name, dtype in dtypes.items()
        if not re.search(_UNHASHABLE_TYPE_PATTERN, dtype)
    ]
    salt = when(
        num_salts > 1, pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
    ).otherwise(0)
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn("salt", salt)
        .join(salted_lookup, [*join_keys, "salt"], how)
        .drop("salt")
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a single-column table of integer IDs.

    Up to ``MAX_BROADCAST_IDS`` IDs are broadcast to avoid shuffling ``rows``.
    """
    ids = materialize(ids)
    if ids.count() > MAX_BROADCAST_IDS:
        return join_lookup(rows, ids, ids.columns, "left_semi")
    return rows.join(broadcast(ids), ids.columns, "left_semi")


def _hot_key_salt_counts(rows: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salts for each key hash that would fill more than half a shuffle partition by itself."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    row_count, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {_MAX_HOT_KEYS})"
    ).first()
    partition_loads = {
        hash_value: count * num_partitions / row_count for hash_value, count in top_keys
    }
    return {
        hash_value: math.ceil(load * _SALTS_PER_PARTITION)
        for hash_value, load in partition_loads.items()
        if load > 0.5
    }
