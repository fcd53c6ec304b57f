"""Repartition before high-cardinality aggregations, such as grouping by whole statements.

By default, Spark partially aggregates each input split in a hash table, and then coalesces shuffle partitions by
their compressed size. Statements compress about 30x, so the hash table in either stage can take gigabytes.
"""

from pyspark.sql import DataFrame

from ontoprobe.operators.scratch import materialize
from ontoprobe.session import overriding, get_shuffle_partitions

# About half a million statements in Parquet. This affects only partitioning, not results.
STORED_BYTES_PER_TASK = 4 << 20
# Cap on the task count, unless the session has more shuffle partitions than this.
_MANY_TASKS_THRESHOLD = 20_000
# Sorting uses less memory than hash aggregation, so an input split can hold several tasks' worth of rows.
_TASKS_PER_SPLIT = 4


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the source tables.

    Subsequent aggregations whose grouping columns include the keys need no further shuffle.
    """
    return rows.repartition(_estimate_task_count(rows), *keys)


def materialize_in_small_splits(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize an aggregate of ``repartition_by_size(rows)`` from small input splits if it has many partitions.

    Above the bypass merge threshold, Spark sorts each split's shuffle output in memory instead of streaming it to
    per-partition files, and a default-sized split decompresses to gigabytes. A split cannot be smaller than a
    Parquet row group. At or below the threshold, ``summary`` is returned unchanged.
    """
    spark = rows.sparkSession
    if _estimate_task_count(rows) <= int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    ):
        return summary
    with overriding(
        spark,
        {"spark.sql.files.maxPartitionBytes": _TASKS_PER_SPLIT * STORED_BYTES_PER_TASK},
    ):
        return materialize(summary)


def _estimate_task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    leaf_plans = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_plans.apply(i).stats().sizeInBytes() for i in range(leaf_plans.size())
    )
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        return get_shuffle_partitions(spark)
    num_tasks = min(
        input_bytes // STORED_BYTES_PER_TASK + 1,
        max(_MANY_TASKS_THRESHOLD, get_shuffle_partitions(spark)),
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)
