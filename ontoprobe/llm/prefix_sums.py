"""Distributed prefix sums over a whole table, without shuffling it into a single partition."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from ontoprobe.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 20
_FEWEST_RANGE_ROWS = 1_000
_MOST_RANGE_ROWS = 2_000_000


class RangePartitioner:
    """Splits ``rows`` into up to about ``num_ranges`` similarly sized ranges of the non-null double ``position``.

    Unlike with ``repartitionByRange``, the boundaries are fixed at construction, so every pass over the rows and
    every task retry sees the same ranges. They come from a small sample per range, given an approximate row count
    ``num_rows``, and affect only load balancing, never the results.
    """

    def __init__(self, rows: DataFrame, num_rows: int, num_ranges: int):
        sample_fraction = min(_SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1), 0.1)
        sample = sorted(
            position
            for (position,) in rows.select("position")
            .sample(sample_fraction, seed=0)
            .collect()
        )
        boundaries = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        splits = sorted({-math.inf, *boundaries, math.nextafter(math.inf, 0), math.inf})
        self._bucketizer = Bucketizer(
            splits=splits, inputCol="position", outputCol="range"
        )
        self._rows, self._count = rows, len(splits) - 2

    def sums_before(
        self,
        rows: DataFrame,
        weights: Mapping[str, Column],
        *tie_breakers: Column | str,
    ) -> DataFrame:
        """Add a column per weight, named by its key, with the exclusive prefix sum ordered by ``position``.

        ``rows`` must be the rows the partitioner was built from, optionally with extra columns. Each range is sorted
        in its own task and offset by the totals of the preceding ranges, broadcast as one row per range.
        """
        range_totals = self._with_range(self._rows).groupBy("range")
        range_totals = range_totals.agg(
            *(F.sum(weight).alias(name) for name, weight in weights.items())
        )
        offsets = struct(
            *(
                _exclusive_prefix_sum(col(name), Window.orderBy("range")).alias(name)
                for name in weights
            )
        )
        range_window = Window.partitionBy("range").orderBy("position", *tie_breakers)
        partitioned_df = self._with_range(rows).repartitionById(self._count, "range")
        local_sums_df = partitioned_df.withColumns(
            {
                name: _exclusive_prefix_sum(weight, range_window)
                for name, weight in weights.items()
            }
        )
        joined_df = local_sums_df.join(
            broadcast(range_totals.select("range", offsets.alias("offsets"))),
            "range",
            "left",
        )
        global_sums = {name: col(name) + col("offsets")[name] for name in weights}
        return joined_df.withColumns(global_sums).drop("range", "offsets")

    def _with_range(self, rows: DataFrame) -> DataFrame:
        return self._bucketizer.transform(rows).withColumn(
            "range", col("range").cast("int")
        )


def add_bracket_depths(
    rows: DataFrame, step_totals: Mapping[int, int], *tie_breakers: Column | str
) -> DataFrame:
    """Add ``depth``, the exclusive prefix sum of ``step`` (1 or -1) ordered by ``position``.

    Rows with the same ``floor(position)`` must have the same step, and ``step_totals`` maps each floor to their sum.
    The ranges therefore need no sampling, and rows are recounted only if a floor has too many rows for one range.
    """
    rows_per_partition = math.ceil(
        sum(map(abs, step_totals.values())) / get_shuffle_partitions(rows.sparkSession)
    )
    target_rows = min(max(rows_per_partition, _FEWEST_RANGE_ROWS), _MOST_RANGE_ROWS)
    boundaries, range_totals, rows_in_range = [], [], math.inf
    for floor, step_total in sorted(step_totals.items()):
        if rows_in_range + abs(step_total) > target_rows:
            num_parts = max(math.ceil(abs(step_total) / target_rows), 1)
            boundaries += [floor + part / num_parts for part in range(num_parts)]
            range_totals.append(0)
            rows_in_range = 0
        range_totals[-1] += step_total
        rows_in_range += abs(step_total)

    splits = [-math.inf, *boundaries[1:], math.nextafter(math.inf, 0), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="position", outputCol="range"
    ).transform(rows)
    bucketed_df = bucketed_df.withColumn("range", col("range").cast("int"))
    if len(range_totals) < len(boundaries):
        totals_by_range = dict(bucketed_df.groupBy("range").sum("step").collect())
        range_totals = [
            totals_by_range.get(range_id, 0) for range_id in range(len(boundaries))
        ]
    offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(range_totals, initial=0))})"
    )
    local_depth = _exclusive_prefix_sum(
        col("step"), Window.partitionBy("range").orderBy("position", *tie_breakers)
    )
    partitioned_df = bucketed_df.repartitionById(len(splits) - 2, "range")
    return partitioned_df.withColumn("depth", offsets[col("range")] + local_depth).drop(
        "range"
    )


def _exclusive_prefix_sum(weight: Column, window: Window) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
