"""K-means for sparse vectors with too many dimensions to keep the centroids on a single machine.

Centroids are stored as a table with one row per feature and joined to the points. Only each cluster's size and
squared centroid norm are collected to the driver. Multiple restarts run together and share every join.

In high dimensions, a point in a small cluster shifts the centroid enough that it is never reassigned. The first
iterations therefore assign each point to the cluster with the lowest marginal cost (Hartigan's rule). Applying that
rule to all points at once may not converge, so later iterations use the nearest centroid (Lloyd's rule).
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, transform, when, zip_with

from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

_HARTIGAN_PASSES = 8


class _RestartResult(NamedTuple):
    """The outcome of one restart. Results compare as tuples, and the minimum is the best."""

    is_unsettled: bool
    is_lopsided: bool
    cost: float
    start: int


def sparse_kmeans(
    entries: DataFrame,
    k: int,
    num_restarts: int = 6,
    tolerance: float = 0.01,
    max_iter: int = 50,
) -> DataFrame:
    """Return ``point, cluster_no`` for a materialized table of ``point, copies, feature, value``, one row per non-zero.

    Points are weighted by ``copies``. Each restart initializes assignments by hash and converges once at most a
    ``tolerance`` fraction of the points are closer to another centroid than to their own. The converged restart with
    the lowest cost is selected. A restart with an empty cluster, or with over half the points in one cluster, is
    selected only if all are imbalanced.
    """
    initial_labels = array(
        *(
            pmod(F.hash(lit(restart), "point"), lit(k))
            for restart in range(num_restarts)
        )
    )
    points = materialize(
        entries.select("point", "copies")
        .distinct()
        .withColumn("labels", initial_labels)
    )
    if points.isEmpty():
        return points.selectExpr("point", "0 AS cluster_no")

    sizes, _ = _count_sizes_and_moves(
        points.withColumn("before", col("labels")), num_restarts, k
    )
    total_weight = sizes[0].sum()
    results = []
    assignments = {}
    for iteration in range(1, max_iter + 1):
        centroids, squared_norms = _compute_centroids(entries, points, sizes)
        with_distances = _compute_squared_distances(
            entries, centroids, squared_norms
        ).join(points, "point")
        costs = (
            _marginal_costs(sizes)
            if iteration <= _HARTIGAN_PASSES
            else col("distances")
        )
        points = materialize(
            _reassign_points(with_distances.withColumn("costs", costs), num_restarts, k)
        )
        next_sizes, move_counts = _count_sizes_and_moves(points, num_restarts, k)
        for restart in set(range(num_restarts)) - assignments.keys():
            is_unconverged = move_counts[restart] > tolerance * total_weight
            if iteration == max_iter or not is_unconverged:
                non_empty = sizes[restart] > 0
                # Within-cluster sum of squares, minus the points' squared norms, which are constant across restarts.
                cost = -sizes[restart, non_empty] @ squared_norms[restart, non_empty]
                results.append(
                    _RestartResult(
                        is_unconverged,
                        not non_empty.all() or 2 * sizes[restart].max() > total_weight,
                        cost,
                        restart,
                    )
                )
                assignments[restart] = points.selectExpr(
                    "point", f"before[{restart}] AS cluster_no"
                )
        if len(assignments) == num_restarts:
            break
        sizes = next_sizes
    return assignments[min(results).start]


def _sums_by_cluster(value_expr: str, num_restarts: int, k: int) -> list[str]:
    return [
        f"sum(if(labels[{restart}] = {cluster}, {value_expr}, 0))"
        for restart, cluster in np.ndindex(num_restarts, k)
    ]


def _array_expr(exprs: list[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")


def _count_sizes_and_moves(
    points: DataFrame, num_restarts: int, k: int
) -> tuple[np.ndarray, list[int]]:
    """Return the cluster sizes and the number of points just reassigned, for each restart."""
    move_exprs = [
        f"sum(if(labels[{restart}] = before[{restart}], 0, copies))"
        for restart in range(num_restarts)
    ]
    sizes, move_counts = points.agg(
        _array_expr(_sums_by_cluster("copies", num_restarts, k)),
        _array_expr(move_exprs),
    ).first()
    return np.reshape(sizes, (num_restarts, k)), move_counts


def _compute_centroids(
    entries: DataFrame, points: DataFrame, sizes: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the per-cluster ``means`` of each ``feature``, and each centroid's squared norm (infinite if empty)."""
    sum_exprs = _sums_by_cluster("value * copies", *sizes.shape)
    labelled = entries.join(points.select("point", "labels"), "point")
    feature_sums = labelled.groupBy("feature").agg(_array_expr(sum_exprs).alias("sums"))
    means = zip_with(
        "sums", lit(np.maximum(sizes, 1).ravel()), lambda total, size: total / size
    )
    centroids = materialize(feature_sums.select("feature", means.alias("means")))
    (squared_norms,) = centroids.agg(
        _array_expr([f"sum(means[{i}] * means[{i}])" for i in range(sizes.size)])
    ).first()
    return centroids, np.where(
        sizes > 0, np.reshape(squared_norms, sizes.shape), math.inf
    )


def _compute_squared_distances(
    entries: DataFrame, centroids: DataFrame, squared_norms: np.ndarray
) -> DataFrame:
    """Return each ``point`` with its squared ``distances`` to all centroids."""
    terms = _array_expr(
        [f"sum(value * (value - 2 * means[{i}]))" for i in range(squared_norms.size)]
    )
    point_terms = (
        join_lookup(entries, centroids, "feature")
        .groupBy("point")
        .agg(terms.alias("terms"))
    )
    distances = zip_with(
        "terms",
        lit(squared_norms.ravel()),
        lambda term, squared_norm: term + squared_norm,
    )
    return point_terms.select("point", distances.alias("distances"))


def _marginal_costs(sizes: np.ndarray) -> Column:
    """Return the per-copy increase in each cluster's sum of squares from including the point versus excluding it."""
    k = sizes.shape[1]

    def marginal_cost(distance: Column, index: Column) -> Column:
        size = lit(sizes.ravel())[index]
        copies = col("copies")
        is_current_cluster = col("labels")[(index / k).cast("int")] == index % k
        current_cost = when(size > copies, distance * size / (size - copies)).otherwise(
            0
        )
        return (
            when(is_current_cluster, current_cost)
            .when(size > 0, distance * size / (size + copies))
            .otherwise(math.inf)
        )

    return transform("distances", marginal_cost)


def _reassign_points(points: DataFrame, num_restarts: int, k: int) -> DataFrame:
    """Set ``labels`` to the cluster with the lowest ``costs`` per restart, keeping the previous labels in ``before``."""
    cost_slices = (
        f"slice(costs, {restart * k + 1}, {k})" for restart in range(num_restarts)
    )
    new_labels = _array_expr(
        [
            f"int(array_position({costs}, array_min({costs})) - 1)"
            for costs in cost_slices
        ]
    )
    return points.select(
        "point", "copies", col("labels").alias("before"), new_labels.alias("labels")
    )
