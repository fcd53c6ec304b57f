"""Reachability in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``source, target`` pair connected by a path, with its shortest ``distance``.

    Each pass doubles the distance covered. Only the frontier (pairs at the current maximum distance) is
    extended, since every longer shortest path starts with a frontier path.
    """
    paths = new_paths = materialize(
        edges.selectExpr("source", "target", "1 AS distance").distinct()
    )
    max_distance = 1
    while not (frontier := new_paths.filter(col("distance") == max_distance)).isEmpty():
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {max_distance} AS distance"
        )
        # Force a sort-merge join: paths compress so well that Spark would underestimate their size and broadcast them.
        new_paths = materialize(
            join_lookup(frontier.selectExpr("source", "target AS via"), suffixes, "via")
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
            .join(paths.hint("merge"), ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_distance = 2 * max_distance
    return paths


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths for edges with a positive ``distance``. Each pass extends only updated paths."""
    min_distance = F.min("distance").alias("distance")
    paths = updated = materialize(edges.groupBy("source", "target").agg(min_distance))
    while not updated.isEmpty():
        suffixes = paths.selectExpr("source AS via", "target", "distance AS rest")
        extended = join_lookup(
            updated.withColumnRenamed("target", "via"), suffixes, "via"
        )
        existing = paths.selectExpr(
            "source", "target", "distance", "distance AS before"
        )
        candidates = existing.union(
            extended.selectExpr("source", "target", "distance + rest", "NULL")
        )
        paths = materialize(
            candidates.groupBy("source", "target").agg(
                min_distance, F.min("before").alias("before")
            )
        )
        updated = paths.filter("distance IS DISTINCT FROM before")
    return paths.drop("before")
