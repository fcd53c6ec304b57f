"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, long chains take a logarithmic number of passes, and no adjacency list is collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the component's smallest node) for the undirected edges ``a, b``.

    Nodes with no edge to another node are omitted.
    """
    stars = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    leaves = stars.selectExpr("high AS node", "low AS component")
    return leaves.unionByName(
        stars.selectExpr("low AS node", "low AS component").distinct()
    )


def _min_neighbours(stars: DataFrame) -> DataFrame:
    return stars.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest one."""
    min_neighbours = _min_neighbours(stars).withColumnRenamed("high", "low")
    return join_lookup(stars, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(stars, _min_neighbours(stars), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(stars: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree 1."""
    endpoints = stars.selectExpr(
        "inline(array(struct(high AS node, true AS points_down), struct(low AS node, false AS points_down)))"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
