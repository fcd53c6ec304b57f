"""PageRank for a fixed number of iterations.

In each iteration every node receives the same *teleport term* (the random jump share, plus a share of the
score of dangling nodes) and propagates its previous score. After T iterations a node's score is
therefore the sum of ``teleport[T - k] * inflow[k]``, where ``inflow[k]`` is the score that reaches it over
paths of exactly k edges when every node starts at 1. Inflows do not depend on the teleport terms, so no
global aggregation is needed between iterations, and iteration k touches only nodes reachable by a path of
length k. The teleport terms are then derived from the T inflow totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

_ITERATIONS_PER_TABLE = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score``, given distinct ``nodes`` and distinct ``source, target`` edges between them."""
    weights = edges.groupBy("source").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(join_lookup(edges, weights, "source"))

    inflows = frontier = nodes.selectExpr("node", "0 AS depth", "1D AS inflow")
    for depth in range(0, iterations, _ITERATIONS_PER_TABLE):
        num_steps = min(_ITERATIONS_PER_TABLE, iterations - depth)
        new_inflows = materialize(
            _propagate_inflows(frontier, weighted_edges, depth, num_steps)
        )
        inflows = inflows.unionByName(new_inflows)
        frontier = new_inflows.filter(col("depth") == depth + num_steps)
        if frontier.isEmpty():
            break

    inflow_totals = dict(inflows.groupBy("depth").sum("inflow").collect())
    teleport = array(*map(lit, _teleport_terms(inflow_totals, iterations)))
    return inflows.groupBy("node").agg(
        F.sum(col("inflow") * teleport[iterations - col("depth")]).alias("score")
    )


def _propagate_inflows(
    frontier: DataFrame, weighted_edges: DataFrame, depth: int, num_steps: int
) -> DataFrame:
    """Compute inflows for the next ``num_steps`` depths. Each depth is a column, and each step advances all one hop."""
    seeds = frontier.selectExpr("node AS source", "inflow AS after_0")
    seeded_edges = join_lookup(weighted_edges, seeds, "source", "left")
    edge_flows = seeded_edges
    for step in range(1, num_steps + 1):
        sum_exprs = (
            expr(f"sum(share * after_{hop - 1}) AS after_{hop}")
            for hop in range(1, step + 1)
        )
        node_inflows = (
            edge_flows.groupBy(col("target").alias("source"))
            .agg(*sum_exprs)
            .dropna(thresh=2)
        )
        # The sums are already partitioned by node, so a shuffle hash join adds no exchange, unlike a broadcast.
        edge_flows = seeded_edges.join(
            node_inflows.hint("shuffle_hash"), "source", "left"
        )
    stack_args = ", ".join(
        f"{depth + hop}, after_{hop}" for hop in range(1, num_steps + 1)
    )
    return node_inflows.selectExpr(
        "source AS node", f"stack({num_steps}, {stack_args}) AS (depth, inflow)"
    ).dropna()


def _teleport_terms(inflow_totals: dict[int, float], iterations: int) -> list[float]:
    """Return the teleport terms that make each iteration's scores sum to 1. ``inflow_totals[0]`` is the node count."""
    terms = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * inflow_totals.get(depth, 0.0)
            for depth, term in enumerate(reversed(terms), start=1)
        )
        terms.append((1 - propagated_mass) / inflow_totals.get(0, 1.0))
    return terms
