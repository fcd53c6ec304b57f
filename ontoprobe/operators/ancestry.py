"""Compute the ancestor count, depth and root of every node in a hierarchy without enumerating all ancestors.

Most nodes have one parent. Their chains are resolved by pointer jumping, and their metrics are those of the
chain's end plus its length. Ancestors are enumerated only for *forks*, the nodes with multiple parents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ontoprobe.operators.chains import follow_chains, trace_chains, walk_chains
from ontoprobe.operators.closure import shortest_paths
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize


def compute_ancestry(edges: DataFrame) -> DataFrame:
    """Return ``node, parents, ancestors, in_cycle, depth, root`` for the edges ``node, next``.

    ``edges`` must be materialized, distinct and free of self-loops. ``root`` is the nearest node without
    parents, the smallest on ties, and null if none is reachable.
    """
    endpoints = edges.selectExpr("stack(2, node, 1, next, 0) AS (node, parents)")
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("parents").alias("parents"))
    )
    edges_with_counts = materialize(edges.join(nodes, "node"))
    links, forks = (
        edges_with_counts.filter(condition).drop("parents")
        for condition in ("parents = 1", "parents > 1")
    )
    chain_ends = materialize(trace_chains(links))

    fork_edges = forks.toDF("source", "node").join(chain_ends, "node", "left")
    paths = shortest_paths(
        fork_edges.selectExpr(
            "source", "coalesce(end, node) AS target", "1 + nvl(steps, 0) AS distance"
        )
    )
    return (
        nodes.join(_find_ancestors(links, forks, chain_ends, paths), "node", "left")
        .join(
            _find_nearest_roots(nodes.filter("parents = 0"), chain_ends, paths),
            "node",
            "left",
        )
        .fillna({"ancestors": 0, "in_cycle": False})
    )


def _find_nearest_roots(
    roots: DataFrame, chain_ends: DataFrame, paths: DataFrame
) -> DataFrame:
    root_paths = paths.join(roots.selectExpr("node AS target"), "target", "left_semi")
    fork_roots = root_paths.groupBy("source").agg(
        F.min(struct("distance", "target")).alias("nearest")
    )
    resolved = roots.selectExpr("node", "0L AS depth", "node AS root").union(
        fork_roots.select("source", "nearest.*")
    )
    resolved = materialize(resolved)
    chain_roots = chain_ends.join(resolved.toDF("end", "depth", "root"), "end")
    return resolved.union(chain_roots.selectExpr("node", "steps + depth", "root"))


def _find_ancestors(
    links: DataFrame, forks: DataFrame, chain_ends: DataFrame, paths: DataFrame
) -> DataFrame:
    indirect_starts = join_lookup(
        paths, forks.toDF("target", "start"), "target"
    ).select("source", "start")
    starts = materialize(indirect_starts.union(forks).distinct())
    visits = walk_chains(starts.select("start").distinct(), links)
    fork_ancestors = materialize(
        join_lookup(starts, visits, "start")
        .selectExpr("source AS end", "node")
        .distinct()
    )
    fork_counts = fork_ancestors.groupBy("end").agg(
        expr("count_if(node != end) AS ancestors"),
        expr("bool_or(node = end) AS in_cycle"),
    )

    # All nodes of a cycle reach the same nodes, so a chain is counted only up to where it enters one.
    cycle_nodes = chain_ends.filter("steps = 0")
    cycle_counts = join_lookup(
        cycle_nodes, cycle_nodes.groupBy("cycle").count(), "cycle"
    ).selectExpr("node", "count - 1", "true")
    fork_cycle_nodes = materialize(
        join_lookup(
            chain_ends.join(fork_ancestors, ["end", "node"], "left_semi"),
            fork_counts,
            "end",
        )
    )
    resolved = materialize(
        fork_counts.union(cycle_counts).union(
            fork_cycle_nodes.select("node", "ancestors", "in_cycle")
        )
    )
    chains = chain_ends.filter("steps > 0")
    if not fork_cycle_nodes.isEmpty():
        unresolved_links = materialize(
            links.join(resolved.selectExpr("end AS node"), "node", "left_anti")
        )
        chains = follow_chains(unresolved_links).withColumnRenamed("ahead", "end")
    chain_counts = chains.join(resolved, "end", "left").selectExpr(
        "node", "steps + nvl(ancestors, 0)", "false"
    )
    return resolved.withColumnRenamed("end", "node").union(chain_counts)
