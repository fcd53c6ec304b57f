"""Follow chains in a graph where each node has at most one successor: redirects, versions, list cells.

``links`` has one row per ``node`` that has a ``next``; a node without a row ends its chain. Nodes may
be of any orderable type, structs included. Each pass self-joins a jump table (pointer jumping), so the
distance covered at least doubles per pass and no chain is ever collected in a single task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct

from ontoprobe.operators.joins import fits_broadcast, join_lookup
from ontoprobe.operators.scratch import materialize

_JUMPS_PER_BROADCAST = 5


def follow_chains(
    links: DataFrame,
    max_steps: int | None = None,
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each node, return the node ``ahead`` after ``steps`` links and whether its chain ``ended`` there.

    A chain that has not ended enters a cycle or is longer than ``max_steps``. ``carry`` maps additional
    columns of ``links`` to the SQL function that combines their values along the chain.
    """
    pending = links.selectExpr(
        "node", "next AS ahead", "false AS ended", "1L AS steps", *(carry or ())
    )
    carry = {"steps": "try_add", **(carry or {})}
    finished, stride = [], 1
    while True:
        jump_table = _union_all(pending, *finished)
        num_jumps = _jumps_per_pass(jump_table)
        advanced = _apply_jumps(pending, jump_table, num_jumps, carry)
        stride = stride * (num_jumps + 1)
        if max_steps is not None and stride > max_steps:
            return _union_all(advanced, *finished)
        advanced = materialize(advanced)
        # If no chain ends in a pass, only cyclic ones remain: the pending node nearest any end would have reached it.
        if max_steps is None and not all(
            advanced.selectExpr("count_if(ended)", "count_if(NOT ended)").first()
        ):
            return _union_all(advanced, *finished)
        finished.append(advanced.filter("ended"))
        pending = advanced.filter("NOT ended")


def trace_chains(links: DataFrame) -> DataFrame:
    """For each node, return the ``end`` of its chain and the number of ``steps`` to reach it.

    A chain stops at a node without a successor or at the first node that lies on a cycle. In the
    second case ``cycle`` is the smallest node of that cycle; otherwise it is null.
    """
    links_with_min = links.withColumn("smallest", col("node"))
    followed = follow_chains(
        links_with_min, carry={"smallest": "least", "next": "coalesce"}
    )
    terminated = followed.filter("ended").selectExpr(
        "node", "ahead AS end", "steps", "if(false, node, NULL) AS cycle"
    )
    unterminated = followed.filter("NOT ended")
    if unterminated.isEmpty():
        return terminated

    cycles = _find_cycle_nodes(unterminated)
    non_cycle_links = unterminated.select("node", "next").join(
        cycles, "node", "left_anti"
    )
    cycle_entries = follow_chains(non_cycle_links).selectExpr(
        "node", "ahead AS end", "steps"
    )
    return _union_all(
        terminated,
        cycles.selectExpr("node", "node AS end", "0L AS steps", "cycle"),
        join_lookup(cycle_entries, cycles.withColumnRenamed("node", "end"), "end"),
    )


def walk_chains(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from each ``start``, with the 0-based ``step`` of its first visit."""
    visits = starts.selectExpr("start", "start AS node", "0L AS step")
    jump_table = links.select("node", "next")
    stride = 1
    finished = []
    while True:
        num_jumps = _jumps_per_pass(jump_table)
        exploded = _with_path(visits, jump_table, num_jumps).select(
            "start", "step", posexplode("path").alias("jumps", "node")
        )
        first_visit = F.min(col("step") + col("jumps").cast("bigint") * stride).alias(
            "step"
        )
        visits = materialize(
            exploded.filter("node IS NOT NULL")
            .groupBy("start", "node")
            .agg(first_visit)
        )
        stride *= num_jumps + 1
        active_starts = visits.filter(col("step") == stride - 1).select("start")
        if active_starts.isEmpty():
            return _union_all(visits, *finished)
        finished.append(join_lookup(visits, active_starts, "start", "left_anti"))
        visits = join_lookup(visits, active_starts, "start", "left_semi")
        extended = _with_path(
            jump_table.selectExpr("node AS origin", "next AS node"),
            jump_table,
            num_jumps,
        )
        jump_table = materialize(
            extended.selectExpr("origin AS node", f"path[{num_jumps}] AS next").filter(
                "next IS NOT NULL"
            )
        )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _jumps_per_pass(jump_table: DataFrame) -> int:
    """Return the joins per pass: several can reuse one broadcast, but it pays to drop ended chains between shuffles."""
    return _JUMPS_PER_BROADCAST if fits_broadcast(jump_table) else 1


def _apply_jumps(
    df: DataFrame, jump_table: DataFrame, num_jumps: int, carry: Mapping[str, str]
) -> DataFrame:
    """Advance each row by ``num_jumps`` jumps. Both inputs are materialized, so AQE splits skewed join keys."""
    lookup = jump_table.select(
        struct("ahead", "ended", *carry).alias("onward"), col("node").alias("ahead")
    )
    carry_exprs = [
        f"if(onward IS NULL, {name}, {func}({name}, onward.{name})) AS {name}"
        for name, func in carry.items()
    ]
    for _ in range(num_jumps):
        df = df.join(lookup, "ahead", "left").selectExpr(
            "node",
            "if(onward IS NULL, ahead, onward.ahead) AS ahead",
            "coalesce(onward.ended, true) AS ended",
            *carry_exprs,
        )
    return df


def _with_path(df: DataFrame, jump_table: DataFrame, num_jumps: int) -> DataFrame:
    """Add a ``path`` array of the row's ``node`` and the node reached by each jump, null past the chain's end."""
    passthrough_cols = [name for name in df.columns if name != "node"]
    df = df.withColumn("path", array("node"))
    for _ in range(num_jumps):
        df = join_lookup(df, jump_table, "node", "left").selectExpr(
            *passthrough_cols, "next AS node", "array_append(path, next) AS path"
        )
    return df


def _find_cycle_nodes(unterminated: DataFrame) -> DataFrame:
    """Return ``node`` and ``cycle`` for the nodes of unterminated chains that lie on a cycle.

    Nodes that are not the target of any jump are pruned until only cycles remain, and jumps are
    extended until each cycle's smallest node has propagated to all of its members.
    """
    while True:
        jump_targets = unterminated.groupBy(col("ahead").alias("node")).agg(
            F.min("smallest").alias("seen_before")
        )
        joined = materialize(unterminated.join(jump_targets, "node", "left"))
        if joined.filter("seen_before IS DISTINCT FROM smallest").isEmpty():
            return joined.selectExpr("node", "smallest AS cycle")
        candidates = joined.filter("seen_before IS NOT NULL")
        unterminated = materialize(
            _apply_jumps(
                candidates,
                candidates,
                _jumps_per_pass(candidates),
                {"smallest": "least"},
            )
        )
