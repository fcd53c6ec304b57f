"""Group large cyclic components into isomorphism classes without collecting any component into a single task.

A *cyclic component* is a connected edge table (see ``isomorphism``) with multiple cycles, whose nodes colour
refinement cannot distinguish. Components with different labels are not isomorphic, so they are bucketed by label hash
(``kind``), and one that is alone in its bucket needs no search. Other buckets use individualization-refinement: one
node is individualized in the first component, the bucket's *representative* (``leader``). Another component is
isomorphic to it if and only if individualizing one of its own nodes of that colour gives the same fingerprint. Each
such *trial* is a copy of the edges under its own scope, so Spark refines all trials in parallel. Components that do
not match their representative are processed again, with a new one chosen from among them.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

# In a symmetric component the first trial usually matches. Later batches grow to about this many trials per component.
_MAX_TRIALS_PER_BATCH = 64

# Takes edges and ``scope, node, view`` hints that individualize a node, and returns ``scope`` and ``shape``.
Fingerprinter = Callable[[DataFrame, DataFrame], DataFrame]


def fingerprint_cyclic_components(
    edges: DataFrame, colours: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return ``scope`` and a ``shape`` fingerprint that isomorphic components share within this call.

    ``colours`` has the columns ``scope, node, colour``.
    """
    pending = edges.groupBy("scope").agg(multiset_fingerprint("label").alias("kind"))
    candidates = _select_candidates(colours)
    classes = None
    while not (pending := materialize(pending)).isEmpty():
        representatives = pending.groupBy("kind").agg(F.min("scope").alias("leader"))
        assignments = materialize(join_lookup(pending, representatives, "kind"))
        pending = _find_leader_mismatches(
            assignments, edges, candidates, fingerprinter
        ).select("scope", "kind")
        classified = assignments.join(pending, "scope", "left_anti").select(
            "scope", fingerprint("kind", "leader").alias("shape")
        )
        classes = materialize(
            classified if classes is None else classes.union(classified)
        )
    return pending.toDF("scope", "shape") if classes is None else classes


def _select_candidates(colours: DataFrame) -> DataFrame:
    """Return the nodes of each component's rarest colour, with their trial order as ``turn``. Turn 0 has one node."""
    colour_classes = colours.groupBy("scope", "colour").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    rarest_colours = colour_classes.groupBy("scope").agg(
        F.min(struct("size", "colour", "first")).alias("rarest")
    )
    nodes = join_lookup(
        colours, rarest_colours.select("scope", "rarest.*"), ["scope", "colour"]
    )
    return materialize(
        nodes.selectExpr(
            "scope",
            "node",
            "if(node = first, 0, 1 + pmod(xxhash64(node), size)) AS turn",
        )
    )


def _find_leader_mismatches(
    assignments: DataFrame,
    edges: DataFrame,
    candidates: DataFrame,
    fingerprinter: Fingerprinter,
) -> DataFrame:
    """Return the ``assignments`` for which no trial has the same fingerprint as the representative's first trial."""
    unmatched = assignments.filter("scope != leader")
    batch_start = 0
    batch_size = 1
    while not (
        remaining_candidates := join_lookup(
            candidates.filter(col("turn") >= batch_start), unmatched, "scope"
        )
    ).isEmpty():
        # Fingerprints are only comparable within one call, so every batch includes the representatives.
        representatives = unmatched.selectExpr(
            "leader AS scope", "leader", "kind"
        ).distinct()
        trials = remaining_candidates.filter(col("turn") < batch_start + batch_size)
        trials = trials.unionByName(
            candidates.filter("turn = 0").join(representatives, "scope")
        )
        trials = materialize(trials.withColumn("trial", fingerprint("scope", "node")))
        trial_edges = join_lookup(edges, trials.select("scope", "trial"), "scope")
        trial_edges = materialize(
            trial_edges.withColumn("scope", col("trial")).select(*edges.columns)
        )
        hints = _distances_from_origin(
            trial_edges, trials.selectExpr("trial AS scope", "node")
        )
        trial_fingerprints = materialize(
            trials.join(
                fingerprinter(trial_edges, hints).toDF("trial", "shape"), "trial"
            )
        )
        matched = trial_fingerprints.join(
            trial_fingerprints.filter("scope = leader"),
            ["leader", "shape"],
            "left_semi",
        )
        unmatched = materialize(unmatched.join(matched, "scope", "left_anti"))
        batch_start = batch_start + batch_size
        batch_size = min(8 * batch_size, _MAX_TRIALS_PER_BATCH)
    return unmatched


def _distances_from_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``scope, node`` and ``view``, a hash of the node's distance from the origin of its scope.

    Refinement would find this too, but it rewrites every edge in each iteration, whereas this breadth-first
    search writes only the frontier.
    """
    both_directions = "stack(2, s_node, o_node, o_node, s_node) AS (node, next)"
    adjacency = materialize(
        edges.filter("s_node != o_node").selectExpr("scope", both_directions).distinct()
    )
    previous_frontier = origins
    frontier = origins
    distances = origins.withColumn("distance", lit(0))
    for distance in count(1):
        neighbours = adjacency.join(
            frontier, ["scope", "node"], "left_semi"
        ).selectExpr("scope", "next AS node")
        previous_frontier, frontier = frontier, materialize(
            neighbours.subtract(frontier.union(previous_frontier))
        )
        if frontier.isEmpty():
            return distances.select(
                "scope", "node", fingerprint("distance").alias("view")
            )
        distances = distances.union(frontier.withColumn("distance", lit(distance)))
        distances = distances if distance % 32 else materialize(distances)
