"""Compute RDF graph fingerprints that are invariant under blank node renaming.

Blank nodes are coloured by their neighbourhoods (colour refinement). A node whose colour is unique in
its graph is *resolved*: the colour can replace its identifier. Usually only a few nodes remain *unresolved*,
and these get an exact canonical form. If many remain, they are split into connected components, and each
large component is refined further as a separate graph until it splits or its colouring is stable. Stable
components with more than ``SMALL_CYCLIC_COMPONENT_EDGES`` edges are searched with distributed joins (see
``knots``), so no task holds more edges than that.

An edge table has ``scope`` (the graph ID), ``s_node`` and ``o_node`` (null unless unresolved) and a ``label``
that hashes everything else.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    struct,
    when,
)

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.canonical_form import canonical_form
from ontoprobe.operators.chains import follow_chains
from ontoprobe.operators.components import connected_components
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.knots import fingerprint_cyclic_components
from ontoprobe.operators.scratch import materialize

SMALL_COMPONENT_EDGES = 1000
SMALL_CYCLIC_COMPONENT_EDGES = 20_000

_HAS_UNRESOLVED_NODE = "s_node IS NOT NULL OR o_node IS NOT NULL"
_BOTH_NODES_UNRESOLVED = "s_node IS NOT NULL AND o_node IS NOT NULL"


def compute_graph_fingerprints(triples: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its fingerprint, ``shape``, given distinct triples.

    Within one call, equal fingerprints mean isomorphic graphs.
    """
    s_node, o_node = (expr(f"if({side}_kind = 'bnode', {side}, NULL)") for side in "so")
    s_term, o_term = (expr(f"if({side}_kind = 'bnode', NULL, {side})") for side in "so")
    label = fingerprint(
        s_term,
        "s_kind",
        "p",
        o_term,
        "o_kind",
        "o_datatype",
        "o_lang",
        s_node == o_node,
    )
    edges = triples.select(
        col("doc_id").alias("scope"),
        s_node.alias("s_node"),
        o_node.alias("o_node"),
        "p",
        label.alias("label"),
    )
    return _fingerprint_scopes(_refine_colours(materialize(edges))).withColumnRenamed(
        "scope", "doc_id"
    )


def _fingerprint_scopes(edges: DataFrame) -> DataFrame:
    """Return ``scope`` and ``shape``, a multiset hash of resolved edge labels and unresolved subgraph fingerprints."""
    hashes = edges.filter(f"NOT ({_HAS_UNRESOLVED_NODE})").select("scope", "label")
    small, large = _split_by_size(
        edges.filter(_HAS_UNRESOLVED_NODE), SMALL_COMPONENT_EDGES
    )
    hashes = hashes.union(_fingerprint_by_search(small))
    if large is not None:
        component_edges = _with_components(large)
        component_fingerprints = _fingerprint_components(
            component_edges.drop("scope").withColumnRenamed("part", "scope")
        ).toDF("part", "shape")
        hashes = hashes.union(
            component_edges.select("scope", "part")
            .distinct()
            .join(component_fingerprints, "part")
            .drop("part")
        )
    return hashes.groupBy("scope").agg(multiset_fingerprint("label").alias("shape"))


def _fingerprint_components(edges: DataFrame) -> DataFrame:
    small, large = _split_by_size(edges, SMALL_COMPONENT_EDGES)
    if large is None:
        return _fingerprint_by_search(small)
    label_count, unresolved_endpoint_count = _refinement_progress(large)
    refined = _refine_colours(_propagate_path_labels(large), _chain_positions(large))
    # The components cannot change until a node is resolved.
    while (progress := _refinement_progress(refined))[1] == unresolved_endpoint_count:
        if progress[0] == label_count:
            return _fingerprint_by_search(small).union(
                _fingerprint_stable_components(refined)
            )
        label_count = progress[0]
        refined = _refine_colours(refined)
    return _fingerprint_by_search(small).union(_fingerprint_scopes(refined))


def _fingerprint_stable_components(edges: DataFrame) -> DataFrame:
    """Fingerprint connected components with a stable colouring. Only those with multiple cycles need a search.

    A stable colouring determines a graph's universal cover (its unfolding into a tree). Together with the size,
    this identifies any graph with at most one cycle, i.e. with no more undirected edges than nodes.
    """
    nodes = edges.selectExpr(
        "scope", "explode(array_compact(array(s_node, o_node))) AS one", "NULL AS other"
    )
    undirected_edges = edges.filter("s_node != o_node").selectExpr(
        "scope", "least(s_node, o_node)", "greatest(s_node, o_node)"
    )
    cycle_flags = (
        nodes.union(undirected_edges)
        .distinct()
        .groupBy("scope")
        .agg(expr("2 * count(other) > count(*) AS is_knot"))
    )
    flagged_edges = materialize(join_lookup(edges, cycle_flags, "scope"))
    label_fingerprints = (
        flagged_edges.filter("NOT is_knot")
        .groupBy("scope")
        .agg(multiset_fingerprint("label").alias("shape"))
    )
    small, large = _split_by_size(
        flagged_edges.filter("is_knot").drop("is_knot"), SMALL_CYCLIC_COMPONENT_EDGES
    )
    fingerprints = label_fingerprints.union(_fingerprint_by_search(small))
    if large is None:
        return fingerprints
    return fingerprints.union(
        fingerprint_cyclic_components(
            large,
            _compute_colours(large),
            lambda trial_edges, hints: _fingerprint_scopes(
                _refine_colours(trial_edges, hints)
            ),
        )
    )


def _propagate_path_labels(edges: DataFrame) -> DataFrame:
    """Hash into each edge label the labels along its path of degree-2 nodes, in both directions.

    Pointer jumping doubles the distance covered in each iteration. Refinement alone would need one iteration
    per node of a path or cycle.
    """
    both_directions = (
        "stack(2, s_node, o_node, 0, o_node, s_node, 1) AS (tail, head, side)"
    )
    directed_edges = edges.filter("s_node != o_node").selectExpr(
        "scope", "label", both_directions
    )
    parallel_edges = directed_edges.withColumn(
        "view", fingerprint("side", "label")
    ).groupBy("scope", "tail", "head")
    arcs = materialize(parallel_edges.agg(multiset_fingerprint("view").alias("view")))
    neighbour_stats = arcs.groupBy("scope", "head").agg(
        F.min("tail"), F.max("tail"), count("*")
    )
    degree_two_nodes = materialize(
        neighbour_stats.toDF("scope", "head", "one", "other", "neighbours").filter(
            "neighbours = 2"
        )
    )
    next_arc = when(
        isnotnull("one"),
        fingerprint("scope", "head", expr("if(tail = one, other, one)")),
    )
    pointers = arcs.join(degree_two_nodes, ["scope", "head"], "left").withColumn(
        "step", fingerprint("scope", "tail", "head")
    )
    pointers = materialize(pointers.select("step", next_arc.alias("next"), "view"))

    max_path_length = (
        degree_two_nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    for _ in range(max_path_length.bit_length()):
        joined = pointers.join(pointers.toDF("next", "further", "rest"), "next", "left")
        pointers = materialize(
            joined.select("step", "further", fingerprint("view", "rest")).toDF(
                *pointers.columns
            )
        )
        if pointers.filter("next IS NOT NULL").isEmpty():
            break
    for tail, head in (("s_node", "o_node"), ("o_node", "s_node")):
        with_path_hash = edges.withColumn(
            "step", fingerprint("scope", tail, head)
        ).join(pointers, "step", "left")
        edges = with_path_hash.withColumn("label", fingerprint("label", "view")).select(
            *edges.columns
        )
    return materialize(edges)


def _split_by_size(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into those of scopes with at most ``max_edges`` edges and the rest (``None`` if there are none)."""
    oversized_scopes = edges.groupBy("scope").count().filter(col("count") > max_edges)
    if oversized_scopes.isEmpty():
        return edges, None
    large = materialize(join_lookup(edges, oversized_scopes, "scope", "left_semi"))
    return join_lookup(edges, oversized_scopes, "scope", "left_anti"), large


def _with_components(edges: DataFrame) -> DataFrame:
    node_pairs = edges.filter(_BOTH_NODES_UNRESOLVED).select(
        fingerprint("scope", "s_node"), fingerprint("scope", "o_node")
    )
    keyed_edges = edges.withColumn(
        "node", fingerprint("scope", coalesce("s_node", "o_node"))
    )
    joined = join_lookup(
        keyed_edges, connected_components(node_pairs.toDF("a", "b")), "node", "left"
    )
    return materialize(
        joined.select(*edges.columns, coalesce("component", "node").alias("part"))
    )


def _refinement_progress(edges: DataFrame) -> tuple:
    return tuple(
        edges.selectExpr(
            "count(DISTINCT scope, label)", "count(s_node) + count(o_node)"
        ).first()
    )


def _compute_colours(edges: DataFrame, hints: DataFrame | None = None) -> DataFrame:
    """Return ``scope, node, colour`` for each unresolved node, computed from its incident edges and ``hints``."""
    signatures = (
        edges.selectExpr(
            "scope", "label", "posexplode(array(s_node, o_node)) AS (side, node)"
        )
        .filter("node IS NOT NULL")
        .select("scope", "node", fingerprint("side", "label").alias("view"))
    )
    signatures = signatures if hints is None else signatures.union(hints)
    return materialize(
        signatures.groupBy("scope", "node").agg(
            multiset_fingerprint("view").alias("colour")
        )
    )


def _refine_colours(edges: DataFrame, hints: DataFrame | None = None) -> DataFrame:
    """Hash the colours of unresolved nodes into the edge labels, and resolve nodes whose colour is unique."""
    colours = _compute_colours(edges, hints)
    shared_colours = (
        colours.groupBy("scope", "colour")
        .agg((count("*") > 1).alias("is_open"))
        .filter("is_open")
    )
    nodes = join_lookup(colours, shared_colours, ["scope", "colour"], "left")
    for side in "so":
        endpoint_colours = nodes.selectExpr(
            "scope", f"node AS {side}_node", f"struct(colour, is_open) AS {side}"
        )
        edges = join_lookup(
            edges,
            endpoint_colours,
            ["scope", f"{side}_node"],
            "left",
            costly_rows=side == "o",
        )
    unresolved_nodes = (
        expr(f"if({side}.is_open, {side}_node, NULL) AS {side}_node") for side in "so"
    )
    label = fingerprint(col("s.colour").alias("s"), "label", col("o.colour").alias("o"))
    return materialize(
        edges.select("scope", *unresolved_nodes, "p", label.alias("label"))
    )


def _chain_positions(edges: DataFrame) -> DataFrame:
    """Compute each node's distance to the end of its single-successor chain, per predicate and overall.

    Refinement alone would need one iteration per element to distinguish the nodes of a list of identical values.
    """
    successors = (
        edges.filter(_BOTH_NODES_UNRESOLVED)
        .selectExpr("scope", "s_node", "o_node", "explode(array(p, '')) AS via")
        .groupBy("scope", "via", "s_node")
        .agg(F.min("o_node").alias("o_node"), F.max("o_node").alias("other"))
        .filter("o_node = other")
        .selectExpr(
            "struct(scope, via, s_node AS name) AS node",
            "struct(scope, via, o_node AS name) AS next",
        )
    )
    terminated_chains = follow_chains(materialize(successors)).filter("ended")
    return terminated_chains.select(
        "node.scope", "node.name", fingerprint("node.via", "steps")
    )


def _fingerprint_by_search(edges: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def compute_digests(graphs: pa.Array) -> pa.Array:
        forms = (
            canonical_form([tuple(edge.values()) for edge in graph])
            for graph in graphs.to_pylist()
        )
        return pa.array([form.digest for form in forms], pa.string())

    edge_lists = edges.groupBy("scope").agg(
        collect_list(struct("s_node", col("label").cast("string"), "o_node")).alias(
            "edges"
        )
    )
    return edge_lists.select(
        "scope", fingerprint(compute_digests("edges")).alias("shape")
    )
