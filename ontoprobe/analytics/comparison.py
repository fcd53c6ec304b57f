"""Compare an ontology across RDF syntaxes and across harvests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    expr,
    lag,
    struct,
    when,
)

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.isomorphism import compute_graph_fingerprints
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS, default_graph, is_ground


def _documents_with_baseline(documents: DataFrame) -> DataFrame:
    """Map each document to the lowest ``doc_id`` with the same harvest and IRI, skipping single-document groups."""
    groups = documents.groupBy("harvest_no", "iri").agg(
        F.min("doc_id").alias("baseline_doc_id"), count("*").alias("size")
    )
    return join_lookup(
        documents, groups.filter("size > 1"), ["harvest_no", "iri"]
    ).select("doc_id", "baseline_doc_id")


def diff_across_syntaxes(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Count each document's missing and extra triples relative to its baseline, per predicate.

    Triples with blank nodes are compared by count only. Differences are derived from each side's
    counts and their intersection, which avoids replicating the baseline's triples for every variant.
    """
    variants = materialize(_documents_with_baseline(documents))
    triples = materialize(
        join_lookup(default_graph(quads), variants, "doc_id")
        .select(
            "doc_id",
            "baseline_doc_id",
            "p",
            is_ground().alias("ground"),
            fingerprint(*TRIPLE_COLUMNS).alias("triple"),
        )
        .distinct()
    )
    baseline = triples.filter("doc_id = baseline_doc_id")
    compared = triples.filter("doc_id != baseline_doc_id")
    shared = join_lookup(
        compared.filter("ground"),
        baseline.filter("ground"),
        ["baseline_doc_id", "triple"],
        "left_semi",
    )
    baseline_counts = baseline.groupBy("baseline_doc_id", "p").agg(
        expr("count_if(ground) AS missing"),
        expr("-count_if(NOT ground) AS blank_delta"),
    )
    group_keys = ("doc_id", "p", "baseline_doc_id")
    return (
        join_lookup(
            variants.filter("doc_id != baseline_doc_id"),
            baseline_counts,
            "baseline_doc_id",
        )
        .selectExpr(*group_keys, "missing", "0 AS extra", "blank_delta")
        .union(compared.selectExpr(*group_keys, "0", "int(ground)", "int(NOT ground)"))
        .union(shared.selectExpr(*group_keys, "-1", "-1", "0"))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in ("missing", "extra", "blank_delta")))
        .filter("missing != 0 OR extra != 0 OR blank_delta != 0")
    )


def check_graph_isomorphism(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Check whether each document is the ``same`` graph as its baseline, ignoring blank node labels."""
    variants = materialize(_documents_with_baseline(documents))
    statements = join_lookup(default_graph(quads), variants, "doc_id", "left_semi")
    ground_fingerprints = (
        statements.filter(is_ground())
        .select("doc_id", fingerprint(*TRIPLE_COLUMNS).alias("triple"))
        .distinct()
        .groupBy("doc_id")
        .agg(multiset_fingerprint("triple").alias("ground"))
    )
    fingerprinted = materialize(variants.join(ground_fingerprints, "doc_id", "left"))
    # Blank nodes only need comparing when a baseline and at least one variant have identical ground triples.
    group_key = struct("baseline_doc_id", "ground").alias("kind")
    groups = fingerprinted.groupBy(group_key).agg(
        expr("count(*) > 1 AND bool_or(doc_id = baseline_doc_id) AS open")
    )
    candidates = materialize(
        join_lookup(
            fingerprinted.select("doc_id", group_key), groups.filter("open"), "kind"
        )
    )
    bnode_triples = join_lookup(
        default_graph(quads).filter(~is_ground()), candidates, "doc_id", "left_semi"
    )
    bnode_fingerprints = compute_graph_fingerprints(
        bnode_triples.select("doc_id", *TRIPLE_COLUMNS).distinct()
    )
    graphs = materialize(fingerprinted.join(bnode_fingerprints, "doc_id", "left"))
    baselines = graphs.filter("doc_id = baseline_doc_id").selectExpr(
        "baseline_doc_id", "struct(ground, shape) AS baseline"
    )
    verdict = (
        when(~equal_null("ground", "baseline.ground"), "ground_differs")
        .when(~equal_null("shape", "baseline.shape"), "blank_nodes_differ")
        .otherwise("same")
    )
    compared = join_lookup(
        graphs.filter("doc_id != baseline_doc_id"), baselines, "baseline_doc_id"
    )
    return compared.select("doc_id", "baseline_doc_id", verdict.alias("verdict"))


def diff_releases(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Return terms ``added``, ``removed`` or ``edited`` since the previous harvest of the same IRI and syntax."""
    harvests = documents.groupBy("iri", "rdf_format", "harvest_no").agg(
        F.max("doc_id").alias("new_doc_id")
    )
    previous_doc_id = lag("new_doc_id").over(
        Window.partitionBy("iri", "rdf_format").orderBy("harvest_no")
    )
    release_pairs = (
        harvests.select("new_doc_id", previous_doc_id.alias("old_doc_id"))
        .filter("old_doc_id IS NOT NULL")
        .selectExpr("*", "explode(array(new_doc_id, old_doc_id)) AS doc_id")
    )
    change_kind = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .otherwise("edited")
    )
    return (
        join_lookup(default_graph(quads).filter(is_ground()), release_pairs, "doc_id")
        .groupBy("new_doc_id", "old_doc_id", *TRIPLE_COLUMNS)
        .agg(
            expr("bool_or(doc_id = old_doc_id) AS in_old"),
            expr("bool_or(doc_id = new_doc_id) AS in_new"),
        )
        .groupBy(
            col("new_doc_id").alias("doc_id"), col("s").alias("term"), "old_doc_id"
        )
        .agg(
            change_kind.alias("change_kind"),
            expr("count_if(NOT in_old) AS added_triples"),
            expr("count_if(NOT in_new) AS removed_triples"),
        )
        .filter("added_triples + removed_triples > 0")
    )
