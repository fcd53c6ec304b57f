"""Graph traversals of arbitrary depth over prior versions, imports, superclasses and RDF lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from ontoprobe.analytics.archive import current_statements, direct_imports
from ontoprobe.operators.ancestry import compute_ancestry
from ontoprobe.operators.chains import trace_chains, walk_chains
from ontoprobe.operators.closure import transitive_closure
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.pagerank import pagerank
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import distinct_triples
from ontoprobe.operators.versions import declared_versions
from ontoprobe.vocabulary import RDF, RDFS


def version_lineage(quads: DataFrame) -> DataFrame:
    """Trace each declared version's predecessors until reaching a ``first_release``, a ``gap`` or a ``cycle``."""
    versions = materialize(
        declared_versions(quads)
        .filter("current_version IS NOT NULL")
        .groupBy(col("current_version").alias("node"))
        .agg(
            expr(
                "max_by(previous_version, doc_id) FILTER (WHERE previous_version IS NOT NULL)"
            ).alias("next")
        )
    )
    chains = materialize(
        versions.join(trace_chains(versions.filter("next IS NOT NULL")), "node", "left")
    )

    # A traversal that enters a cycle visits every node in it and stops just before returning to the entry node.
    cycle_nodes = chains.filter("steps = 0")
    cycle_steps = cycle_nodes.groupBy("cycle").agg((count("*") - 1).alias("lap"))
    terminal_nodes = materialize(
        join_lookup(cycle_nodes, cycle_steps, "cycle")
        .selectExpr("next AS end", "node AS oldest", "lap", "'cycle' AS ending")
        .union(
            versions.filter("next IS NULL").selectExpr(
                "node", "node", "0", "'first_release'"
            )
        )
    )
    return join_lookup(
        chains.withColumn("end", coalesce("end", "node")), terminal_nodes, "end", "left"
    ).selectExpr(
        "node AS version_iri",
        "next AS predecessor",
        "int(coalesce(steps, 0) + coalesce(lap, 0)) AS earlier_versions",
        "coalesce(oldest, end) AS oldest_version",
        "coalesce(ending, 'gap') AS ending",
    )


def import_closure(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Return each ontology's direct and transitive imports, flagging those present in the archive."""
    reachable = transitive_closure(direct_imports(documents, quads))
    archived = documents.selectExpr("iri AS target", "true AS found").distinct()
    return join_lookup(reachable, archived, "target", "left").selectExpr(
        "source AS iri",
        "target AS imported_iri",
        "distance",
        "found IS NOT NULL AS is_archived",
    )


def import_rank(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Compute each ontology's number of direct importers and its PageRank in the import graph."""
    imports = materialize(direct_imports(documents, quads).filter("source != target"))
    partial_counts = imports.selectExpr("target AS node", "1 AS importers").union(
        documents.selectExpr("iri", "0")
    )
    nodes = materialize(
        partial_counts.groupBy("node").agg(F.sum("importers").alias("importers"))
    )
    return nodes.join(pagerank(nodes, imports), "node").withColumnRenamed("node", "iri")


def class_hierarchy(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Compute each class's parents, ancestors and nearest root in the combined graph of all current ontologies."""
    is_subclass_edge = (col("p") == RDFS + "subClassOf") & expr(
        "s_kind = 'iri' AND o_kind = 'iri' AND s != o"
    )
    edges = current_statements(documents, quads.filter(is_subclass_edge)).selectExpr(
        "s AS node", "o AS next"
    )
    return compute_ancestry(materialize(edges.distinct())).selectExpr(
        "node AS class_iri",
        "parents",
        "ancestors",
        "in_cycle",
        "int(depth) AS depth",
        "root AS root_iri",
    )


def list_members(quads: DataFrame) -> DataFrame:
    """Return each RDF list's ordered members and its status: ``ok``, ``broken``, ``forked`` or ``cycle``."""
    triples = materialize(
        distinct_triples(
            quads.filter(col("p").isin(RDF + "first", RDF + "rest"))
        ).selectExpr(
            "struct(doc_id, s AS text, s_kind AS kind) AS node",
            "struct(doc_id, o AS text, o_kind AS kind) AS object",
            f"p = '{RDF}first' AS is_first",
        )
    )

    def is_nil(node: str) -> str:
        return f"({node}.text = '{RDF}nil' AND {node}.kind = 'iri')"

    # `ending` is the status the list gets if the traversal stops at this node.
    list_nodes = materialize(
        triples.groupBy("node")
        .agg(
            expr("count_if(is_first) AS firsts"),
            expr("count_if(NOT is_first) AS rests"),
            expr("max(object.text) FILTER (WHERE is_first) AS member"),
            expr("max(object) FILTER (WHERE NOT is_first) AS next"),
        )
        .selectExpr(
            "node",
            "next",
            f"if(firsts = 1 AND rests = 1 AND NOT {is_nil('node')}, member, NULL) AS member",
            f"""CASE WHEN {is_nil('node')} THEN 'ok'
                     WHEN firsts > 1 OR rests > 1 THEN 'forked'
                     WHEN firsts = 0 OR rests = 0 THEN 'broken'
                     WHEN {is_nil('next')} THEN 'ok'
                     ELSE 'cycle' END AS ending""",
        )
    )
    successors = (
        triples.filter("NOT is_first AND object != node")
        .selectExpr("object AS node")
        .distinct()
    )
    heads = list_nodes.join(successors, "node", "left_anti").selectExpr("node AS start")
    visited_nodes = walk_chains(heads, list_nodes.filter("ending = 'cycle'"))
    return (
        join_lookup(visited_nodes, list_nodes, "node", "left", costly_rows=True)
        .groupBy("start")
        .agg(
            expr(
                "sort_array(collect_list(struct(step, member)) FILTER (WHERE member IS NOT NULL)).member AS members"
            ),
            expr("max_by(coalesce(ending, 'broken'), step) AS ending"),
        )
        .selectExpr(
            "start.doc_id",
            "start.text AS head",
            "start.kind AS head_kind",
            "members",
            "size(members) AS member_count",
            "ending",
        )
    )
