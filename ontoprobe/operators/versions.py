"""Extract the ontology versions that a document declares.

An *ontology subject* has ``owl:Ontology`` as an object under any predicate. Among the triples of such
subjects, the last ``owl:versionIRI`` gives the current version and, independently, the last
``owl:priorVersion`` gives the previous one. Duplicate triples take the position of their first occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, struct, when

from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import default_graph, distinct_triples, has_object
from ontoprobe.vocabulary import OWL

VERSION_PREDICATES = {"current": OWL + "versionIRI", "previous": OWL + "priorVersion"}


def _is_ontology_marker() -> Column:
    return has_object(OWL + "Ontology")


def _is_version_statement() -> Column:
    return col("p").isin(*VERSION_PREDICATES.values())


def is_header_statement() -> Column:
    """True for the small subset of statements that can affect a document's versions."""
    return isnull("g") & (_is_ontology_marker() | _is_version_statement())


def ontology_subjects(quads: DataFrame) -> DataFrame:
    """Return the distinct ontology subjects as ``doc_id, s, s_kind``."""
    return (
        default_graph(quads)
        .filter(_is_ontology_marker())
        .select("doc_id", "s", "s_kind")
        .distinct()
    )


def version_statements(quads: DataFrame, *fields: str) -> DataFrame:
    """Return the version triples of ontology subjects for the given ``fields`` (``current``, ``previous``)."""
    candidates = quads.filter(
        col("p").isin([VERSION_PREDICATES[field] for field in fields])
    )
    ontology_versions = join_lookup(
        candidates, ontology_subjects(quads), ["doc_id", "s", "s_kind"], "left_semi"
    )
    return distinct_triples(ontology_versions).select(
        "doc_id", "stmt_pos", "s", "o", "o_kind"
    )


def last_versions(header: DataFrame, *doc_cols: str) -> DataFrame:
    """Return the last ``current`` and ``previous`` version per ``doc_id``, each as ``struct(stmt_pos, o)``.

    ``header`` must already be deduplicated. A row without a triple still keeps its document in the result.
    The document-level columns in ``doc_cols`` are passed through.
    """
    statement = struct("stmt_pos", "o")
    last_aggs = (
        F.max(when(col("p") == p, statement)).alias(field)
        for field, p in VERSION_PREDICATES.items()
    )
    return (
        header.groupBy("doc_id", *doc_cols, "s", "s_kind")
        .agg(bool_or(_is_ontology_marker()).alias("is_ontology"), *last_aggs)
        .groupBy("doc_id", *doc_cols)
        .agg(
            *(
                expr(f"max({field}) FILTER (WHERE is_ontology) AS {field}")
                for field in VERSION_PREDICATES
            )
        )
    )


def declared_versions(quads: DataFrame, also_for: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, current_version, previous_version`` for documents with header statements or in ``also_for``."""
    header = distinct_triples(quads.filter(is_header_statement()))
    if also_for is not None:
        header = header.unionByName(also_for.select("doc_id"), allowMissingColumns=True)
    return last_versions(header).selectExpr(
        "doc_id", "current.o AS current_version", "previous.o AS previous_version"
    )


def version_summary(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Return the declared versions of every document in either table, with nulls where none is declared."""
    return declared_versions(
        quads,
        also_for=documents.select("doc_id").union(quads.select("doc_id")).distinct(),
    )


def version_declarations(quads: DataFrame) -> DataFrame:
    """Return every version triple with its audit outcome: ``reported``, ``overridden`` or ``ignored``."""
    header = materialize(distinct_triples(quads.filter(is_header_statement())))
    subjects = (
        header.filter(_is_ontology_marker())
        .selectExpr("doc_id", "s", "s_kind", "true AS is_ontology")
        .distinct()
    )
    joined = join_lookup(
        header.filter(_is_version_statement()),
        subjects,
        ["doc_id", "s", "s_kind"],
        "left",
    )
    joined = join_lookup(
        joined, last_versions(header), "doc_id", "left", costly_rows=True
    )
    outcome = (
        when(isnull("is_ontology"), "ignored")
        .when(expr("stmt_pos IN (current.stmt_pos, previous.stmt_pos)"), "reported")
        .otherwise("overridden")
    )
    field = when(col("p") == VERSION_PREDICATES["current"], "current").otherwise(
        "previous"
    )
    return joined.select(
        "doc_id",
        "stmt_pos",
        field.alias("version_field"),
        "s",
        "o",
        "o_kind",
        outcome.alias("outcome"),
    )
