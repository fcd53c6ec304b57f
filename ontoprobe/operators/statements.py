"""Deduplication and pattern matching over a table of RDF statements.

A document's *triples* are its distinct statements in the default graph. Terms are compared by kind
and exact text; literals also by datatype and language. Blank node labels are local to a ``doc_id``.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    size,
    when,
)

from ontoprobe.operators.spreading import (
    materialize_in_small_splits,
    repartition_by_size,
)
from ontoprobe.vocabulary import RDF, XSD

TRIPLE_COLUMNS = ("s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang")

# Subject, predicate and object. Each is an IRI, the wildcard "?", or a variable such as "?x".
TriplePattern = tuple[str, str, str]


def normalize_literals(quads: DataFrame) -> DataFrame:
    """Normalize literals by replacing the ``xsd:string`` datatype with null and lowercasing language tags."""
    return quads.withColumns(
        {
            "o_datatype": nullif("o_datatype", lit(XSD + "string")),
            "o_lang": lower("o_lang"),
        }
    )


def default_graph(quads: DataFrame) -> DataFrame:
    """Return the normalized statements in the default graph, including duplicates."""
    return normalize_literals(quads.filter("g IS NULL")).drop("g")


def distinct_triples(
    quads: DataFrame, group_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Deduplicate default-graph triples within ``group_cols``, keeping the position of the first occurrence.

    An empty ``group_cols`` deduplicates across all documents.
    """
    repartitioned = repartition_by_size(
        default_graph(quads), *group_cols, *TRIPLE_COLUMNS
    )
    return repartitioned.groupBy(*group_cols, *TRIPLE_COLUMNS).agg(
        F.min("stmt_pos").alias("stmt_pos")
    )


def compact_statements(quads: DataFrame) -> DataFrame:
    """Deduplicate statements per document and graph, counting the distinct positions at which each occurs."""
    return (
        repartition_by_size(normalize_literals(quads), "doc_id", *TRIPLE_COLUMNS, "g")
        .groupBy("doc_id", *TRIPLE_COLUMNS, "g")
        .agg(
            F.min("stmt_pos").alias("stmt_pos"),
            count_distinct("stmt_pos").alias("times_stated"),
        )
        .select("doc_id", "stmt_pos", *TRIPLE_COLUMNS, "g", "times_stated")
    )


def triple_counts(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Return exact per-document counts of default-graph triples, triples in any graph, and named graphs.

    The shuffle key includes the whole triple, so a very large document does not cause partition skew.
    """
    triples = (
        repartition_by_size(normalize_literals(quads), "doc_id", *TRIPLE_COLUMNS)
        .groupBy("doc_id", *TRIPLE_COLUMNS)
        .agg(bool_or(isnull("g")).alias("in_default_graph"))
        .select("doc_id", "in_default_graph")
    )
    graphs = quads.filter("g IS NOT NULL").select("doc_id", "g").distinct()
    counts = (
        triples.unionByName(graphs, allowMissingColumns=True)
        .unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            count_if("in_default_graph").alias("triple_count"),
            count("in_default_graph").alias("all_graphs_count"),
            count("g").alias("named_graphs"),
        )
    )
    return materialize_in_small_splits(counts, quads)


def is_ground() -> Column:
    """True for a statement without blank nodes."""
    return expr("s_kind != 'bnode' AND o_kind != 'bnode'")


def has_object(*iris: str) -> Column:
    """True if the object is one of the given IRIs. A literal with the same text does not match."""
    return col("o").isin(*iris) & (col("o_kind") == "iri")


def declares_type(*classes: str) -> Column:
    """True for an ``rdf:type`` statement whose object is one of the given classes."""
    return (col("p") == RDF + "type") & has_object(*classes)


def matches(pattern: TriplePattern) -> Column:
    """Build a filter condition from a triple pattern. A repeated variable must bind to the same term."""
    term_cols = (
        (col("s"), col("s_kind")),
        (col("p"), lit("iri")),
        (col("o"), col("o_kind")),
    )
    conditions, bindings = [], {}
    for pattern_term, (text, kind) in zip(pattern, term_cols, strict=True):
        if not pattern_term.startswith("?"):
            conditions += [text == pattern_term, kind == "iri"]
        elif pattern_term in bindings:
            conditions += [
                text == bindings[pattern_term][0],
                kind == bindings[pattern_term][1],
            ]
        elif pattern_term != "?":
            bindings[pattern_term] = text, kind
    return reduce(operator.and_, conditions, lit(True))


def match_patterns(
    quads: DataFrame, patterns: Mapping[str, TriplePattern]
) -> DataFrame:
    """Return the triples that match each named pattern, using a single scan."""
    # Column-to-column comparisons cannot be pushed down to Parquet, so the scan filter treats variables as wildcards.
    scan_patterns = (
        tuple("?" if term.startswith("?") else term for term in pattern)
        for pattern in patterns.values()
    )
    names = array_compact(
        array(*(when(matches(pattern), name) for name, pattern in patterns.items()))
    )
    matching = quads.filter(reduce(operator.or_, map(matches, scan_patterns))).filter(
        size(names) > 0
    )
    return distinct_triples(matching).select(
        explode(names).alias("pattern_name"),
        "doc_id",
        "stmt_pos",
        "s",
        "s_kind",
        "p",
        "o",
        "o_kind",
    )
