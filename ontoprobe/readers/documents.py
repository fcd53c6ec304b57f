"""Dispatch each document to the reader for its syntax."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ontoprobe.functions.columns import null_string
from ontoprobe.operators.flat_map import DOCUMENT_BATCH_CONF
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS, normalize_literals
from ontoprobe.readers import jsonld, lines, rdfxml, turtle
from ontoprobe.readers.helpers.xml_elements import PART_SCHEMA
from ontoprobe.session import overriding

SYNTAXES = (*rdfxml.SYNTAXES, *turtle.SYNTAXES, *jsonld.SYNTAXES, *lines.SYNTAXES)

# Use smaller partitions: Spark sizes tasks by bytes, and parsing costs far more per byte than joining.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def stage_by_syntax(documents: DataFrame) -> DataFrame:
    """Materialize documents partitioned by ``rdf_format`` so that each reader scans only its own partitions."""
    with overriding(documents.sparkSession, _SMALL_TASK_CONF):
        return materialize(documents, partition_by=["rdf_format"])


def with_part_columns(documents: DataFrame) -> DataFrame:
    """Add any missing ``skipped``, ``stored_at`` and ``part`` columns, with defaults for unsplit, inline documents."""
    defaults = {
        "skipped": expr("0L"),
        "stored_at": null_string(),
        "part": lit(None).cast(PART_SCHEMA),
    }
    return documents.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in documents.columns
        }
    )


def read_statements(
    documents: DataFrame,
    contexts: DataFrame | None = None,
    syntaxes: Collection[str] = SYNTAXES,
) -> DataFrame:
    """Parse ``doc_id, rdf_format, base_iri, body`` into the quads table schema, plus an ``error`` column.

    Each document is either a single row or the rows produced by ``files.read_document_files``. Statements are
    returned as written, including duplicates. Pass ``syntaxes`` to exclude unneeded readers from the query plan.
    """
    readers = (
        (rdfxml.SYNTAXES, rdfxml.read_rdfxml),
        (turtle.SYNTAXES, turtle.read_turtle),
        (jsonld.SYNTAXES, partial(jsonld.read_jsonld, contexts=contexts)),
        (lines.SYNTAXES, lines.read_lines),
    )
    input_df = with_part_columns(documents).withColumn(
        "body", coalesce("body", lit(b""))
    )
    parsed_dfs = [
        reader(input_df.filter(col("rdf_format").isin(selected_syntaxes)))
        for supported_syntaxes, reader in readers
        if (
            selected_syntaxes := [
                syntax for syntax in supported_syntaxes if syntax in syntaxes
            ]
        )
    ]
    return with_term_kinds(reduce(DataFrame.unionByName, parsed_dfs)).select(
        "doc_id", "stmt_pos", *TRIPLE_COLUMNS, "g", "error"
    )


def materialize_statements(df: DataFrame) -> DataFrame:
    """Materialize ``read_statements`` output, or a DataFrame derived from it, so each document is parsed only once."""
    with overriding(df.sparkSession, _SMALL_TASK_CONF | DOCUMENT_BATCH_CONF):
        return materialize(df)


def with_term_kinds(statements: DataFrame) -> DataFrame:
    """Add ``s_kind`` and ``o_kind`` to a reader's output and normalize its literals to match the quads table."""

    def node_kind(col_name: str) -> Column:
        return expr(f"if(startswith({col_name}, '_:'), 'bnode', 'iri')")

    o_kind = when(col("is_literal"), "literal").otherwise(node_kind("o"))
    return normalize_literals(
        statements.withColumns({"s_kind": node_kind("s"), "o_kind": o_kind})
    )
