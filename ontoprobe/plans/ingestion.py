"""Queries that parse the uploads in ``rdf_files`` into statements, one query per syntax.

Each returns the deduplicated statements of the valid files, with blank node labels moved to ``s_label`` and
``o_label``. Invalid files produce no statements; the first error in each is written to ``errors_path``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ontoprobe.functions.media import served_syntax, syntax_from_suffix
from ontoprobe.jobs.context_fetch import fetch_contexts, table_source
from ontoprobe.operators.inspection import (
    deduplicate_statements,
    first_errors,
    is_success,
    filter_valid_statements,
)
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.readers import jsonld
from ontoprobe.readers.documents import read_statements, materialize_statements
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.tables import read_table


def uploaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads as documents, inferring the RDF syntax from the file extension."""
    files = read_table(spark, data_dir, "rdf_files")
    return files.select(
        col("file_id").alias("doc_id"),
        syntax_from_suffix("file_path").alias("rdf_format"),
        "base_iri",
        "body",
    )


def ingest_rdfxml(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.rdf``, ``.owl`` and ``.xml`` files into statements. External entities are never loaded."""
    return _ingest(spark, data_dir, "xml", errors_path).drop("g")


def ingest_turtle(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.ttl`` files into statements."""
    return _ingest(spark, data_dir, "turtle", errors_path).drop("g")


def ingest_n3(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.n3`` files that contain plain RDF into statements."""
    return _ingest(spark, data_dir, "n3", errors_path).drop("g")


def ingest_jsonld(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.jsonld`` and ``.json`` files into statements, with remote contexts from ``jsonld_contexts``."""
    return _ingest(spark, data_dir, "json-ld", errors_path)


def ingest_ntriples(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.nt`` files into statements."""
    return _ingest(spark, data_dir, "nt", errors_path).drop("g")


def ingest_nquads(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Parse the ``.nq`` and ``.nquads`` files into statements, keeping the graph column."""
    return _ingest(spark, data_dir, "nquads", errors_path)


def fetch_jsonld_contexts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch the remote contexts referenced by responses and uploads into ``output``.

    Contexts are read from the ``jsonld_contexts`` table instead of over HTTP.
    """
    responses = read_table(spark, data_dir, "exchanges").filter(is_success())
    jsonld_responses = responses.filter(
        served_syntax("content_type").isin(*jsonld.SYNTAXES)
    )
    jsonld_uploads = uploaded_documents(spark, data_dir).filter(
        col("rdf_format").isin(*jsonld.SYNTAXES)
    )
    documents = jsonld_responses.selectExpr(
        "'response ' || exchange_id AS doc_id", "url AS base_iri", "body"
    ).union(jsonld_uploads.selectExpr("'upload ' || doc_id", "base_iri", "body"))
    source = table_source(read_table(spark, data_dir, "jsonld_contexts"))
    return fetch_contexts(documents, source, output or scratch_path(spark, "contexts"))


def _ingest(
    spark: SparkSession, data_dir: str, syntax: str, errors_path: str | None
) -> DataFrame:
    contexts = read_table(spark, data_dir, "jsonld_contexts")
    parsed = materialize_statements(
        read_statements(
            uploaded_documents(spark, data_dir).repartition("doc_id"),
            contexts,
            [syntax],
        )
    )
    errors = write_table(
        first_errors(parsed), errors_path or scratch_path(spark, "errors")
    )
    return deduplicate_statements(filter_valid_statements(parsed, errors)).selectExpr(
        "doc_id AS file_id",
        "if(s_kind = 'bnode', NULL, s) AS s",
        "s_kind",
        "p",
        "if(o_kind = 'bnode', NULL, o) AS o",
        "o_kind",
        "o_datatype",
        "o_lang",
        "if(startswith(g, '_:'), '_:', g) AS g",
        "if(s_kind = 'bnode', s, NULL) AS s_label",
        "if(o_kind = 'bnode', o, NULL) AS o_label",
    )
