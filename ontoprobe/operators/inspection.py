"""Parse documents, count their triples and extract their versions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from ontoprobe.functions.media import served_syntax
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS
from ontoprobe.operators.versions import is_header_statement, last_versions
from ontoprobe.readers.documents import (
    read_statements,
    materialize_statements,
    stage_by_syntax,
    with_part_columns,
)
from ontoprobe.readers.files import read_document_files

# Outcome messages written to the audit table.
PARSED = "Parsed"
UNKNOWN_FORMAT = "Unknown format"
PARSE_ERROR = "Parse error:"

OUTCOME_COLUMNS = (
    "parsed_successfully",
    "triple_count",
    "current_version",
    "previous_version",
    "message",
    "detail",
)


class IngestResult(NamedTuple):
    statements: DataFrame
    """Deduplicated statements of the valid documents, with the columns of the quads table."""
    status: DataFrame
    """Every input row without its body, plus ``OUTCOME_COLUMNS`` and ``stored_statements``."""


class ParsedDocuments(NamedTuple):
    rows: DataFrame
    """Materialized output of ``deduplicate_statements`` for all documents, valid or not."""
    errors: DataFrame
    """The first error of each invalid document, as returned by ``first_errors``."""
    status: DataFrame
    """Same as ``IngestResult.status``."""

    def statements(
        self, documents: DataFrame | None = None, *document_columns: str
    ) -> DataFrame:
        """Return ``IngestResult.statements``, optionally filtered to the ``doc_id`` values in a materialized table.

        The ``document_columns`` of that table are added to the statements. They must have one value per document.
        """
        if documents is None:
            valid_statements = filter_valid_statements(self.rows, self.errors)
        else:
            # Filter the document list instead, so the statements go through only one join. Both sides are
            # materialized, which lets adaptive query execution (AQE) split the skewed partition of a large document.
            valid_docs = materialize(
                filter_valid_statements(
                    documents.select("doc_id", *document_columns), self.errors
                ).distinct()
            )
            valid_statements = self.rows.join(valid_docs, "doc_id")
        return valid_statements.select(
            "doc_id", "stmt_pos", *TRIPLE_COLUMNS, "g", *document_columns
        )


def is_success() -> Column:
    """Match complete responses with status 200. Other statuses, including 203 and 206, are not parsed."""
    return expr("status_code = 200 AND error_text IS NULL")


def deduplicate_statements(statements: DataFrame) -> DataFrame:
    """Deduplicate statements and errors within each document, keeping the first position of each."""
    return statements.groupBy("doc_id", *TRIPLE_COLUMNS, "g", "error").agg(
        F.min("stmt_pos").alias("stmt_pos")
    )


def first_errors(statements: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the first ``error`` of each invalid document."""
    return (
        statements.filter("error IS NOT NULL")
        .groupBy("doc_id")
        .agg(min_by("error", "stmt_pos").alias("error"))
    )


def filter_valid_statements(statements: DataFrame, errors: DataFrame) -> DataFrame:
    """Drop all rows of any document that has an error."""
    return join_lookup(statements, errors.select("doc_id"), "doc_id", "left_anti")


def ingest(documents: DataFrame, contexts: DataFrame | None = None) -> IngestResult:
    """Parse documents of any mix of syntaxes once and materialize the statements. Input as for ``read_statements``."""
    staged = stage_by_syntax(documents)
    manifest = (
        with_part_columns(staged)
        .filter("skipped = 0")
        .drop("body", "skipped", "stored_at", "part")
    )
    parsed = ingest_staged(manifest, staged, contexts)
    return IngestResult(parsed.statements(), parsed.status)


def ingest_staged(
    manifest: DataFrame, staged: DataFrame, contexts: DataFrame | None = None
) -> ParsedDocuments:
    """Ingest the output of ``stage_by_syntax``, with a status for each ``doc_id, rdf_format`` in ``manifest``."""
    statements = materialize_statements(
        deduplicate_statements(read_statements(staged, contexts))
    )
    summaries = _summarize(statements)
    # The summaries already hold each document's first error, which avoids rescanning the statements.
    return ParsedDocuments(
        statements,
        first_errors(summaries.select("doc_id", "fault.*")),
        _with_outcome(manifest, summaries),
    )


def inspect_staged(
    manifest: DataFrame, staged: DataFrame, contexts: DataFrame | None = None
) -> DataFrame:
    """Return only the status from ``ingest_staged``. Statements are aggregated on read and never materialized."""
    return _with_outcome(
        manifest, _summarize(deduplicate_statements(read_statements(staged, contexts)))
    )


def inspect_responses(
    responses: DataFrame,
    contexts: DataFrame | None = None,
    reached: DataFrame | None = None,
) -> DataFrame:
    """Return ``rdf_format`` and ``OUTCOME_COLUMNS`` per distinct ``exchange_id``, limited to ``reached`` if given.

    Also requires ``url``, ``content_type`` and ``body``. The content type determines the syntax. Duplicate
    bodies from the same URL, such as those served regardless of the Accept header, are parsed only once.
    """
    inspected = inspect_staged(*stage_responses(responses, reached), contexts)
    return inspected.select("exchange_id", "rdf_format", *OUTCOME_COLUMNS)


def stage_responses(
    responses: DataFrame, reached: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ``exchange_id, rdf_format, doc_id`` per response, and the distinct documents staged for the readers.

    Bodies are shuffled only once, to deduplicate them. A response may reference a file by ``uri``, ``size`` and
    ``file_sha256`` instead of having an inline body.
    """
    if reached is None and "uri" not in responses.columns:
        return _stage_in_one_scan(_with_doc_id(responses))
    exchanges = list_responses(responses, reached)
    first_exchanges = exchanges.groupBy("doc_id").agg(
        F.min("exchange_id").alias("exchange_id")
    )
    return exchanges, stage_bodies(responses, first_exchanges)


def list_responses(
    responses: DataFrame, reached: DataFrame | None, *columns: str
) -> DataFrame:
    """Hash the bodies without shuffling them, and materialize ``exchange_id, rdf_format, doc_id`` plus ``columns``."""
    exchanges = _with_doc_id(responses).select(
        "exchange_id", "rdf_format", "doc_id", *columns
    )
    return materialize(
        (
            exchanges if reached is None else exchanges.join(reached, "exchange_id")
        ).distinct()
    )


def stage_bodies(responses: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Stage the document of each ``exchange_id, doc_id`` in ``selected_ids`` for the readers."""
    file_columns = [name for name in ("uri", "size") if name in responses.columns]
    rdf_responses = _with_doc_id(responses).filter("rdf_format IS NOT NULL")
    bodies = rdf_responses.select(
        "exchange_id", "rdf_format", "base_iri", "body", *file_columns
    )
    selected_bodies = bodies.join(
        selected_ids.select("exchange_id", "doc_id"), "exchange_id"
    ).dropDuplicates(["exchange_id"])
    staged = stage_by_syntax(selected_bodies.drop("exchange_id"))
    if (
        file_columns
        and not (file_docs := staged.filter("uri IS NOT NULL").drop("body")).isEmpty()
    ):
        inline_docs = staged.filter("uri IS NULL").drop(*file_columns)
        return inline_docs.unionByName(
            stage_by_syntax(read_document_files(file_docs)), allowMissingColumns=True
        )
    return staged


def _with_doc_id(responses: DataFrame) -> DataFrame:
    """Add ``rdf_format``, ``base_iri``, ``body_sha256`` and, if the syntax is known, their hash as ``doc_id``."""
    digests = [
        *{"file_sha256"}.intersection(responses.columns),
        sha2(coalesce("body", lit(b"")), 256),
    ]
    key_columns = {
        "rdf_format": served_syntax("content_type"),
        "base_iri": col("url"),
        "body_sha256": coalesce(*digests),
    }
    doc_id = unhex(substring(sha2(concat_ws(" ", *key_columns), 256), 1, 32))
    return responses.withColumns(key_columns).withColumn(
        "doc_id", when(isnotnull("rdf_format"), doc_id)
    )


def _stage_in_one_scan(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage all bodies in one scan by splitting each response into an ID-only row and a body-only row."""
    row_pair = array(
        expr("struct(exchange_id, '' AS base_iri, X'' AS body, 'exchanges' AS folder)"),
        expr(
            "struct(0L AS exchange_id, base_iri, coalesce(body, X'') AS body, rdf_format AS folder)"
        ),
    )
    rows = responses.selectExpr("*", "rdf_format AS served_as").select(
        "doc_id", "served_as", inline(row_pair)
    )
    staged = stage_by_syntax(
        rows.filter("folder IS NOT NULL")
        .distinct()
        .withColumnRenamed("folder", "rdf_format")
    )
    exchanges = staged.filter("rdf_format = 'exchanges'").selectExpr(
        "exchange_id", "served_as AS rdf_format", "doc_id"
    )
    return exchanges, staged.filter("rdf_format != 'exchanges'").drop(
        "exchange_id", "served_as"
    )


def _summarize(statements: DataFrame) -> DataFrame:
    """Compute each document's counts, versions and first error in one pass over its distinct statements."""
    header = when(isnull("error") & is_header_statement(), struct(*TRIPLE_COLUMNS))
    partial_counts = statements.groupBy("doc_id", header.alias("header"), "error").agg(
        F.min("stmt_pos").alias("stmt_pos"),
        count_if(isnull("g")).alias("triples"),
        count("*").alias("statements"),
    )
    # Selecting the first error requires a sort, so it runs after the counting. Each window partition then holds
    # only the document's header rows plus one more, regardless of how many statements and errors it has.
    counts_by_header = partial_counts.groupBy("doc_id", "header").agg(
        F.min(when(isnotnull("error"), struct("stmt_pos", "error"))).alias("fault"),
        F.min("stmt_pos").alias("stmt_pos"),
        F.sum("triples").alias("triples"),
        F.sum("statements").alias("statements"),
    )
    doc_window = Window.partitionBy("doc_id")
    totals = {
        "triples": F.sum("triples").over(doc_window),
        "statements": F.sum("statements").over(doc_window),
        "fault": F.min("fault").over(doc_window),
    }
    headers_before_error = counts_by_header.withColumns(totals).withColumn(
        "header", expr("if(stmt_pos > fault.stmt_pos, NULL, header)")
    )
    return materialize_statements(
        last_versions(headers_before_error.select("*", "header.*"), *totals)
    )


def _with_outcome(documents: DataFrame, summaries: DataFrame) -> DataFrame:
    is_parsed = expr("rdf_format IS NOT NULL AND fault IS NULL")
    message = (
        when(is_parsed, PARSED)
        .when(isnull("rdf_format"), UNKNOWN_FORMAT)
        .otherwise(PARSE_ERROR)
    )
    return documents.join(summaries, "doc_id", "left").select(
        *documents.columns,
        is_parsed.alias("parsed_successfully"),
        zeroifnull(when(is_parsed, col("triples"))).alias("triple_count"),
        col("current.o").alias("current_version"),
        col("previous.o").alias("previous_version"),
        message.alias("message"),
        col("fault.error").alias("detail"),
        zeroifnull(when(is_parsed, col("statements"))).alias("stored_statements"),
    )
