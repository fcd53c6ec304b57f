"""Export an archive's current ontologies as a single N-Quads dump, with one named graph per ontology."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
)

from ontoprobe.analytics.archive import current_statements
from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS
from ontoprobe.readers.documents import with_term_kinds
from ontoprobe.readers.lines import parse_lines
from ontoprobe.sinks.output import safe_overwrite_writer, write_table
from ontoprobe.sinks.rdf_text import quote_literal

_QUAD_COLUMNS = (*TRIPLE_COLUMNS, "g")


class NQuadsExport(NamedTuple):
    exported: DataFrame
    """``doc_id``, ``stmt_pos`` and the terms of each exported statement, using the dump's blank node labels."""
    quarantine: DataFrame
    """The rejected statements, with the same columns plus a ``reason``."""


def export_nquads(documents: DataFrame, quads: DataFrame, output: str) -> NQuadsExport:
    """Write N-Quads part files to ``output/dump`` and rejected rows to ``output/quarantine``, overwriting both.

    A triple is exported only if it round-trips through serialization and parsing. The written dump is then parsed
    again and compared with the expected statements; any mismatch raises an error.
    """
    grouped = current_statements(documents, quads).groupBy(
        "doc_id", col("iri").alias("g"), *TRIPLE_COLUMNS
    )
    relabelled = grouped.agg(F.min("stmt_pos").alias("stmt_pos")).withColumns(
        {
            term: expr(
                f"if({term}_kind = 'bnode', concat('_:d', doc_id, 'x', hex({term})), {term})"
            )
            for term in "so"
        }
    )
    line = format_nquads_line()
    single_line = when(line.rlike(r"[\r\n]"), "-").otherwise(line)
    serialized = relabelled.select(
        "doc_id",
        "stmt_pos",
        struct(*_QUAD_COLUMNS).alias("quad"),
        single_line.alias("line_text"),
    )
    reason = coalesce(
        regexp_replace("error", r"\Aline 0", "the line"),
        when(
            ~equal_null(struct(*_QUAD_COLUMNS), "quad"),
            "the line reads back as another statement",
        ),
    )
    validated = materialize(
        _parse_nquads_lines(serialized).select(
            "doc_id", "stmt_pos", "quad.*", reason.alias("reason")
        )
    )

    exported = validated.filter("reason IS NULL").drop("reason")
    safe_overwrite_writer(exported.select(line), f"{output}/dump").format("text").save()
    written = _parse_nquads_lines(
        documents.sparkSession.read.text(f"{output}/dump").toDF("line_text")
    )
    if _checksum(written, "error") != _checksum(
        validated.filter("reason IS NULL"), "reason"
    ):
        raise RuntimeError(
            f"{output}/dump does not hold exactly the exported statements."
        )
    return NQuadsExport(
        exported,
        write_table(validated.filter("reason IS NOT NULL"), f"{output}/quarantine"),
    )


def format_nquads_line() -> Column:
    """Format the quad columns as an N-Quads line. Blank nodes must already have the ``_:`` prefix."""

    def format_node(term: str) -> Column:
        return expr(f"if({term}_kind = 'bnode', {term}, concat('<', {term}, '>'))")

    annotation = expr(
        "coalesce(concat('@', o_lang), concat('^^<', o_datatype, '>'), '')"
    )
    literal = when(
        col("o_kind") == "literal", concat(quote_literal(col("o")), annotation)
    )
    return concat(
        format_node("s"),
        lit(" <"),
        "p",
        lit("> "),
        literal.otherwise(format_node("o")),
        expr("' <' || g || '> .'"),
    )


def _parse_nquads_lines(lines: DataFrame) -> DataFrame:
    return with_term_kinds(
        parse_lines(lines.selectExpr("*", "'nquads' AS rdf_format", "0 AS line_no"))
    )


def _checksum(statements: DataFrame, error_col: str) -> tuple:
    return (
        statements.select(fingerprint(*_QUAD_COLUMNS, error_col).alias("quad"))
        .agg(multiset_fingerprint("quad"))
        .first()[0]
    )
