"""N-Triples and N-Quads, read entirely with built-in expressions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    transform,
    when,
)

from ontoprobe.functions.columns import let
from ontoprobe.functions.text import utf8_text
from ontoprobe.functions.urls import SCHEME_PATTERN
from ontoprobe.readers.pieces import chunk_and_repartition
from ontoprobe.readers.terminals import (
    IRI_TEXT,
    LANGUAGE,
    NAME_PART,
    NAME_START,
    quoted_text_pattern,
    unescape,
)

SYNTAXES = ("nt", "nquads")
LINES_PER_CHUNK = 2000

_WHITESPACE = r"[ \t]*+"
# Once its brackets are gone, an IRI must not pass for an absent term or a blank node.
_IRI = rf"<(?![>_]|\\(?:u|U0000)005[Ff])({IRI_TEXT})>"
_NODE = rf"(?:{_IRI}|(_:[{NAME_START}_:0-9](?:\.*+[{NAME_PART}:]++)*+))"
_LITERAL = rf"""(")({quoted_text_pattern('"')})"(?:{_WHITESPACE}\^\^{_WHITESPACE}{_IRI}|{_WHITESPACE}@({LANGUAGE}))?+"""
_LINE_END = rf"{_WHITESPACE}(?:#(?s:.*+))?+\z"
_STATEMENT = rf"\A{_WHITESPACE}{_NODE}{_WHITESPACE}{_IRI}{_WHITESPACE}(?:{_NODE}|{_LITERAL}){_WHITESPACE}{_NODE}?+{_WHITESPACE}\.{_LINE_END}"

# The groups of _STATEMENT behind each field. One replacement extracts them all in a single match.
_FIELDS = {
    "s": "$1$2",
    "p": "$3",
    "o": "$4$5$7",
    "quote": "$6",
    "o_datatype": "$8",
    "o_lang": "$9",
    "g": "$10$11",
}


def read_lines(documents: DataFrame) -> DataFrame:
    """Cut bodies into runs of lines, spread those of long ones over the cluster and parse each line."""
    runs = lit(rf"(?:(?>[^\r\n]*)(?:\r\n?+|\n|\z)){{1,{LINES_PER_CHUNK}}}+")

    def cut(some: DataFrame) -> DataFrame:
        texts = regexp_extract_all(utf8_text(col("body")), runs, 0)
        return some.select(
            "doc_id",
            "rdf_format",
            "skipped",
            posexplode_outer(texts).alias("piece_no", "piece"),
        )

    pieces = chunk_and_repartition(documents, cut)
    # Java splits at a single character without a pattern.
    split = when(col("piece").contains("\r"), F.split("piece", r"\r\n?+|\n")).otherwise(
        F.split("piece", "\n")
    )
    lines = pieces.select("*", posexplode_outer(split).alias("offset", "line_text"))
    line_no = expr(f"coalesce(skipped + piece_no * {LINES_PER_CHUNK}L + offset + 1, 0)")
    parsed = parse_lines(
        lines.select("doc_id", "rdf_format", line_no.alias("line_no"), "line_text")
    )
    return parsed.withColumnRenamed("line_no", "stmt_pos").drop(
        "rdf_format", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the statement of each ``line_text``, or an ``error``, judging every line on its own.

    Also needs ``rdf_format`` and ``line_no``. Blank and comment lines are dropped. A null line
    stands for bytes that are not UTF-8.
    """
    is_filler = regexp_like("line_text", lit(rf"\A{_LINE_END}"))
    stated = lines.filter(isnull("line_text") | ~is_filler)
    return (
        stated.withColumn("fields", _extract_fields())
        .withColumns(_statement_columns())
        .drop("fields")
    )


@cache
def _extract_fields() -> Column:
    """The unescaped ``_FIELDS`` of a line. A line that does not match stays whole, as a single field."""
    line = col("line_text")
    split = F.split(regexp_replace(line, _STATEMENT, "\n".join(_FIELDS.values())), "\n")
    has_escapes = line.contains("\\")
    return let(
        split,
        lambda raw: when(
            has_escapes & (size(raw) > 1), transform(raw, unescape)
        ).otherwise(raw),
    )


@cache
def _statement_columns() -> dict[str, Column]:
    s, p, o, quote, datatype, language, graph = (
        get("fields", index) for index in range(len(_FIELDS))
    )
    is_literal = quote != ""
    iris = concat_ws("\n", s, p, when(~is_literal, o), datatype, graph)
    problem = (
        when(p.isNull(), "is not a statement")
        .when((graph != "") & (col("rdf_format") == "nt"), "has a fourth term")
        .when(
            ~iris.rlike(rf"\A(?:(?:{SCHEME_PATTERN}|_:)(?>[^\n]*)\n*+)++\z"),
            "has a relative IRI",
        )
    )
    error = when(isnull("line_text"), "the text is not UTF-8").otherwise(
        concat(format_string("line %d ", "line_no"), problem)
    )
    empty = lit("")
    return {
        "s": s,
        "p": p,
        "o": o,
        "is_literal": is_literal,
        "o_datatype": nullif(datatype, empty),
        "o_lang": nullif(language, empty),
        "g": nullif(graph, empty),
        "error": error,
    }
