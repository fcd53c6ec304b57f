"""Serialize graphs as RDF/XML, Turtle, N3, JSON-LD or N-Triples using only column expressions.

Triples are grouped into single-subject descriptions that are serialized independently, so a large graph is written
by many tasks and only the resulting bytes are concatenated. The output never depends on a base IRI or remote context.
"""

import operator
import re
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from ontoprobe.functions.columns import let, null_string, translate
from ontoprobe.functions.urls import is_absolute, local_name
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers.rdfxml import SYNTAX_NAMES
from ontoprobe.readers.terminals import IRI_CHARACTER, LANGUAGE, NAME_PART, NAME_START
from ontoprobe.sinks.output import sort_for_file_output, write_text_files
from ontoprobe.vocabulary import OWL, RDF, RDFS, SKOS, XSD

# Namespace prefixes declared in Turtle and XML output.
PREFIXES = {"rdf": RDF, "rdfs": RDFS, "owl": OWL, "xsd": XSD, "skos": SKOS}
# Subjects with more triples than this are split across several descriptions.
TRIPLES_PER_DESCRIPTION = 1000

# Escape sequences for string literals and XML. The escape character comes first to avoid double escaping.
_STRING_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = _TEXT_ESCAPES | {'"': "&quot;", "\t": "&#9;", "\n": "&#10;"}

_STANDARD_VOCABULARY_IRI = (
    rf"\A(?:{'|'.join(map(re.escape, PREFIXES.values()))})[A-Za-z]\w*+\z"
)
_XML_CONTROLS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r"
)
_XML_TEXT = rf"\A(?>[^{_XML_CONTROLS}\uFFFE-\uFFFF]*)\z"
_LATIN = r"A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF"
_TURTLE_HEADER_FOOTER = (
    "\n".join(f"@prefix {prefix}: <{iri}> ." for prefix, iri in PREFIXES.items()),
    None,
)
_NAMESPACES = "".join(
    f'\n    xmlns:{prefix}="{iri}"' for prefix, iri in PREFIXES.items()
)
# Text written before and after the descriptions, by format.
_HEADERS_AND_FOOTERS = {
    "xml": (
        f'<?xml version="1.0" encoding="UTF-8"?>\n<rdf:RDF{_NAMESPACES}>',
        "</rdf:RDF>",
    ),
    "turtle": _TURTLE_HEADER_FOOTER,
    "n3": _TURTLE_HEADER_FOOTER,
    "json-ld": ("[", "]"),
    "nt": ("# N-Triples", None),
}


class GraphWriteResult(NamedTuple):
    files: DataFrame
    """Target rows that were written, with the ``uri`` and ``size`` of each output file."""
    refused: DataFrame
    """Rejected target rows, with the ``reason`` the graph cannot be serialized in the requested format."""


def write_graphs(
    triples: DataFrame,
    targets: DataFrame,
    folder: str,
    in_large_graph: Column | None = None,
) -> GraphWriteResult:
    """Write one file per row of ``targets`` (``doc_id``, ``rdf_format``, ``file_path``), overwriting existing files.

    Both inputs must be materialized. ``triples`` has the quads schema, and its ``stmt_pos`` determines subject order.
    Blank nodes are relabeled. A document with no triples produces a valid file containing an empty graph.

    Callers that already have triple counts can pass ``in_large_graph``, a predicate for whether a triple's graph
    ``is_large``. Only matching triples are then scanned for large subjects.
    """
    is_xml = col("rdf_format").eqNullSafe("xml")
    has_xml, has_other = targets.select(bool_or(is_xml), bool_or(~is_xml)).first()
    xml_error = obstacle("xml") if has_xml else null_string()
    other_error = obstacle("nt") if has_other else null_string()
    error_columns = {"in_xml": xml_error, "elsewhere": other_error}
    descriptions = _group_by_subject(triples, error_columns, in_large_graph)
    graphs = descriptions.groupBy("doc_id").agg(
        F.min("place").alias("first_place"), *map(_min_with_alias, error_columns)
    )
    reason = "if(rdf_format = 'xml', in_xml, elsewhere) AS reason"
    validated = materialize(
        targets.join(graphs, "doc_id", "left").selectExpr(
            *targets.columns, "first_place", reason
        )
    )

    writable = validated.filter("reason IS NULL").drop("reason")
    # Both sides are materialized, so AQE can split a skewed document without an extra pass to detect it.
    bodies = descriptions.drop(*error_columns).join(writable, "doc_id")
    header, footer = (
        translate(
            col("rdf_format"),
            {name: pair[i] for name, pair in _HEADERS_AND_FOOTERS.items()},
        )
        for i in (0, 1)
    )
    boilerplate = writable.select(
        "file_path",
        posexplode(array(header, lit(None), footer)).alias("section", "frame"),
    )
    rows = bodies.withColumn("section", lit(1)).unionByName(
        boilerplate.dropna(), allowMissingColumns=True
    )
    ordered = sort_for_file_output(rows, "file_path", "section", "place")
    files = write_text_files(
        ordered.select(
            "file_path", coalesce("frame", _serialize_subject()).alias("line_text")
        ),
        folder,
    )
    written = writable.join(files, "file_path")
    rejected = validated.filter("reason IS NOT NULL")
    return GraphWriteResult(written.drop("first_place"), rejected.drop("first_place"))


def is_large(triple_count: str) -> Column:
    """Check whether a graph or subject has more than ``TRIPLES_PER_DESCRIPTION`` triples."""
    return col(triple_count) > TRIPLES_PER_DESCRIPTION


def obstacle(syntax: str) -> Column:
    """Return the reason a triple cannot be serialized in ``syntax``, or null. Only RDF/XML has different rules."""
    iris = (
        expr("if(s_kind = 'iri', s, NULL)"),
        "p",
        expr("if(o_kind = 'iri', o, NULL)"),
        "o_datatype",
    )
    error = (
        when(~reduce(operator.and_, map(is_absolute, iris)), "an IRI is relative")
        .when(
            isnotnull("o_datatype") & isnotnull("o_lang"),
            "a literal has both a datatype and a language",
        )
        .when(col("o_lang") == "", "a language tag is empty")
    )
    if syntax != "xml":
        has_invalid_char = ~concat_ws("", *iris).rlike(rf"\A(?>{IRI_CHARACTER}*)\z")
        return error.when(
            has_invalid_char, "an IRI holds a character that IRIs may not"
        ).when(~col("o_lang").rlike(rf"\A{LANGUAGE}\z"), "a language tag is malformed")
    all_text = concat_ws("", *iris, expr("if(o_kind = 'literal', o, NULL)"), "o_lang")
    is_reserved = col("p").isin(*SYNTAX_NAMES, RDF + "Description", RDF + "li")
    lacks_local_name = ~substring("p", -1, 1).between("a", "z") & (
        _xml_local_name(col("p")) == ""
    )
    return (
        error.when(~all_text.rlike(_XML_TEXT), "XML 1.0 lacks one of the characters")
        .when(
            is_reserved,
            format_string("<%s> belongs to the syntax and cannot be a property", "p"),
        )
        .when(lacks_local_name, format_string("<%s> does not end in an XML name", "p"))
    )


def quote_literal(text: Column) -> Column:
    """Quote and escape a string for N-Triples, N-Quads or Turtle."""
    return concat(lit('"'), _escape(text, _STRING_ESCAPES), lit('"'))


def _group_by_subject(
    triples: DataFrame, error_columns: dict[str, Column], in_large_graph: Column | None
) -> DataFrame:
    """Collect each subject's ``values``, sorted by predicate with types first, and its document sort key ``place``.

    Large subjects are salted into several groups. The same pass computes the minimum of each of ``error_columns``.
    """
    subject_key = ["doc_id", "s", "s_kind"]
    candidates = triples if in_large_graph is None else triples.filter(in_large_graph)
    large_subjects = materialize(
        candidates.groupBy(*subject_key).count().filter(is_large("count"))
    )
    salt = expr(
        f"coalesce(pmod(xxhash64(p, o), count DIV {TRIPLES_PER_DESCRIPTION} + 1), 0) AS share"
    )
    labels = {
        term: expr(f"if({term}_kind = 'bnode', concat('_:b', hex({term})), {term})")
        for term in "so"
    }
    value = struct(col("p") != RDF + "type", "p", "o", "o_kind", "o_datatype", "o_lang")
    grouped = (
        join_lookup(triples, large_subjects, subject_key, "left")
        .withColumns(error_columns | labels)
        .groupBy(*subject_key, salt)
    )
    grouped = grouped.agg(
        sort_array(collect_list(value)).alias("values"),
        *map(_min_with_alias, ["stmt_pos", *error_columns]),
    )
    sort_key = struct("stmt_pos", "s", "share").alias("place")
    return materialize(grouped.select(*subject_key, "values", sort_key, *error_columns))


def _min_with_alias(name: str) -> Column:
    return F.min(name).alias(name)


@cache
def _serialize_subject() -> Column:
    syntax = col("rdf_format")
    return (
        when(syntax == "xml", _serialize_rdfxml())
        .when(syntax.isin("turtle", "n3"), _serialize_turtle())
        .when(syntax == "json-ld", _serialize_jsonld())
        .when(syntax == "nt", _serialize_ntriples())
    )


def _join_values(text: Callable[..., Column], separator: str = "") -> Column:
    return array_join(transform("values", text), separator)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), escapes.items(), text
    )


def _concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any part is null."""
    return concat(*map(lit, parts))


def _format_iri_ref(iri: Column) -> Column:
    return _concat("<", iri, ">")


def _to_prefixed_name(iri: Column) -> Column:
    """Return the prefixed name of a standard vocabulary term, or null for any other IRI."""
    prefix = translate(
        substring_index(iri, "#", 1),
        {namespace[:-1]: alias for alias, namespace in PREFIXES.items()},
    )
    return when(
        iri.rlike(_STANDARD_VOCABULARY_IRI),
        _concat(prefix, ":", substring_index(iri, "#", -1)),
    )


def _format_subject(name: Callable[[Column], Column]) -> Column:
    return when(col("s_kind") == "bnode", col("s")).otherwise(name(col("s")))


def _format_object(value: Column, name: Callable[[Column], Column]) -> Column:
    annotation = coalesce(
        _concat("@", value["o_lang"]), _concat("^^", name(value["o_datatype"])), lit("")
    )
    literal = when(
        value["o_kind"] == "literal", concat(quote_literal(value["o"]), annotation)
    )
    return literal.when(value["o_kind"] == "bnode", value["o"]).otherwise(
        name(value["o"])
    )


def _repeats_predicate(value: Column, index: Column) -> Column:
    return value["p"].eqNullSafe(get("values", index - 1)["p"])


def _serialize_ntriples() -> Column:
    def format_triple(value: Column) -> Column:
        return _concat(
            _format_subject(_format_iri_ref),
            " ",
            _format_iri_ref(value["p"]),
            " ",
            _format_object(value, _format_iri_ref),
            " .",
        )

    return _join_values(format_triple, "\n")


def _serialize_turtle() -> Column:
    def format_iri(iri: Column) -> Column:
        return coalesce(_to_prefixed_name(iri), _format_iri_ref(iri))

    def format_property(value: Column, index: Column) -> Column:
        predicate = when(value["p"] == RDF + "type", "a").otherwise(
            format_iri(value["p"])
        )
        property_start = _concat(
            when(index == 0, "").otherwise(" ;"), "\n    ", predicate, " "
        )
        object_prefix = when(_repeats_predicate(value, index), ",\n        ").otherwise(
            property_start
        )
        return concat(object_prefix, _format_object(value, format_iri))

    return _concat(
        "\n", _format_subject(format_iri), _join_values(format_property), " ."
    )


def _serialize_jsonld() -> Column:
    def to_json_object(**members: Column) -> Column:
        fields = struct(
            *(value.alias("@" + keyword) for keyword, value in members.items())
        )
        return to_json(fields, {"ignoreNullFields": "true"})

    # IRIs that passed validation contain no characters that need JSON escaping.
    def format_property(value: Column, index: Column) -> Column:
        literal = to_json_object(
            value=value["o"], type=value["o_datatype"], language=value["o_lang"]
        )
        term = when(value["o_kind"] == "literal", literal).otherwise(
            to_json_object(id=value["o"])
        )
        property_start = _concat(
            when(index == 0, "").otherwise("]"), ',\n    "', value["p"], '": ['
        )
        return concat(
            when(_repeats_predicate(value, index), ", ").otherwise(property_start), term
        )

    separator = when(col("place") == col("first_place"), " ").otherwise(",")
    return _concat(
        separator, ' { "@id": "', col("s"), '"', _join_values(format_property), "] }"
    )


def _xml_local_name(iri: Column) -> Column:
    """Return the longest suffix that is an XML name, or "". Prefer Latin letters, which every XML edition allows."""
    # Trim first: the regexes are retried at every position, and a name never spans a slash or a hash.
    iri = local_name(iri)
    latin_name = regexp_extract(iri, rf"[{_LATIN}_][{_LATIN}_0-9.\-]*+\z", 0)
    return when(latin_name != "", latin_name).otherwise(
        regexp_extract(iri, rf"[{NAME_START}_][{NAME_PART}.]*+\z", 0)
    )


def _serialize_rdfxml() -> Column:
    def format_attribute(name: str, text: Column) -> Column:
        return _concat(f' {name}="', _escape(text, _ATTRIBUTE_ESCAPES), '"')

    def format_node_ref(kind: Column, text: Column, iri_attribute: str) -> Column:
        node_id = _concat(' rdf:nodeID="', substr(text, lit(3)), '"')
        return when(kind == "bnode", node_id).otherwise(
            format_attribute(iri_attribute, text)
        )

    def format_property(value: Column) -> Column:
        def format_element(tag: Column) -> Column:
            namespace = when(
                tag.startswith("n:"),
                left(value["p"], length(value["p"]) - length(tag) + 2),
            )
            attributes = {
                "xmlns:n": namespace,
                "rdf:datatype": value["o_datatype"],
                "xml:lang": value["o_lang"],
            }
            text = _concat(">", _escape(value["o"], _TEXT_ESCAPES), "</", tag, ">")
            reference = _concat(
                format_node_ref(value["o_kind"], value["o"], "rdf:resource"), "/>"
            )
            suffix = when(value["o_kind"] == "literal", text).otherwise(reference)
            return concat_ws(
                "",
                lit("\n    <"),
                tag,
                *(format_attribute(*pair) for pair in attributes.items()),
                suffix,
            )

        return let(
            coalesce(
                _to_prefixed_name(value["p"]),
                _concat("n:", _xml_local_name(value["p"])),
            ),
            format_element,
        )

    subject_ref = format_node_ref(col("s_kind"), col("s"), "rdf:about")
    return _concat(
        "  <rdf:Description",
        subject_ref,
        ">",
        _join_values(format_property),
        "\n  </rdf:Description>",
    )
