"""JSON-LD 1.1 reader that validates values and converts them to RDF using column expressions.

Remote contexts are looked up in a table of ``url`` and ``body``, never fetched over the network.
"""

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from ontoprobe.functions.columns import null_string
from ontoprobe.functions.urls import SCHEME_PATTERN, is_absolute, resolve_reference
from ontoprobe.operators.closure import transitive_closure
from ontoprobe.operators.flat_map import DOCUMENT_BATCH_CONF, flat_map
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers.helpers.json_text import find_context_references, load_json
from ontoprobe.readers.helpers.jsonld_context import RemoteContexts
from ontoprobe.readers.helpers.jsonld_values import VALUE_SCHEMA, iter_value_rows
from ontoprobe.readers.terminals import IRI_CHARACTER, LANGUAGE
from ontoprobe.session import overriding
from ontoprobe.storage import read_chunks
from ontoprobe.vocabulary import RDF, XSD

SYNTAXES = ("json-ld",)
BROADCAST_CONTEXT_BYTES = 32 << 20

_IRI = rf"\A{SCHEME_PATTERN}(?>{IRI_CHARACTER}*)\z"
# Fast path for the most common object shapes, which are valid without further checks.
_VALID_SHAPES = (
    *("@id:string", "@id:string p", "@id:string @type:string p"),
    *(
        "@value:string",
        "@value:string @language:string",
        "@language:string @value:string",
    ),
)


def read_jsonld(documents: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """Parse JSON-LD documents into statements. Any error, such as a missing context, invalidates the whole document.

    Each document is either a single row or the rows produced by ``splitting.split_jsonld``.
    """
    values = _parse_values(documents, contexts)
    if not documents.filter("skipped > 0").isEmpty():
        values = _validate_across_parts(materialize(values))
    validated = values.withColumn("form", _object_kind()).withColumns(
        {"error": coalesce("error", _validation_error()), "term": _term()}
    )
    placeholder = array(
        _triple_struct(null_string(), null_string(), _resource_term(null_string()))
    )
    triples = when(isnull("error"), _build_triples()).otherwise(placeholder)
    statements = validated.select(
        "doc_id", "value_no", "g", "error", posexplode(triples)
    ).selectExpr(
        "doc_id",
        "if(error IS NULL, value_no + pos, value_no - shiftleft(1L, 62)) AS stmt_pos",
        "col.s",
        "col.p",
        "col.term.*",
        "g",
        "error",
    )
    return statements.filter(isnotnull("error") | _is_well_formed())


def _parse_values(documents: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """Parse documents into one row per value.

    A small context table is broadcast. A larger one is joined, so that each document receives only the
    contexts it references directly or transitively.
    """
    input_cols = ["base_iri", "body", "stored_at", "skipped"]
    if contexts is None or _total_context_bytes(contexts) <= BROADCAST_CONTEXT_BYTES:
        contexts_by_url = (
            {} if contexts is None else dict(contexts.select("url", "body").collect())
        )
    else:
        contexts_by_url = {}
        documents = _with_reachable_contexts(documents, contexts)
        input_cols = [*input_cols, "own"]
    broadcast_contexts = documents.sparkSession.sparkContext.broadcast(contexts_by_url)
    context_cache = {}

    def parse_document(
        base_iri: str,
        body: bytes,
        stored_at: str | None,
        skipped: int,
        doc_contexts: list | None = None,
    ) -> Iterator:
        body = b"".join(read_chunks(stored_at)) if stored_at else body
        return iter_value_rows(
            base_iri,
            body,
            RemoteContexts(
                dict(doc_contexts) if doc_contexts else broadcast_contexts.value,
                context_cache,
            ),
            skipped,
        )

    return flat_map(documents, ["doc_id"], parse_document, input_cols, VALUE_SCHEMA)


def _validate_across_parts(values: DataFrame) -> DataFrame:
    """Detect conflicting node indexes and rank errors across all parts of a split document.

    An unsplit document is decoded, parsed as JSON and then expanded, so errors are ranked in that order.
    """
    indexed_nodes = values.filter("index IS NOT NULL AND node IS NOT NULL").groupBy(
        "doc_id", "g", "node"
    )
    conflicts = indexed_nodes.agg(
        F.max("value_no").alias("value_no"),
        when(F.min("index") != F.max("index"), "conflicting indexes").alias("error"),
    ).filter("error IS NOT NULL")
    error = col("error")
    error_priority = (
        when(error.isNull(), 0)
        .when(error == "the text is not UTF-8", 4)
        .when(error == "half a surrogate pair is not JSON", 3)
        .when(error.rlike(r"(?: at byte \d++|(?:NaN|Infinity) is not JSON)\z"), 2)
        .otherwise(1)
    )
    combined = values.unionByName(conflicts, allowMissingColumns=True)
    return combined.withColumn(
        "value_no", col("value_no") - shiftleft(error_priority.cast("long"), 58)
    )


def _has_only_keys(*keys: str) -> Column:
    return col("shape").rlike(rf"\A(?:(?:{'|'.join(keys)})\S*+ ?)*+\z")


@cache
def _object_kind() -> Column:
    """Classify a value by the kind of JSON-LD object it is or expands to."""
    shape = col("shape")
    return (
        when(shape.contains("@value:"), "value")
        .when(shape.contains("@set:"), "set")
        .when(shape.contains("@list:"), "list")
        .when(isnotnull("node"), "node")
        .when(shape.isNull(), "scalar")
    )


@cache
def _validation_error() -> Column:
    shape = col("shape")
    form = col("form")
    kind = col("kind")
    has_valid_keys = _has_only_keys("@value", "@index", "@type") | _has_only_keys(
        "@value", "@index", "@language", "@direction"
    )
    has_datatype = shape.contains("@type:string") & is_absolute(get("types", 0))
    value_object_error = (
        when(~has_valid_keys, "invalid value object")
        .when(shape.rlike("@language:(?!string)"), "invalid @language")
        .when(~col("direction").isin("null", '"ltr"', '"rtl"'), "invalid @direction")
        .when(kind.isNull() | (kind == "json"), None)
        .when(
            kind.isin("array", "object")
            | (shape.contains("@language:") & (kind != "string")),
            "invalid @value",
        )
        .when(shape.contains("@type:") & ~has_datatype, "invalid typed value")
    )
    object_error = (
        when(shape.isin(*_VALID_SHAPES), None)
        .when(shape.rlike(r"(@(?!type|included)\w++:).*\1"), "a keyword is given twice")
        .when(shape.rlike("@(?:id|index):(?!string)"), "@id or @index is not a string")
        .when(exists("types", isnull), "invalid @type")
        .when(form == "value", value_object_error)
        .when(
            form.isin("set", "list")
            & ~(_has_only_keys("@set", "@index") | _has_only_keys("@list", "@index")),
            "invalid list",
        )
    )
    placement_error = (
        when(form == "node", None)
        .when(col("is_reverse"), "a reverse property has a value that is no node")
        .when(col("property") == "@included", "invalid @included value")
        .when(
            isnotnull("property") & isnull("parent"),
            "a literal is indexed by a property",
        )
    )
    return coalesce(object_error, placement_error)


def _resource_term(name: Column) -> Column:
    return _object_term(name, lit(False), null_string(), null_string())


def _object_term(*fields: Column) -> Column:
    return struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ("o", "is_literal", "o_datatype", "o_lang"))
        )
    )


def _triple_struct(s: Column, p: Column | str, term: Column) -> Column:
    return struct(s.alias("s"), lit(p).alias("p"), term.alias("term"))


def _list_node(head_col: str, index: Column) -> Column:
    return when(index == 0, col(head_col)).otherwise(
        format_string("%s.%d", head_col, index)
    )


def _list_node_or_nil(index: Column) -> Column:
    return when(index < col("size"), _list_node("node", index)).otherwise(RDF + "nil")


@cache
def _term() -> Column:
    """Convert a value to an RDF term. Numbers and booleans use the canonical lexical form of their datatype."""
    kind = col("kind")
    coerced_type = col("datatype")
    explicit_type = coalesce(
        get("types", 0), when(~coerced_type.startswith("@"), coerced_type)
    )
    is_integer = col("text").rlike(r"\A-?[0-9]{1,21}\z") & ~explicit_type.eqNullSafe(
        XSD + "double"
    )
    is_double = (kind == "number") & ~is_integer.eqNullSafe(True)
    canonical_double = regexp_replace(
        "scientific", r"(?<=[0-9])0*E(?:\+|(-))0*(?=[0-9])", "E$1"
    )
    native_type = (
        when(is_double, "double")
        .when(kind == "number", "integer")
        .when(kind == "boolean", "boolean")
    )
    datatype = when(kind == "json", RDF + "JSON").otherwise(
        coalesce(explicit_type, concat(lit(XSD), native_type))
    )
    language = when((kind == "string") & explicit_type.isNull(), col("language"))
    literal = _object_term(
        when(is_double, canonical_double).otherwise(col("text")),
        lit(True),
        datatype,
        language,
    )
    resource = when(col("form") == "list", _list_node_or_nil(lit(0))).otherwise(
        col("node")
    )
    return when(kind.isNull(), _resource_term(resource)).otherwise(literal)


@cache
def _build_triples() -> Column:
    """Build the array of triples for a value: the link to its parent, its types, and a list's ``rdf:rest`` chain."""
    node, parent, predicate, term = map(col, ("node", "parent", "property", "term"))
    parent_triple = (
        when(
            predicate == "@list",
            _triple_struct(_list_node("parent", col("item_no")), RDF + "first", term),
        )
        .when(
            col("is_reverse"), _triple_struct(node, predicate, _resource_term(parent))
        )
        .otherwise(_triple_struct(parent, predicate, term))
    )

    def build_type_triple(type_name: Column) -> Column:
        return _triple_struct(node, RDF + "type", _resource_term(type_name))

    def build_rest_triple(index: Column) -> Column:
        return _triple_struct(
            _list_node("node", index),
            RDF + "rest",
            _resource_term(_list_node_or_nil(index + 1)),
        )

    triple_arrays = array(
        when(predicate != "@included", array(parent_triple)),
        when(col("form") == "node", transform("types", build_type_triple)),
        when(
            node.isNotNull() & isnotnull("map_type"),
            array(build_type_triple(col("map_type"))),
        ),
        when(
            col("size") > 0,
            transform(sequence(lit(0), col("size") - 1), build_rest_triple),
        ),
    )
    return flatten(array_compact(triple_arrays))


@cache
def _is_well_formed() -> Column:
    """Check that a statement has no relative IRI, blank predicate or malformed language tag, as JSON-LD drops those."""
    node_pattern = rf"\A_:|{_IRI}"
    s, p, o, graph, datatype, language = map(
        col, ("s", "p", "o", "g", "o_datatype", "o_lang")
    )
    return (
        s.rlike(node_pattern)
        & p.rlike(_IRI)
        & (col("is_literal") | o.rlike(node_pattern))
        & (graph.isNull() | graph.rlike(node_pattern))
        & (datatype.isNull() | datatype.rlike(_IRI))
        & (language.isNull() | language.rlike(rf"\A{LANGUAGE}\z"))
    )


def _total_context_bytes(contexts: DataFrame) -> int:
    return contexts.selectExpr(
        "coalesce(sum(octet_length(url) + octet_length(body)), 0)"
    ).first()[0]


def extract_context_urls(documents: DataFrame) -> DataFrame:
    """Materialize a ``doc_id`` and ``url`` row for each context a document references. Invalid JSON yields no rows."""

    def extract_references(
        body: bytes | str | None, stored_at: str | None = None
    ) -> list[tuple]:
        try:
            value = load_json(
                b"".join(read_chunks(stored_at)) if stored_at else body or b""
            )
        except ValueError:
            return []
        return [(reference,) for reference in find_context_references(value)]

    input_cols = [name for name in ("body", "stored_at") if name in documents.columns]
    references = flat_map(
        documents,
        ["doc_id", "base_iri"],
        extract_references,
        input_cols,
        "reference STRING",
    )
    context_urls = references.select(
        "doc_id", resolve_reference(col("base_iri"), col("reference")).alias("url")
    )
    with overriding(documents.sparkSession, DOCUMENT_BATCH_CONF):
        return materialize(context_urls)


def _with_reachable_contexts(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    context_edges = extract_context_urls(
        contexts.selectExpr("url AS doc_id", "url AS base_iri", "body")
    )
    reachable = transitive_closure(context_edges.toDF("source", "target")).selectExpr(
        "source AS named", "target AS url"
    )
    reachable = reachable.unionByName(contexts.selectExpr("url AS named", "url"))
    direct_references = extract_context_urls(documents).toDF("doc_id", "named")
    required_urls = materialize(
        join_lookup(direct_references, reachable, "named")
        .select("doc_id", "url")
        .distinct()
    )
    context_map = map_from_entries(collect_list(struct("url", "body"))).alias("own")
    return documents.join(
        join_lookup(required_urls, contexts, "url").groupBy("doc_id").agg(context_map),
        "doc_id",
        "left",
    )
