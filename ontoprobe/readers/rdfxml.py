"""RDF/XML reader that implements the RDF 1.1 XML Syntax grammar as column expressions over a table of elements."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from ontoprobe.functions.columns import null_string
from ontoprobe.functions.urls import is_absolute
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.readers.helpers.xml_elements import ELEMENT_SCHEMA, element_rows
from ontoprobe.vocabulary import RDF

SYNTAXES = ("xml",)


def _rdf_iris(*names: str) -> list[str]:
    return [RDF + name for name in names]


# Names reserved by the RDF/XML syntax, including obsolete ones.
SYNTAX_NAMES = _rdf_iris(
    "RDF",
    "ID",
    "about",
    "parseType",
    "resource",
    "nodeID",
    "datatype",
    "aboutEach",
    "aboutEachPrefix",
    "bagID",
)
# An element may have at most one attribute from the list for its kind; a property element may also have rdf:ID.
_NODE_ATTRIBUTES = _rdf_iris("ID", "about", "nodeID")
_PROPERTY_ATTRIBUTES = _rdf_iris("parseType", "resource", "nodeID", "datatype")


def read_rdfxml(documents: DataFrame) -> DataFrame:
    """Parse RDF/XML documents into statements. An error invalidates the whole enclosing top-level node."""
    input_cols = ["base_iri", "body", "stored_at", "skipped", "part"]
    elements = flat_map(documents, ["doc_id"], element_rows, input_cols, ELEMENT_SCHEMA)
    validated = (
        elements.withColumn("properties", _property_attributes())
        .withColumn(
            "markers", array_except(map_keys("attributes"), map_keys("properties"))
        )
        .withColumn("form", _grammar_production())
        .withColumn("error", coalesce("error", _validation_error()))
    )
    placeholder = array(_triple_struct(null_string(), null_string(), null_string()))
    triples = when(isnull("error"), _build_triples()).otherwise(placeholder)
    return validated.select(
        "doc_id", "element_no", "top_no", "error", posexplode(triples)
    ).selectExpr(
        "doc_id",
        "if(error IS NULL, shiftleft(element_no, 26) + pos + 1, shiftleft(top_no, 26)) AS stmt_pos",
        "col.*",
        "CAST(NULL AS STRING) AS g",
        "error",
    )


def _rdf_attribute(name: str) -> Column:
    return try_element_at("attributes", lit(RDF + name))


@cache
def _property_attributes() -> Column:
    """Return the attributes that produce triples. The rest are syntax attributes (the ``markers`` column)."""
    return map_filter(
        "attributes",
        lambda name, _: ~name.isin(*SYNTAX_NAMES, *_rdf_iris("Description", "li")),
    )


@cache
def _grammar_production() -> Column:
    """Classify an element by the grammar production it matches."""
    parse_type = _rdf_attribute("parseType")
    has_resource_reference = isnotnull(
        coalesce(_rdf_attribute("resource"), _rdf_attribute("nodeID"))
    )
    return (
        when(col("is_node"), "node")
        .when(parse_type.isin("Resource", "Collection"), parse_type)
        .when(isnotnull(parse_type), "markup")
        .when(size("members") > 0, "nested")
        .when(has_resource_reference | (size("properties") > 0), "reference")
        .otherwise("text")
    )


@cache
def _validation_error() -> Column:
    name = col("name")
    form = col("form")
    is_node = col("is_node")
    syntax_attrs = when(is_node, col("markers")).otherwise(
        array_remove("markers", RDF + "ID")
    )
    syntax_attr = get(syntax_attrs, 0)
    has_properties = size("properties") > 0
    has_conflicting_attrs = (
        (size(syntax_attrs) > 1)
        | ~when(is_node, syntax_attr.isin(_NODE_ATTRIBUTES)).otherwise(
            syntax_attr.isin(_PROPERTY_ATTRIBUTES)
        )
        | (has_properties & syntax_attr.isin(_rdf_iris("parseType", "datatype")))
        | ((form == "nested") & (has_properties | isnotnull(syntax_attr)))
    )
    has_forbidden_name = name.isin(SYNTAX_NAMES) | (
        name == when(is_node, RDF + "li").otherwise(RDF + "Description")
    )
    has_unqualified_name = ~(
        is_absolute(name) & forall(map_keys("properties"), is_absolute)
    )
    error_reason = (
        when(has_unqualified_name, "uses a name without a namespace")
        .when(has_forbidden_name, "is not allowed here")
        .when(has_conflicting_attrs, "has attributes that are not allowed together")
        .when((form == "nested") & (size("members") > 1), "holds more than one node")
        .when(
            ~form.isin("text", "markup") & col("text").rlike(r"[^ \t\r\n]"),
            "may not hold text",
        )
    )
    return concat(lit("<"), name, lit("> "), error_reason)


def _triple_struct(
    s: Column,
    p: Column | str,
    o: Column | str,
    is_literal: Column | bool = False,
    datatype=None,
    language=None,
) -> Column:
    fields = {
        "s": s,
        "p": p,
        "o": o,
        "is_literal": is_literal,
        "o_datatype": datatype,
        "o_lang": language,
    }
    return struct(
        *(
            (null_string() if value is None else lit(value)).alias(name)
            for name, value in fields.items()
        )
    )


@cache
def _build_triples() -> Column:
    """Build the array of triples for an element."""
    name = col("name")
    form = col("form")
    node = col("node")
    language = col("language")

    def get_list_node(index: Column) -> Column:
        return when(
            index < size("members"), format_string("%s.%d", node, index)
        ).otherwise(RDF + "nil")

    def build_list_triples(member: Column, index: Column) -> Column:
        list_node = get_list_node(index)
        return array(
            _triple_struct(list_node, RDF + "first", member),
            _triple_struct(list_node, RDF + "rest", get_list_node(index + 1)),
        )

    def build_attribute_triple(entry: Column) -> Column:
        is_text = entry["key"] != RDF + "type"
        return _triple_struct(
            node,
            entry["key"],
            entry["value"],
            is_text,
            language=when(is_text, language),
        )

    subject = col("parent_node")
    predicate = when(
        name == RDF + "li", format_string(RDF + "_%d", "item_no")
    ).otherwise(name)
    is_literal = form.isin("text", "markup")
    datatype = when(form == "markup", RDF + "XMLLiteral").otherwise(
        _rdf_attribute("datatype")
    )
    object_value = (
        when(is_literal, col("text"))
        .when(form == "Collection", get_list_node(lit(0)))
        .otherwise(coalesce(get("members", 0), node))
    )
    object_fields = (
        object_value,
        is_literal,
        datatype,
        when(is_literal & isnull(datatype), language),
    )

    statement_iri = _rdf_attribute("ID")
    reification = array(
        _triple_struct(statement_iri, RDF + "type", RDF + "Statement"),
        _triple_struct(statement_iri, RDF + "subject", subject),
        _triple_struct(statement_iri, RDF + "predicate", predicate),
        _triple_struct(statement_iri, RDF + "object", *object_fields),
    )
    is_property = form != "node"
    property_triple = array(_triple_struct(subject, predicate, *object_fields))
    triple_arrays = array(
        when(is_property, property_triple).when(
            name != RDF + "Description", array(_triple_struct(node, RDF + "type", name))
        ),
        transform(map_entries("properties"), build_attribute_triple),
        when(form == "Collection", flatten(transform("members", build_list_triples))),
        when(is_property & isnotnull(statement_iri), reification),
    )
    is_simple_property = (
        is_property
        & (form != "Collection")
        & (size("properties") == 0)
        & isnull(statement_iri)
    )
    return when(is_simple_property, property_triple).otherwise(
        flatten(array_compact(triple_arrays))
    )
