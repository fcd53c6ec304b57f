"""Reader for Turtle and the subset of N3 that expresses plain RDF.

A document is split into chunks at statement boundaries, and each chunk is given the base and prefixes
in scope at that point. Chunks are then independent, so a large document is distributed over many tasks.
Tokenising, prefix expansion, IRI resolution and unescaping are column expressions; UDFs only
propagate directives and match brackets.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    inline,
    instr,
    isnull,
    left,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    right,
    shiftleft,
    size,
    struct,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from ontoprobe.functions.columns import let, null_string, translate
from ontoprobe.functions.text import utf8_text
from ontoprobe.functions.urls import resolve_reference
from ontoprobe.readers.helpers.nesting import FAULT, arrange_all
from ontoprobe.readers.helpers.scopes import scopes_of_all
from ontoprobe.readers.pieces import chunk_and_repartition
from ontoprobe.readers.terminals import (
    ESCAPE,
    HEX,
    IRI_TEXT,
    LANGUAGE,
    NAME_PART,
    NAME_START,
    quoted_text_pattern,
    unescape,
)
from ontoprobe.vocabulary import OWL, RDF, XSD

SYNTAXES = ("turtle", "n3")
STATEMENTS_PER_CHUNK = 500

_WHITESPACE_OR_COMMENT = r"(?:[ \t\r\n]++|#[^\r\n]*+)*+"
_PREFIX = rf"(?:[{NAME_START}](?:\.*+[{NAME_PART}]++)*+)?+:"
_LOCAL_ESCAPE = rf"%{HEX}{{2}}|\\[_~.\-!$&'()*+,;=/?#@%]"
_LOCAL = rf"(?:[{NAME_START}_:0-9]|{_LOCAL_ESCAPE})(?:\.*+(?:[{NAME_PART}:]++|{_LOCAL_ESCAPE}))*+"
_STRING = "|".join(
    rf"{quote * 3}(?:{quote}{{0,2}}+(?:[^{quote}\\]++|{ESCAPE}))*+{quote * 3}|{quote}{quoted_text_pattern(quote)}{quote}"
    for quote in "\"'"
)
_DIRECTIVE = (
    rf"@(?:prefix(?![a-zA-Z]){_WHITESPACE_OR_COMMENT}{_PREFIX}|base){_WHITESPACE_OR_COMMENT}<{IRI_TEXT}>{_WHITESPACE_OR_COMMENT}\."
    rf"|(?:(?i:PREFIX)(?=[ \t\r\n#]){_WHITESPACE_OR_COMMENT}{_PREFIX}|(?i:BASE)){_WHITESPACE_OR_COMMENT}<{IRI_TEXT}>"
)
_DIRECTIVE_PARTS = rf"\A@?[A-Za-z]++{_WHITESPACE_OR_COMMENT}({_PREFIX})?+{_WHITESPACE_OR_COMMENT}<([^>]*+)>"
_NAME_BEFORE_COLON = (
    rf"\G(?:(?>[{NAME_PART}.]*)(?>[^{NAME_PART}.:]+))*+((?>[{NAME_PART}.]*):)"
)
_KEYWORDS = "(?:a|true|false|has|is|of)"
_KEYWORD = f"{_KEYWORDS}(?![A-Za-z])"
_BLANK_NODE = (
    rf"_:[{NAME_START}_0-9](?:\.*+[{NAME_PART}]++)*+|\[{_WHITESPACE_OR_COMMENT}\]"
)
_EMPTY_LIST = rf"\({_WHITESPACE_OR_COMMENT}\)"
_NUMBER = r"[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)[eE][+-]?+[0-9]++|[0-9]*+\.[0-9]++|[0-9]++)"
# In a sequence such as "true1true1...", each keyword would trigger another scan for the colon of a prefixed name.
# The sequence is therefore first matched as one token, up to a plus sign, which cannot occur in a name.
# No statement starts with a keyword or number.
_NUMBER_WITH_PLUS = r"\+|-?+[0-9]*+\.?+[0-9]*+[eE]\+"
_KEYWORD_NUMBER_SEQUENCE = rf"(?<!(?<!\\)\.)(?:{_KEYWORD}(?:{_KEYWORD}|(?!{_NUMBER_WITH_PLUS}){_NUMBER})*+|{_NUMBER})"
_NUMBER_START = r"-?+\.?+[0-9]"
# Detect a sequence by the last letter of its keyword, so that most characters are rejected with a single check.
_KEYWORD_BEFORE_NUMBER = rf"[aefs](?={_NUMBER_START})(?<=(?<![A-Za-z_:/#]){_KEYWORDS})"
_ANNOTATION = rf"(?!{_DIRECTIVE})@{LANGUAGE}|\^\^"
_IRI = f"<{IRI_TEXT}>|{_PREFIX}(?:{_LOCAL})?+"
# Any token except the period. Order matters: "a:" is a name and not a keyword, and "[ ]" is not a bracket.
_TOKEN = rf"[;,]|{_IRI}|{_STRING}|{_ANNOTATION}|{_KEYWORD_NUMBER_SEQUENCE}|{_BLANK_NODE}|{_EMPTY_LIST}|[\[\]()=]"
# Everything after the first error is ignored, so invalid input consumes the rest of the text and
# unterminated strings are not rescanned.
_INVALID_INPUT = rf"(?!{_DIRECTIVE})[^.](?s:.*+)"
_PREAMBLE = rf"(?:{_WHITESPACE_OR_COMMENT}(?:{_DIRECTIVE}))*+"
# A chunk is a sequence of directives followed by statements. Any text, even if empty, matches as a series of chunks.
_CHUNK = rf"\G(?:\A|(?!\z)){_PREAMBLE}(?:(?:{_WHITESPACE_OR_COMMENT}(?:{_TOKEN}|{_INVALID_INPUT}))*+{_WHITESPACE_OR_COMMENT}\.?+){{1,{STATEMENTS_PER_CHUNK}}}+"
# Invalid input is matched outside the capture group, so it yields an empty token.
_TOKENS = (
    rf"\G(?:\A{_PREAMBLE})?+{_WHITESPACE_OR_COMMENT}(?:({_TOKEN}|\.)|{_INVALID_INPUT})"
)

_N3_SYMBOLS = {"=": "a", "has": "h", "is": "i", "of": "o"}
_KEYWORD_IRIS = {"a": RDF + "type", "=": OWL + "sameAs"}


def read_turtle(documents: DataFrame) -> DataFrame:
    """Parse Turtle and N3 documents into statements. Formulas, variables, paths and rules are reported as errors."""
    scopes_udf = arrow_udf(
        scopes_of_all, "array<struct<base: string, prefixes: map<string, string>>>"
    )

    def split_into_chunks(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "piece", regexp_extract_all(utf8_text(col("body")), lit(_CHUNK), 0)
            )
            .withColumn("scope", scopes_udf("base_iri", _chunk_scope_metadata()))
            .select(
                "doc_id",
                "rdf_format",
                "skipped",
                posexplode_outer(arrays_zip("piece", "scope")),
            )
            .selectExpr(
                "doc_id",
                "rdf_format",
                "coalesce(skipped + pos, -1) AS piece_no",
                "col.*",
            )
        )

    chunks = chunk_and_repartition(documents, split_into_chunks)
    tokens, token_texts, symbols, statements = _chunk_parse_steps()
    triples_udf = arrow_udf(arrange_all, "array<struct<s: int, p: int, o: int>>")
    return (
        chunks.withColumn("tokens", tokens)
        .withColumn("texts", token_texts)
        .withColumn("symbols", symbols)
        .withColumn("triples", triples_udf(array_join("symbols", "")))
        .select("doc_id", inline(statements))
    )


@cache
def _chunk_parse_steps() -> tuple[Column, ...]:
    def split_sequence(token: Column) -> Column:
        is_sequence = ~token.contains(":") & token.rlike(
            rf"\A{_KEYWORDS}{_NUMBER_START}"
        )
        return when(
            is_sequence, regexp_extract_all(token, lit(f"{_KEYWORD}|{_NUMBER}"), 0)
        ).otherwise(array(token))

    tokens = regexp_extract_all("piece", lit(_TOKENS), 1)
    tokens = when(
        col("piece").rlike(_KEYWORD_BEFORE_NUMBER),
        flatten(transform(tokens, split_sequence)),
    ).otherwise(tokens)
    decode_error_tokens = array(lit(""))
    return (
        coalesce(tokens, decode_error_tokens),
        transform("tokens", _token_text),
        zip_with("tokens", "texts", _token_symbol),
        transform("triples", _resolve_triple),
    )


@cache
def _chunk_scope_metadata() -> Column:
    """Return the metadata that ``helpers.scopes`` needs for each chunk in a document's ``piece`` array."""

    def parse_directive(directive: Column) -> Column:
        prefix, reference = (
            regexp_extract(directive, _DIRECTIVE_PARTS, group) for group in (1, 2)
        )
        return struct(
            prefix.alias("prefix"), let(reference, unescape).alias("reference")
        )

    def extract_metadata(chunk: Column) -> Column:
        directives = transform(
            regexp_extract_all(
                chunk, lit(rf"\G{_WHITESPACE_OR_COMMENT}({_DIRECTIVE})"), 1
            ),
            parse_directive,
        )
        names = array_distinct(regexp_extract_all(chunk, lit(_NAME_BEFORE_COLON), 1))
        return struct(
            directives.alias("directives"),
            when(size("piece") > 1, names).alias("names"),
        )

    return transform("piece", extract_metadata)


def _fresh_blank_node(position: Column) -> Column:
    return format_string("_:#%d.%d", "piece_no", position)


def _token_text(token: Column, position: Column) -> Column:
    """Return the resolved value of a token, or null for a name with an undeclared prefix."""

    def strip_delimiters(width: Column | int) -> Column:
        # Brackets and quotes are one byte each, so slicing bytes avoids counting characters.
        return substring(
            token.cast("binary"), width + 1, octet_length(token) - 2 * width
        ).cast("string")

    first_char = substring(token, 1, 1)
    colon_pos = instr(token, ":")
    quote_width = when(token.startswith(repeat(first_char, 3)), 3).otherwise(1)
    namespace = try_element_at("scope.prefixes", left(token, colon_pos))
    is_plain_http_iri = (
        token.startswith("<http:") | token.startswith("<https:")
    ) & ~token.contains("\\")
    return (
        when(token.isin(";", ",", "."), token)
        .when(is_plain_http_iri, strip_delimiters(1))
        .when(
            first_char == "<",
            let(
                unescape(strip_delimiters(1)),
                lambda iri: resolve_reference(col("scope.base"), iri),
            ),
        )
        .when(first_char.isin('"', "'"), let(strip_delimiters(quote_width), unescape))
        .when(first_char == "@", substr(token, lit(2)))
        .when((first_char == "[") | (token == "("), _fresh_blank_node(position))
        .when(first_char == "(", RDF + "nil")
        .when(
            (colon_pos > 0) & (first_char != "_"),
            concat(namespace, replace(substr(token, colon_pos + 1), lit("\\"))),
        )
        .otherwise(coalesce(translate(token, _KEYWORD_IRIS), token))
    )


def _token_symbol(token: Column, text: Column) -> Column:
    """Return the grammar symbol of a token, as listed in ``helpers.nesting``."""
    first_char = substring(token, 1, 1)
    n3_symbol = when(
        col("rdf_format") == "n3", translate(token, _N3_SYMBOLS)
    ).otherwise("!")
    return (
        when(token.isin(*";,.a[]()"), token)
        .when(text.isNull() | (token == ""), "!")
        .when(first_char.isin('"', "'"), "S")
        .when(first_char.isin("@", "^"), first_char)
        .when(first_char.isin("_", "[", "("), "B")
        .when((first_char == "<") | token.contains(":"), "I")
        .when(token.isin(*_N3_SYMBOLS), n3_symbol)
        .otherwise("N")
    )


def _resolve_triple(triple: Column, position: Column) -> Column:
    """Resolve the token indexes of a triple to RDF terms."""
    list_terms = array(*(lit(RDF + name) for name in ("nil", "rest", "first")))

    def resolve_term(token_index: Column) -> Column:
        implicit_term = when(
            token_index > FAULT, try_element_at(list_terms, token_index)
        ).otherwise(_fresh_blank_node(token_index))
        return when(token_index >= 0, get("texts", token_index)).otherwise(
            implicit_term
        )

    object_index = triple["o"]
    text = get("texts", object_index)
    symbol = get("symbols", object_index)
    annotation = get("symbols", object_index + 1)
    inferred_datatype = (
        when(text.isin("true", "false"), XSD + "boolean")
        .when(text.rlike("[eE]"), XSD + "double")
        .when(text.contains("."), XSD + "decimal")
        .otherwise(XSD + "integer")
    )
    return struct(
        (shiftleft(col("piece_no").cast("bigint"), 32) + position).alias("stmt_pos"),
        resolve_term(triple["s"]).alias("s"),
        resolve_term(triple["p"]).alias("p"),
        resolve_term(object_index).alias("o"),
        coalesce(symbol.isin("S", "N"), lit(False)).alias("is_literal"),
        when(symbol == "N", inferred_datatype)
        .when(annotation == "^", get("texts", object_index + 2))
        .alias("o_datatype"),
        when(annotation == "@", get("texts", object_index + 1)).alias("o_lang"),
        null_string().alias("g"),
        when(triple["p"] == FAULT, _syntax_error_message(object_index)).alias("error"),
    )


def _syntax_error_message(token_index: Column) -> Column:
    """Build the error message for a token, quoting it and the preceding tokens as context."""
    token = get("tokens", token_index)
    reason = (
        when(token.isNull(), "unfinished statement")
        .when(token == "", "invalid text")
        .when(get("texts", token_index).isNull(), "undeclared prefix")
        .otherwise("unexpected token")
    )
    snippet = trim(
        concat_ws(
            " ", *(get("tokens", token_index - offset) for offset in (3, 2, 1)), token
        )
    )
    location = when(snippet != "", format_string("near '%s'", right(snippet, lit(80))))
    return when(isnull("piece"), "the text is not UTF-8").otherwise(
        concat_ws(" ", reason, location)
    )
