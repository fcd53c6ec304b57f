"""Whitespace handling, tokenization and text decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    startswith,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from ontoprobe.functions.columns import ColumnOrName, let

# The characters Python's str.strip removes: Unicode whitespace and the four ASCII separators.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_BYTE_ORDER_MARK = "\ufeff"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and no-break spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: ColumnOrName) -> Column:
    return regexp_like(text, lit(rf"\A{_WHITESPACE_PATTERN}*+\z"))


def has_whitespace(text: ColumnOrName) -> Column:
    return regexp_like(text, lit(_WHITESPACE_PATTERN))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters, preserving order."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}++"), 0), lambda word: lower(word)
    )


def strip_byte_order_mark(text: Column) -> Column:
    bom = lit(_BYTE_ORDER_MARK)
    return let(
        text,
        lambda value: when(startswith(value, bom), substr(value, lit(2))).otherwise(
            value
        ),
    )


def utf8_text(body: Column) -> Column:
    """Decode bytes as UTF-8 and drop a leading byte-order mark. Invalid UTF-8 returns null."""
    return strip_byte_order_mark(try_validate_utf8(body.cast("string")))


def natural_order(path: ColumnOrName) -> Column:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return regexp_replace(
        regexp_replace(path, "[0-9]+", "0000000000$0"), "0*([0-9]{10,})", "$1"
    )
