"""URL parsing and relative reference resolution (RFC 3986)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    expr,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    startswith,
    substring_index,
    when,
)

from ontoprobe.functions.columns import ColumnOrName, let

SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_URL_PARTS_PATTERN = rf"(?s)\A((?:{SCHEME_PATTERN})?+(?://[^/?#]*+)?+)([^?#]*+)(.*+)"
_HOST_PATTERN = r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]+)?(?:[/?#]|\z)"


def host_of(url: ColumnOrName) -> Column:
    """Return the lowercase host of an HTTP(S) URL without userinfo or port, or an empty string for other input."""
    return lower(regexp_extract(url, _HOST_PATTERN, 1))


def strip_fragment(url: ColumnOrName) -> Column:
    return substring_index(url, "#", 1)


def is_absolute(reference: ColumnOrName) -> Column:
    """Check whether a reference has a scheme. A fast path for HTTP(S) avoids decoding the string for the regex."""
    is_http = startswith(reference, lit("http:")) | startswith(reference, lit("https:"))
    return is_http | regexp_like(reference, lit(rf"\A{SCHEME_PATTERN}"))


def namespace_of(iri: ColumnOrName) -> Column:
    """Return the prefix up to and including the last ``#`` or ``/``, or an empty string if there is neither."""
    return left(iri, length(iri) - length(local_name(iri)))


def local_name(iri: ColumnOrName) -> Column:
    """Return the text after the last ``#`` or ``/``."""
    return substring_index(substring_index(iri, "/", -1), "#", -1)


def resolve_reference(base: Column, reference: Column) -> Column:
    """Resolve a reference against ``base``. A reference that already has a scheme is returned unchanged."""
    base_without_fragment = strip_fragment(base)
    base_without_query = substring_index(base_without_fragment, "?", 1)
    base_with_path = regexp_replace(
        base_without_query, rf"\A(?:{SCHEME_PATTERN})?+//[^/]*+\z", "$0/"
    )
    prefix = (
        when(
            reference.startswith("//"), regexp_extract(base, rf"\A{SCHEME_PATTERN}", 0)
        )
        .when(reference.startswith("/"), regexp_extract(base, _URL_PARTS_PATTERN, 1))
        .otherwise(
            regexp_extract(base_with_path, rf"(?s)\A(?:.*/|{SCHEME_PATTERN})", 0)
        )
    )
    return (
        when(is_absolute(reference), reference)
        .when(strip_fragment(reference) == "", concat(base_without_fragment, reference))
        .when(reference.startswith("?"), concat(base_without_query, reference))
        .otherwise(let(concat(prefix, reference), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        parent = when(size(stack) == 1, array(lit(""))).otherwise(popped)
        return (
            when(segment == ".", stack)
            .when(segment == "..", parent)
            .otherwise(array_append(stack, segment))
        )

    origin, path, query_and_fragment = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(?:\A|/)\.\.?\z", "$0/"), "/")
    normalized_segments = aggregate(
        segments, expr("CAST(array() AS ARRAY<STRING>)"), apply_segment
    )
    return concat(origin, array_join(normalized_segments, "/"), query_and_fragment)
