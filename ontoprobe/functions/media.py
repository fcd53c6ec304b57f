"""Detect the RDF syntax from a Content-Type header or a file name."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, substring_index

from ontoprobe.functions.columns import ColumnOrName, translate
from ontoprobe.functions.text import strip
from ontoprobe.vocabulary import SYNTAX_BY_MEDIA_TYPE, SYNTAX_BY_SUFFIX


def content_type_or_unknown(header: ColumnOrName) -> Column:
    """Return the raw header, or ``Unknown`` if the server sent none."""
    return coalesce(header, lit("Unknown"))


def media_type(header: ColumnOrName) -> Column:
    """Return the header without its parameters. Case is preserved so the audit can report miscapitalised types."""
    return strip(substring_index(content_type_or_unknown(header), ";", 1))


def syntax_for_media_type(media: Column) -> Column:
    return translate(media, SYNTAX_BY_MEDIA_TYPE)


def syntax_from_suffix(name: ColumnOrName) -> Column:
    """Return the syntax for the suffix of the last path segment (case-insensitive), or null if unknown."""
    return translate(lower(regexp_extract(name, r"\.([^./]*+)\z", 1)), SYNTAX_BY_SUFFIX)


def served_syntax(header: ColumnOrName) -> Column:
    """Return the syntax for a Content-Type by registered media type, falling back to its suffix, or null."""
    media = media_type(header)
    return coalesce(syntax_for_media_type(media), syntax_from_suffix(media))
