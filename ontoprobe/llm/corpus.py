"""Shared helpers for keying, tokenizing and filtering documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)

from ontoprobe.operators.joins import join_lookup

# The text hash distinguishes rows with null or duplicate ids, so each result joins back only to its own row.
DOCUMENT_KEY = ["doc_id", "text_key"]

_MAX_BROADCAST_ROWS = 500_000
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, replacing null text with an empty string."""
    text = null_to_empty("text")
    return documents.select(
        col("doc_id").cast("long"), xxhash64(text).alias("text_key"), text.alias("text")
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of digits, ASCII letters and non-ASCII characters, lowercasing A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def can_broadcast(narrow_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a narrow table is within the row limit. Triggers a count."""
    broadcast_enabled = (
        narrow_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and narrow_df.count() <= _MAX_BROADCAST_ROWS


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    return broadcast(narrow_df) if can_broadcast(narrow_df) else narrow_df


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose ``DOCUMENT_KEY`` is not in ``rejected``, which should be materialized."""
    return _filter_by_key(documents, rejected, "left_anti")


def only(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is in ``selected``, the complement of ``exclude_documents``."""
    return _filter_by_key(documents, selected, "left_semi")


def _filter_by_key(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(lookup.select(*DOCUMENT_KEY)).alias("listed")
    same_id = col("document.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = xxhash64(null_to_empty("document.text")) == col("listed.text_key")
    return documents.alias("document").join(keys, same_id & same_text, how)


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join the array columns of ``findings`` on ``DOCUMENT_KEY``, filling unmatched rows with empty arrays."""
    array_columns = findings.drop(*DOCUMENT_KEY).columns
    # A struct join key also matches when both ids are null.
    join_key = struct(*DOCUMENT_KEY).alias("key")
    joined = join_lookup(
        df.select("*", join_key),
        findings.select(join_key, *array_columns),
        "key",
        "left",
    )
    return joined.select(
        *df.columns, *(coalesce(name, array()).alias(name) for name in array_columns)
    )
