"""Small general-purpose expression builders."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    count,
    create_map,
    expr,
    get,
    isnull,
    lit,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

ColumnOrName = Column | str

_FINGERPRINT_FIELDS = ("high", "low")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return get(transform(array(value), body), 0)


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def null_string() -> Column:
    return expr("CAST(NULL AS STRING)")


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a fast, non-cryptographic 128-bit hash of the columns as ``struct(high, low)``."""
    # xxhash64 skips nulls, so hash the null flags too to preserve their positions.
    hash_inputs = (*columns, *map(isnull, columns))
    return struct(
        *(
            xxhash64(lit(field), *hash_inputs).alias(field)
            for field in _FINGERPRINT_FIELDS
        )
    )


def multiset_fingerprint(name: str) -> Column:
    """Aggregate a column of fingerprints into one order-independent fingerprint without collecting them."""
    return fingerprint(
        count(name),
        *(
            expr(f"sum(CAST({name}.{field} AS DECIMAL(28, 0)))")
            for field in _FINGERPRINT_FIELDS
        ),
    )
