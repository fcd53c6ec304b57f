"""Format numbers like C's ``%g``: six significant digits, without trailing zeros.

C rounds the exact binary value of a double, while Java's formatter and Spark's ``round`` start from its shortest
decimal form. They can differ on apparent ties: 0.1234565 is stored just below the midpoint, so C gives 0.123456.
To match C, the double and the unit (place value) of its sixth digit are scaled by the same power of two. This turns
the double into an integer losslessly, and one decimal multiplication then shows which side of the midpoint it is on.
"""

import math
from fractions import Fraction
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    floor,
    format_string,
    get,
    isnan,
    length,
    lit,
    log10,
    overlay,
    repeat,
    rtrim,
    split,
    when,
)

from ontoprobe.functions.columns import let

SIGNIFICANT_DIGITS = 6
# The decimal exponents of all positive doubles.
EXPONENTS = range(-324, 309)
# A scaled unit lies between 2^36 and 2^37, so any double of at least 100,000 units has no fractional part.
UNIT_BITS, UNIT_DECIMALS = 36, 18


def format_general(number: Column) -> Column:
    """Format any double as ``"%g" % number`` would. Null input returns null."""

    def format_unsigned(magnitude: Column) -> Column:
        exponent = floor(log10(magnitude)).cast("int")
        finite_text = let(
            exponent,
            lambda exp: let(
                _round_significand(magnitude, exp),
                lambda digits: _format_digits(digits, exp),
            ),
        )
        return (
            when(magnitude == 0, "0")
            .when(isnan(magnitude), "nan")
            .when(magnitude == math.inf, "inf")
            .otherwise(finite_text)
        )

    # The reciprocal distinguishes -0.0 from 0.0.
    sign = when((number < 0) | (F.pow(number, -1.0) < 0), "-").otherwise("")
    return concat(sign, let(F.abs(number), format_unsigned))


def scaled_unit(exponent: int) -> Fraction:
    """Return the exact scaled place value of the last significant digit for this decimal exponent."""
    unit_exponent = exponent - SIGNIFICANT_DIGITS + 1
    return Fraction(10) ** unit_exponent * Fraction(2) ** (
        UNIT_BITS - math.floor(unit_exponent * math.log2(10))
    )


@cache
def _build_unit_table() -> str:
    unit_parts = (
        divmod(int(scaled_unit(exponent) * 10**UNIT_DECIMALS), 10**UNIT_DECIMALS)
        for exponent in EXPONENTS
    )
    return " ".join(
        f"{whole}.{fraction:0{UNIT_DECIMALS}}" for whole, fraction in unit_parts
    )


def _round_significand(magnitude: Column, exponent: Column) -> Column:
    """Return a positive number's significand, rounded half to even, as a string from 100000 to 1000000."""
    unit = get(split(lit(_build_unit_table()), " "), exponent - EXPONENTS.start).cast(
        f"decimal(30, {UNIT_DECIMALS})"
    )
    shift = UNIT_BITS - floor((exponent - SIGNIFICANT_DIGITS + 1) * math.log2(10))
    # Scale in two steps because 2^shift may overflow a double.
    scaled = magnitude * F.pow(2.0, floor(shift / 2)) * F.pow(2.0, ceil(shift / 2))

    def round_half_even(truncated: Column) -> Column:
        twice_value = 2 * scaled.cast("bigint")
        twice_midpoint = (2 * truncated + 1).cast(
            f"decimal({SIGNIFICANT_DIGITS + 1})"
        ) * unit
        return truncated + when(
            truncated % 2 == 1, twice_value >= twice_midpoint
        ).otherwise(twice_value > twice_midpoint).cast("int")

    return let(floor(scaled / unit.cast("double")), round_half_even).cast("string")


def _format_digits(digits: Column, exponent: Column) -> Column:
    exponent += length(digits) - SIGNIFICANT_DIGITS
    is_fixed = exponent.between(-4, SIGNIFICANT_DIGITS - 1)
    padded = concat(repeat(lit("0"), when(is_fixed, -exponent).otherwise(0)), digits)
    point_position = when(is_fixed & (exponent > 0), exponent + 2).otherwise(2)
    number = rtrim(
        rtrim(overlay(padded, lit("."), point_position, 0), lit("0")), lit(".")
    )
    return when(is_fixed, number).otherwise(
        concat(number, format_string("e%+03d", exponent))
    )
