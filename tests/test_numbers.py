import math
import random
import struct
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.functions import col

from ontoprobe.functions.numbers import (
    SIGNIFICANT_DIGITS,
    EXPONENTS,
    UNIT_BITS,
    UNIT_DECIMALS,
    format_general,
    scaled_unit,
)
from ontoprobe.sinks.markdown import render_markdown
from ontoprobe.sources.csv_tables import parse_csv
from tests.support import csv_rules
from tests.support.compare import to_multiset
from tests.support.plans import executed_plans, uses_python
from tests.support.tables import frame


def test_format_general_matches_printf_g_format(spark):
    rng = random.Random(0)
    ties = [
        float(f"{rng.randrange(10**5, 10**6)}5e{exponent - 6}")
        for exponent in [*EXPONENTS, *range(-6, 24)] * 8
    ]
    exact_ties = [
        (2 * rng.randrange(10**5) + 1) / 2**bits
        for bits in range(1, 12)
        for _ in range(200)
    ]
    boundaries = [
        float(f"{mantissa}e{exponent}")
        for exponent in EXPONENTS
        for mantissa in ("1", "9.999995")
    ]
    neighbors = [
        math.nextafter(number, direction)
        for number in ties + boundaries
        for direction in (0, math.inf)
    ]
    random_doubles = struct.unpack("5000d", rng.randbytes(40_000))
    numbers = [
        0.0,
        -0.0,
        math.inf,
        -math.inf,
        math.nan,
        5e-324,
        100.0,
        *ties,
        *exact_ties,
        *boundaries,
        *neighbors,
        *random_doubles,
    ]
    df = spark.createDataFrame(pa.table({"number": [*numbers, None]}))
    formatted = df.select(format_general(col("number"))).toArrow()[0].to_pylist()
    assert formatted == [*("%g" % number for number in numbers), None]


def test_truncated_units_are_precise_enough_to_resolve_rounding_ties():
    max_denominator = 2 * 10**SIGNIFICANT_DIGITS + 1
    for unit in map(scaled_unit, EXPONENTS):
        assert 2**UNIT_BITS <= unit < 2 ** (UNIT_BITS + 1)
        truncated = Fraction(math.floor(unit * 10**UNIT_DECIMALS), 10**UNIT_DECIMALS)
        # A comparison can only be wrong if a fraction with an odd denominator <= max_denominator lies between the two.
        nearest = unit.limit_denominator(max_denominator)
        assert truncated == unit or not (
            truncated <= nearest <= unit and nearest.denominator % 2
        )


def test_report_rounds_numbers_without_python_udfs(spark):
    cells = [
        "0.1234565",
        "1234565",
        "999999.5",
        "-0",
        "+0.50",
        "007",
        "0.00001",
        "NA",
        "9" * 400,
        f"0.{1:0400}",
    ]
    text = "\n".join(["number", *cells])
    with executed_plans(spark) as plans:
        lines = to_multiset(
            render_markdown(
                parse_csv(frame(spark, "csv_files", [(1, "a.csv", text)]))
            ).drop("csv_id")
        )
    assert lines == to_multiset(enumerate(csv_rules.reference_markdown(text), start=1))
    assert plans and not any(map(uses_python, plans))
