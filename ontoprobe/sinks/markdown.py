"""Render CSV tables as aligned Markdown pipe tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    format_string,
    from_json,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    repeat,
    rtrim,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    trim,
    when,
)

from ontoprobe.functions.columns import let
from ontoprobe.functions.numbers import SIGNIFICANT_DIGITS, format_general
from ontoprobe.functions.text import natural_order
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.sources.csv_tables import (
    CsvTables,
    describe_columns,
    describe_scanned_rows,
    is_header,
    is_number,
)

# Text displayed for a missing value.
NULL_PLACEHOLDER = "nan"
# Strings treated as missing values in a report, in addition to empty cells.
NA_VALUES = (
    *("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None"),
    *(
        sign + text
        for text in ("NaN", "nan", "1.#IND", "1.#QNAN")
        for sign in ("", "-")
    ),
)
_RIGHT_ALIGNED_TYPES = ("integer", "decimal", "empty")
# Numbers that need neither rounding nor an exponent, and have no plus sign or redundant leading zeros.
_SHORT_INTEGER = rf"\A-?(?:0|[1-9][0-9]{{0,{SIGNIFICANT_DIGITS - 1}}})\z"
_SHORT_FRACTION = rf"\A-?(?:0\.0{{0,3}}[1-9][0-9]{{0,{SIGNIFICANT_DIGITS - 1}}}|(?=[0-9]++\.)[1-9][0-9.]{{1,{SIGNIFICANT_DIGITS}}}|0\.)0*+\z"


def compute_column_layout(tables: CsvTables) -> DataFrame:
    """Compute the ``title``, ``width`` and alignment of every column. Titles get two characters of padding."""
    return _columns(
        describe_columns(_normalize_missing_values(tables), **_formatted_lengths())
    ).drop("is_rounded")


def render_markdown(tables: CsvTables) -> DataFrame:
    """Render each readable file as ``csv_id, line_no, line_text`` rows: the header, the separator, then the records.

    Numbers are normalized: integer columns without missing values keep full precision, and all other numeric columns
    are rounded to six significant digits.
    """
    tables = _normalize_missing_values(tables)
    layouts = materialize(
        _collect_layouts(describe_columns(tables, **_formatted_lengths()))
    )
    header_lines = layouts.select("csv_id", posexplode(_render_header())).selectExpr(
        "csv_id", "pos + 1L AS line_no", "col"
    )
    records = join_lookup(tables.records, layouts, "csv_id")
    lines = header_lines.union(
        records.select("csv_id", col("record_no") + 2, _render_record())
    )
    return lines.withColumnRenamed("col", "line_text")


def render_markdown_from_scan(rows: DataFrame) -> DataFrame:
    """Render one table as ``line_text`` rows, from ``scan_rows(in_order=True)`` over files with the same header.

    The first pass finds errors, column types and widths, and the second renders the lines in order. Records are never
    shuffled or materialized.
    """
    rows = rows.withColumn(
        "cells", when(is_header(), col("cells")).otherwise(_nullify_missing_cells())
    )
    file_stats, column_stats = describe_scanned_rows(rows, **_formatted_lengths())
    error_message, distinct_header_count, first_csv_id = file_stats.select(
        F.min(
            when(
                isnotnull("problem"),
                format_string("Cannot read %s: %s.", "csv_id", "problem"),
            )
        ),
        count_distinct("header"),
        F.min(struct(natural_order("csv_id"), "csv_id"))["csv_id"],
    ).first()
    if error_message or distinct_header_count != 1:
        raise ValueError(
            error_message or "Expected one or more CSV files with the same header."
        )

    # The layout is a single row, with one array element per column.
    layout = _collect_layouts(column_stats).select("layout")
    layout_literal = from_json(
        lit(layout.select(to_json("layout")).first()[0]),
        layout.schema["layout"].dataType,
    )
    lines = when(~is_header(), array(_render_record())).when(
        is_header() & (col("csv_id") == first_csv_id), _render_header()
    )
    return rows.withColumn("layout", layout_literal).select(
        explode(lines).alias("line_text")
    )


def _normalize_missing_values(tables: CsvTables) -> CsvTables:
    return tables._replace(
        records=tables.records.withColumn("cells", _nullify_missing_cells())
    )


def _nullify_missing_cells() -> Column:
    return transform("cells", lambda cell: when(~cell.isin(*NA_VALUES), cell))


def _format_rounded(number: Column) -> Column:
    return (
        when(number.isNull() | number.rlike(_SHORT_INTEGER), number)
        .when(number.rlike(_SHORT_FRACTION), rtrim(rtrim(number, lit("0")), lit(".")))
        .otherwise(format_general(number.cast("double")))
    )


def _format_integer(integer: Column) -> Column:
    stripped = regexp_replace(
        regexp_replace(integer, r"\A(?:\+|(-))?0*(?=[0-9])", "$1"), r"\A-0\z", "0"
    )
    # In a string comparison, any value that starts with a sign or a zero sorts before "1".
    return when((integer >= "1") | (integer == "0"), integer).otherwise(stripped)


def _format_boolean(boolean: Column) -> Column:
    # Avoid "initcap", which would scan every cell for Unicode word boundaries.
    return when(substring(boolean, 1, 1).isin("t", "T"), "True").when(
        boolean.isNotNull(), "False"
    )


def _formatted_lengths() -> dict[str, Column]:
    """Return expressions for the length of ``cell`` in each display format that its column might use."""
    cell = col("cell")
    return {
        "as_text": length(_to_single_line(cell)),
        "in_full": when(is_number(), length(_format_integer(cell))),
        "as_rounded": when(is_number(), length(_format_rounded(cell))),
    }


def _columns(column_stats: DataFrame) -> DataFrame:
    is_rounded = expr(
        "column_type = 'decimal' OR column_type = 'integer' AND missing_count > 0"
    )
    max_length = when(is_rounded, col("as_rounded")).otherwise(
        expr("if(column_type = 'integer', in_full, as_text)")
    )
    title = _to_single_line(col("column_name"))
    return column_stats.select(
        "csv_id",
        "column_no",
        title.alias("title"),
        "column_type",
        greatest(
            length(title) + 2,
            max_length,
            when(col("missing_count") > 0, len(NULL_PLACEHOLDER)),
        ).alias("width"),
        col("column_type").isin(*_RIGHT_ALIGNED_TYPES).alias("right_aligned"),
        is_rounded.alias("is_rounded"),
    )


def _collect_layouts(column_stats: DataFrame) -> DataFrame:
    column = struct(
        "column_no", "title", "column_type", "width", "right_aligned", "is_rounded"
    )
    return (
        _columns(column_stats)
        .groupBy("csv_id")
        .agg(sort_array(collect_list(column)).alias("layout"))
    )


def _render_header() -> Column:
    return array(
        _render_line(lambda column, _: _pad_cell(column["title"], column)),
        _render_line(_render_separator),
    )


def _render_record() -> Column:
    return _render_line(
        lambda column, index: _pad_cell(_format_cell(index, column), column)
    )


def _to_single_line(text: Column) -> Column:
    has_line_breaks = text.contains("\n") | text.contains("\r")
    return trim(
        when(has_line_breaks, regexp_replace(text, r"\r\n?|\n", " ")).otherwise(text)
    )


def _format_cell(index: Column, column: Column) -> Column:
    cell = get("cells", index)
    text = (
        when(column["is_rounded"], _format_rounded(cell))
        .when(column["column_type"] == "integer", _format_integer(cell))
        .when(column["column_type"] == "boolean", _format_boolean(cell))
        .otherwise(_to_single_line(cell))
    )
    return coalesce(text, lit(NULL_PLACEHOLDER))


def _pad_cell(text: Column, column: Column) -> Column:
    # Avoid "lpad" and "rpad": they copy spaces one at a time, and padding makes up most of a wide table.
    def align(value: Column) -> Column:
        space = lit(" ")
        padding = repeat(space, column["width"] - length(value) + 1)
        return when(column["right_aligned"], concat(padding, value, space)).otherwise(
            concat(space, value, padding)
        )

    return let(text, align)


def _render_separator(column: Column, _index: Column) -> Column:
    dashes = repeat(lit("-"), column["width"] + 1)
    colon = lit(":")
    return when(column["right_aligned"], concat(dashes, colon)).otherwise(
        concat(colon, dashes)
    )


def _render_line(render_cell: Callable[[Column, Column], Column]) -> Column:
    return concat(lit("|"), array_join(transform("layout", render_cell), "|"), lit("|"))
