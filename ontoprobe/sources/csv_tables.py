"""Strict RFC 4180 parsing of many CSV files with unknown, differing schemas in a single job.

Spark's CSV source requires one schema for all files and silently repairs bad quoting. Here each file
keeps its own header, and malformed files are reported instead of repaired.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_get,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from ontoprobe.functions.columns import null_string
from ontoprobe.functions.text import strip_byte_order_mark
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.sources.folders import list_folder, plan_splits
from ontoprobe.sources.packed_files import decompress_files
from ontoprobe.storage import read_whole_records

_FIELD = r'(?:"(?:(?>[^"]+)|"")*+"|(?>[^",\r\n]*))'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
# On the first misplaced quote, the remaining text matches outside the capture group and yields one empty record.
_NEXT_RECORD = rf"\G[\r\n]*+(?!\z)(?:({_RECORD})(?:[\r\n]|\z)|(?s:.++))"

# Inferred column types in priority order, with the pattern their cells must match. The fallback type is text.
TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "integer": "[+-]?[0-9]++",
    "decimal": r"[+-]?[0-9]++(?:\.[0-9]++)?",
}
_TYPE_BITS = {name: 1 << bit for bit, name in enumerate(TYPE_PATTERNS)}


class CsvTables(NamedTuple):
    files: DataFrame
    """``csv_id, header, record_count, problem``: one row per file; ``problem`` holds the parse error, if any."""
    records: DataFrame
    """``csv_id, record_no, cells`` for all files, numbered from 1 after the header; empty cells are null."""

    @property
    def readable(self) -> DataFrame:
        return self.files.filter("problem IS NULL").drop("problem")

    @property
    def readable_records(self) -> DataFrame:
        return join_lookup(self.records, self.readable, "csv_id", "left_semi")

    @property
    def unreadable(self) -> DataFrame:
        return self.files.filter("problem IS NOT NULL").select("csv_id", "problem")


def read_csv_files(spark: SparkSession, path: str) -> CsvTables:
    """Parse a file of any size, optionally compressed, or all files in a folder. ``csv_id`` is relative to ``path``."""
    return read_listed_csv_files(list_folder(spark, path))


def read_listed_csv_files(files: DataFrame) -> CsvTables:
    """Parse the CSV files in a materialized listing of ``uri``, ``size`` and ``file_path``."""
    return _build_csv_tables(scan_rows(files))


def parse_csv(texts: DataFrame) -> CsvTables:
    """Parse a DataFrame of ``csv_id`` and ``csv_text``, repartitioning records to distribute large inputs."""
    splits = texts.withColumns({"start": lit(0), "damage": null_string()})
    return _build_csv_tables(
        _parse_records(_split_into_records(splits).repartition("csv_id", "pos"))
    )


def scan_rows(files: DataFrame, in_order: bool = False) -> DataFrame:
    """Read the header and record ``cells`` of the listed files in place, by split, without materializing them."""

    def read_split(error: str | None, *split_args: str | int) -> list[tuple]:
        return [(None if error else read_whole_records(*split_args),)]

    splits = plan_splits(
        decompress_files(files), quoted=True, in_order=in_order
    ).withColumnRenamed("file_path", "csv_id")
    input_columns = ["damage", "uri", "start", "end", "marks_before", "marks"]
    blocks = flat_map(
        splits, ["csv_id", "start", "damage"], read_split, input_columns, "run BINARY"
    )
    return _parse_records(
        _split_into_records(
            blocks.withColumn("csv_text", expr("try_validate_utf8(string(run))"))
        )
    )


def is_header() -> Column:
    """Check whether a row is the header. Returns null for the placeholder row of a split with no records."""
    return expr("start + pos = 0")


def _split_into_records(texts: DataFrame) -> DataFrame:
    """Split the text at byte offset ``start`` of a file into records indexed by ``pos``. Null text sets ``fault``."""
    text = when(col("start") == 0, strip_byte_order_mark(col("csv_text"))).otherwise(
        col("csv_text")
    )
    records = regexp_extract_all(text, lit(_NEXT_RECORD), 1)
    error = when(isnull("csv_text"), coalesce("damage", lit("the text is not UTF-8")))
    # Drop the text before the explode, which would otherwise copy it into every record.
    record_arrays = texts.select(
        "csv_id", "start", error.alias("fault"), records.alias("records")
    )
    return record_arrays.select(
        "csv_id", "start", "fault", posexplode_outer("records").alias("pos", "record")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"cells": _split_cells(col("record")), "misquoted": col("record") == ""}
    ).drop("record")


def _with_row_stats(rows: DataFrame) -> DataFrame:
    """Add the inputs to file-level aggregation: ``header``, ``width`` and ``records`` (1 for a data row, else 0)."""
    header = when(is_header(), col("cells"))
    record_count = when(~is_header(), 1).otherwise(0)
    return rows.withColumns(
        {"header": header, "width": size("cells"), "records": record_count}
    )


def _describe_files(row_stats: DataFrame) -> DataFrame:
    header = F.max("header")
    error = coalesce(
        F.max("fault"),
        when(bool_or("misquoted"), "a quote is misplaced or not closed")
        .when(header.isNull(), "there is no header")
        .when(F.max("width") > size(header), "a record is longer than the header"),
    )
    files = row_stats.groupBy("csv_id").agg(
        header.alias("header"),
        F.sum("records").alias("record_count"),
        error.alias("problem"),
    )
    return files.withColumn(
        "header", expr("transform(header, name -> coalesce(name, ''))")
    )


def _build_csv_tables(rows: DataFrame) -> CsvTables:
    rows = materialize(rows)
    records = rows.filter(~is_header()).withColumn("before", expr("0L"))
    if not records.filter("start > 0").isEmpty():
        running_total = F.sum("size").over(
            Window.partitionBy("csv_id").orderBy("start")
        )
        splits = rows.groupBy("csv_id", "start").agg(count("pos").alias("size"))
        records = records.drop("before").join(
            splits.withColumn("before", running_total - col("size")),
            ["csv_id", "start"],
        )
    files = materialize(_describe_files(_with_row_stats(rows)))
    return CsvTables(
        files, records.selectExpr("csv_id", "before + pos AS record_no", "cells")
    )


def describe_columns(tables: CsvTables, **max_metrics: Column) -> DataFrame:
    """Return the name, inferred type and missing count of every column in the readable files.

    Each of ``max_metrics`` is an expression over a non-null ``cell`` whose per-column maximum is also returned.
    """
    # An inner explode would evaluate derived ``cells`` two more times just to check that the array is not empty.
    cells = tables.records.select(
        "csv_id", posexplode_outer("cells").alias("pos", "cell")
    ).filter("cell IS NOT NULL")
    return _build_column_profiles(
        tables.readable,
        _with_type_mask(cells)
        .groupBy("csv_id", "pos")
        .agg(*_column_aggregates(max_metrics)),
        *max_metrics,
    )


def describe_scanned_rows(
    rows: DataFrame, **max_metrics: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute ``CsvTables.files`` and ``describe_columns`` for all files combined, in one pass over ``scan_rows``."""
    group_columns = ["csv_id", "header", "width", "fault", "misquoted"]
    cells = _with_row_stats(rows).select(
        *group_columns, "records", posexplode_outer("cells").alias("pos", "cell")
    )
    grouped = _with_type_mask(
        cells.withColumn("cell", expr("if(header IS NULL, cell, NULL)"))
    ).groupBy(*group_columns, "pos")
    profile = materialize(
        grouped.agg(
            expr("sum(if(pos = 0, records, 0)) AS records"),
            *_column_aggregates(max_metrics),
        )
    )

    files = _describe_files(profile)
    csv_id = lit(0).alias("csv_id")
    combined = files.select(
        csv_id,
        F.max("header").alias("header"),
        F.sum("record_count").alias("record_count"),
    )
    merge_funcs = {
        "fits": bit_and,
        "filled": F.sum,
        **dict.fromkeys(max_metrics, F.max),
    }
    merged = profile.groupBy("pos").agg(
        csv_id, *(merge(name).alias(name) for name, merge in merge_funcs.items())
    )
    return files, _build_column_profiles(combined, merged, *max_metrics)


def is_number() -> Column:
    """Check whether ``cell`` is numeric. For use in ``describe_columns`` and ``describe_scanned_rows`` metrics."""
    return col("fits").bitwiseAND(_TYPE_BITS["decimal"]) != 0


def _with_type_mask(cells: DataFrame) -> DataFrame:
    """Add ``fits``, a bitmask of the types ``cell`` matches. First-byte and length checks skip most regexes."""
    cell = col("cell")
    matches = {
        name: cell.rlike(rf"\A(?:{pattern})\z")
        for name, pattern in TYPE_PATTERNS.items()
    }
    # Signs and digits sort between these two characters.
    may_be_number = cell.between("+", ":")
    type_mask = (
        when(
            may_be_number & matches["integer"],
            _TYPE_BITS["integer"] | _TYPE_BITS["decimal"],
        )
        .when(may_be_number & matches["decimal"], _TYPE_BITS["decimal"])
        .when(
            (octet_length(cell) <= len("false")) & matches["boolean"],
            _TYPE_BITS["boolean"],
        )
        .when(cell.isNotNull(), 0)
    )
    return cells.withColumn("fits", type_mask)


def _column_aggregates(max_metrics: dict[str, Column]) -> list[Column]:
    """Build the per-column aggregates. Bit n of ``fits`` is set if all cells match the n-th of ``TYPE_PATTERNS``."""
    maxima = (F.max(metric).alias(name) for name, metric in max_metrics.items())
    return [bit_and("fits").alias("fits"), count("cell").alias("filled"), *maxima]


def _build_column_profiles(
    files: DataFrame, column_stats: DataFrame, *metric_names: str
) -> DataFrame:
    candidate_types = (
        when(bit_get("fits", lit(bit)) == 1, name)
        for bit, name in enumerate(TYPE_PATTERNS)
    )
    columns = files.select(
        "csv_id", "record_count", posexplode("header").alias("pos", "column_name")
    )
    return columns.join(column_stats, ["csv_id", "pos"], "left").select(
        "csv_id",
        expr("pos + 1 AS column_no"),
        "column_name",
        coalesce(*candidate_types, expr("if(fits IS NULL, 'empty', 'text')")).alias(
            "column_type"
        ),
        "record_count",
        expr("record_count - coalesce(filled, 0) AS missing_count"),
        *metric_names,
    )


def _split_cells(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    quoted_cells = transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1),
        parse_field,
    )
    unquoted_cells = transform(
        split(record, ","), lambda field: when(field != "", field)
    )
    return when(record.contains('"'), quoted_cells).otherwise(unquoted_cells)
