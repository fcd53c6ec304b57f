"""Parse typed audit rows from CSV files whose columns may be reordered, missing or manually edited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    concat,
    expr,
    lit,
    size,
    transform,
    when,
)

from ontoprobe.operators.audit import AUDIT_COLUMNS
from ontoprobe.operators.joins import join_lookup
from ontoprobe.sources.csv_tables import CsvTables

REQUIRED_COLUMNS = (
    "iri",
    "accept_header",
    "http_status",
    "parsed_successfully",
    "triple_count",
)


def _missing_columns() -> Column:
    return array_except(lit(list(REQUIRED_COLUMNS)), "header")


def find_invalid_files(tables: CsvTables) -> DataFrame:
    """Return ``csv_id`` and ``problem`` for files that are unreadable or missing a required column."""
    incomplete = tables.readable.filter(size(_missing_columns()) > 0)
    return tables.unreadable.union(
        incomplete.select(
            "csv_id", concat(lit("no column "), array_join(_missing_columns(), ", "))
        )
    )


def parse_audit_records(tables: CsvTables) -> DataFrame:
    """Return ``csv_id, record_no``, ``AUDIT_COLUMNS``, ``is_valid`` and raw ``cells`` for records in valid files."""
    positions = transform(
        lit(list(AUDIT_COLUMNS)),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    layouts = tables.readable.filter(size(_missing_columns()) == 0).select(
        "csv_id", positions.alias("places")
    )
    values = {
        name: expr(f"get(cells, places[{index}])")
        for index, name in enumerate(AUDIT_COLUMNS)
    }
    for name, pattern, data_type in (
        ("parsed_successfully", "(?i)true|false", "boolean"),
        ("triple_count", "[0-9]{1,18}", "bigint"),
    ):
        values[name] = when(
            values[name].rlike(rf"\A(?:{pattern})\z"), values[name].cast(data_type)
        )
    return (
        join_lookup(tables.records, layouts, "csv_id")
        .withColumns(values)
        .select(
            "csv_id",
            "record_no",
            *AUDIT_COLUMNS,
            expr(
                " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
            ).alias("is_valid"),
            "cells",
        )
    )
