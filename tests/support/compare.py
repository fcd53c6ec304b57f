"""Compare tables as multisets of rows."""

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ontoprobe.sources.tables import SCHEMAS


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, an Arrow table or an iterable of tuples to a multiset of normalized rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_normalize_value, rows))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
