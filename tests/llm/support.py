"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import to_multiset

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_key words digest kept size position range shard slot document row score label item pos".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int = 60, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join("ka to mi ne su ra lo vé di pu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, random_text(903, long_words)),
        (904, "x" * 50_000),
        (905, "ÄRGER İ ẞ no-break\x00nul\x1cfield\x85 😀 ab\vcd"),
        (None, random_text(906)),
        (None, random_text(907)),
        (908, random_text(908)),
        (908, random_text(909)),
        (910, random_text(910)),
        (910, random_text(910)),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def make_corpus_table(rows, id_col: str = "doc_id") -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    extra_columns = {
        name: pa.array([[name, None][i % 2] for i in range(len(ids))], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return pa.table(
        {
            id_col: pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )


def make_corpus_df(spark, rows, id_col: str = "doc_id"):
    """Build a multi-partition DataFrame from ``(id, text)`` rows, adding ``CONFLICTING_COLUMNS`` to test name collisions."""
    return spark.createDataFrame(make_corpus_table(rows, id_col)).repartition(3)


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in set(re.findall(r"FROM (documents|benchmark|labels)\b", sql)):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert to_multiset(df) == to_multiset(expected)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
