import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ontoprobe.llm import queries
from ontoprobe.llm.sharding import assign_shards, key_position, write_shards
from tests.llm.support import (
    assert_matches_sql,
    make_corpus_df,
    edge_case_rows,
    random_text,
    read_rows,
)
from tests.support.compare import to_multiset


def test_query_matches_sql(spark, sample_dir):
    shards_df = queries.balanced_shards(spark, sample_dir)
    assert_matches_sql(
        shards_df.drop("text_crc32"), sample_dir, queries.SHARD_ASSIGNMENTS_SQL
    )
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(shards_df.select("doc_id", "text_crc32")) == to_multiset(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in rows
    )


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_written_shards_are_complete_ordered_and_balanced(spark, tmp_path, shards):
    documents = make_corpus_df(
        spark,
        [(n * 3, random_text(n, n * 7 % 400)) for n in range(280)]
        + edge_case_rows(5000),
    )
    rows = sorted(
        write_shards(documents, str(tmp_path / "shards"), shards).collect(),
        key=lambda row: row[:2],
    )
    assert to_multiset(row.document for row in rows) == to_multiset(documents)

    ids = [row.document.doc_id for row in rows]
    assert ids == [None, None, *sorted(ids[2:])]
    sizes = [len((row.document.text or "").encode()) + 1 for row in rows]
    total_size = sum(sizes)
    expected = [
        (2 * end - size) * shards // (2 * total_size)
        for end, size in zip(accumulate(sizes), sizes)
    ]
    assert [row[:3] for row in rows] == [
        (shard, i - expected.index(shard), sizes[i]) for i, shard in enumerate(expected)
    ]

    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row["size"]
    assert all(
        abs(shard_sizes[shard] - total_size / shards) <= max(sizes)
        for shard in range(shards)
    )


def test_key_position_salts_null_and_duplicate_ids_and_preserves_order(spark):
    ids = [
        None,
        -(2**63),
        -(2**53) - 1,
        -(2**53),
        -1,
        0,
        1,
        2**52,
        2**52 + 1,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    text_keys = [-(2**63), *range(-(2**62), 2**62, 2**57), 2**63 - 1]
    keys_df = spark.createDataFrame(
        [(doc_id, key) for doc_id in ids for key in text_keys],
        "doc_id BIGINT, text_key BIGINT",
    )
    rows = keys_df.select("doc_id", key_position()).collect()
    positions = [position for _, position in rows]
    assert positions == sorted(positions)
    assert all(
        len({position for doc_id, position in rows if doc_id == hot_key})
        == len(text_keys)
        for hot_key in (None, 0, 1)
    )


def test_slots_are_contiguous_when_most_ids_are_null_or_duplicated(spark):
    documents = make_corpus_df(
        spark, [([None, 7, n][n % 3], f"text {n:04}") for n in range(3000)]
    )
    assignments = sorted(
        assign_shards(documents, 6).select("shard", "slot", "document.doc_id").collect()
    )
    assert [row[:2] for row in assignments] == [divmod(n, 500) for n in range(3000)]
    assert [row.doc_id for row in assignments] == [None] * 1000 + sorted(
        [7] * 1000 + list(range(2, 3000, 3))
    )


def test_partitions_scale_with_corpus_size_and_hold_contiguous_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr("ontoprobe.llm.sharding._RANGE_BYTES", 2000)
    assignments_df = assign_shards(
        spark.range(20_000).selectExpr("id AS doc_id", "'abc' AS text"), 2
    )
    partition_stats = assignments_df.groupBy(spark_partition_id()).agg(
        *(agg_fn("document.doc_id") for agg_fn in (count, F.min, F.max))
    )
    sizes = [
        (row_count, max_id - min_id + 1)
        for _, row_count, min_id, max_id in partition_stats.collect()
    ]
    assert 30 < len(sizes) < 50 and all(
        row_count == id_span < 1100 for row_count, id_span in sizes
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(make_corpus_df(spark, []), str(tmp_path / "shards"), 4).collect()
        == []
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(make_corpus_df(spark, []), 0)
