import hashlib

import pyarrow.parquet as pq

from ontoprobe.llm import queries
from ontoprobe.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.support import (
    assert_matches_sql,
    make_corpus_df,
    edge_case_rows,
    get_executed_plan,
    read_rows,
)
from tests.support.compare import to_multiset
from tests.support.plans import executed_plans, uses_python


def add_and_collect(index, spark, rows):
    return to_multiset(
        index.add(make_corpus_df(spark, rows)).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries.EXACT_DUPLICATES_SQL,
    )


def test_query_matches_python_reference_without_python_udfs(spark, sample_dir):
    ids_by_text = {}
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    with executed_plans(spark) as plans:
        actual = to_multiset(queries.exact_duplicates(spark, sample_dir))
    assert actual == to_multiset(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert any("documents.parquet" in plan for plan in plans) and not any(
        map(uses_python, plans)
    )


def test_keeps_max_id_and_does_not_normalize_text(spark, tmp_path):
    long_text = "w" * 2_000_000
    rows = [
        (1, "a"),
        (7, "a"),
        (None, "a"),
        (2, "A"),
        (3, "a "),
        (4, None),
        (5, ""),
        (8, long_text),
        (9, long_text + "!"),
    ]
    assert add_and_collect(
        DigestIndex(spark, str(tmp_path)),
        spark,
        [*rows, (None, "b"), (6, "c"), (6, "c")],
    ) == to_multiset(
        [
            *[
                (1, 7, 3, False),
                (7, 7, 3, True),
                (None, 7, 3, False),
                (2, 2, 1, True),
                (3, 3, 1, True),
            ],
            *[
                (4, 5, 2, False),
                (5, 5, 2, True),
                (8, 8, 1, True),
                (9, 9, 1, True),
                (None, None, 1, True),
            ],
            *[(6, 6, 2, True)] * 2,
        ]
    )


def test_reopened_index_retains_earlier_batches_and_add_is_idempotent(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        make_corpus_df(spark, [(n, f"old {n}") for n in range(40)])
    )
    assert spark.catalog.listTables() == tables_before

    index = DigestIndex(spark, str(tmp_path), buckets=9)
    batch = [(50, "old 1"), (51, "new"), (52, "new")]
    expected = to_multiset([(50, 1, 1, False), (51, 52, 2, False), (52, 52, 2, True)])
    assert (
        add_and_collect(index, spark, batch)
        == add_and_collect(index, spark, batch)
        == expected
    )
    assert index.buckets == 4

    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("buckets-4/*.parquet")
    ]
    assert all(digests == sorted(digests) for digests in digests_per_file)
    assert sum(map(len, digests_per_file)) == 41
    assert any(
        hashlib.sha256(b"new").digest() in digests for digests in digests_per_file
    )


def test_sort_merge_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_corpus_df(spark, [(1, "a")]))
    plan = get_executed_plan(
        index.unseen(
            spark.range(5).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_skewed_text_without_broadcast(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, "hot" if n % 3 else f"text {n}") for n in range(900)]
    expected = [
        (n, 899, 600, n == 899) if n % 3 else (n, n, 1, True) for n in range(900)
    ]
    assert add_and_collect(
        DigestIndex(spark, str(tmp_path)), spark, rows
    ) == to_multiset(expected)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark, tmp_path):
    documents = make_corpus_df(spark, edge_case_rows())
    deduplicated = drop_exact_duplicates(documents, DigestIndex(spark, str(tmp_path)))
    assert deduplicated.dtypes == documents.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        set(edge_case_rows()) - {(900, None)}
    )


def test_drops_all_duplicates_of_previously_indexed_text(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    index = DigestIndex(spark, str(tmp_path))
    index.add(make_corpus_df(spark, [(1, "old")]))
    deduplicated = drop_exact_duplicates(
        make_corpus_df(spark, [*[(2, "old"), (None, "new")] * 200, (3, "other")]), index
    )
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(None, "new"), (3, "other")]
    )


def test_empty_table(spark, tmp_path):
    assert not add_and_collect(DigestIndex(spark, str(tmp_path)), spark, [])
