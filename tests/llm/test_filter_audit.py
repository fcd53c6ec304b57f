import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size, when

from ontoprobe.llm import queries
from ontoprobe.llm.filter_audit import LATER_COPY, audit_filters, flag_failed_filters
from tests.llm.support import (
    assert_matches_sql,
    make_corpus_df,
    make_corpus_table,
    edge_case_rows,
    write_tables,
)
from tests.support.compare import to_multiset

COUNT_COLUMNS = "kept removed redundant unique_fails good_lost toxic_lost".split()
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = {
        other_text or ""
        for other_id, other_text, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    }
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {name for name, failed in checks.items() if failed}


def reference_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    counts, shapley = Counter(), Counter()
    orders = ["".join(order) for order in permutations("ABCDE")]
    for doc_id, text, source in rows:
        failed = failures(doc_id, text or "", rows)
        for order in orders:
            kept = True
            for name in order:
                removed = kept and name in failed
                redundant = name in failed and not kept
                kept = kept and not removed
                flags = (
                    kept,
                    removed,
                    redundant,
                    failed == {name},
                    removed and doc_id in good_ids,
                    removed and doc_id in toxic_ids,
                )
                counts.update(
                    (source or "", order, name, column)
                    for column, flag in zip(COUNT_COLUMNS, flags)
                    if flag
                )
                shapley[source or "", name] += removed
    return [
        (
            part,
            order,
            step,
            *(counts[part, order, name, column] for column in COUNT_COLUMNS),
            shapley[part, name],
        )
        for part in {source or "" for *_, source in rows}
        for order in orders
        for step, name in enumerate(order, start=1)
    ]


def write_data_dir(data_dir, rows, labels):
    sources = pa.array([source for *_, source in rows], pa.string())
    documents = make_corpus_table([row[:2] for row in rows])
    for name in ("source", "part", "failed"):
        documents = documents.append_column(
            name, sources if name == "source" else pa.nulls(len(rows), pa.string())
        )
    labels_table = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    return write_tables(data_dir, documents=documents, labels=labels_table)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir),
        sample_dir,
        queries.FILTER_INTERACTIONS_SQL,
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_edge_cases_and_all_failure_combinations_match_brute_force(
    spark, configure, tmp_path, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(0)
    texts = [
        " ".join(f"{prefix}{n % num_distinct}" for n in range(num_words))
        for num_words, num_distinct in [
            (49, 49),
            (20, 12),
            (20, 13),
            (50, 50),
            (100, 64),
            (100, 65),
        ]
        for prefix in ("w", "W", "w|", "W#")
    ]
    texts += ["A" + "😀" * 19, "A" + "😀" * 18, "a\xa0b " * 30, "a\vb\fc\x1cd " * 17]
    rows = [*edge_case_rows(3000), (None, texts[0]), (-5, texts[0]), (-5, texts[0])]
    rows += [(n, texts[0] if n % 3 == 0 else rng.choice(texts)) for n in range(300)]
    rows = [(*row, rng.choice(["web", "web", "books", "", None])) for row in rows]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in [*range(200), *range(20), None, 5000]
    ]
    assert (
        len({frozenset(failures(doc_id, text or "", rows)) for doc_id, text, _ in rows})
        == 32
    )

    data_dir = write_data_dir(tmp_path, rows, labels)
    report = queries.filter_interactions(spark, data_dir)
    assert [dtype for _, dtype in report.dtypes] == ["string", "string", "int"] + [
        "bigint"
    ] * 7
    assert to_multiset(report) == to_multiset(reference_filter_audit(rows, labels))
    assert_matches_sql(report, data_dir, queries.FILTER_INTERACTIONS_SQL)


def test_custom_filters_match_hand_computed_counts(spark):
    documents = make_corpus_df(
        spark, [(1, "a"), (2, "a"), (3, "b c"), (4, "b c"), (5, "d")]
    )
    filters = {"short ": when(size("words") < 2, True), "copy ": LATER_COPY}
    flagged_df = flag_failed_filters(documents, filters, lit("all"))
    assert to_multiset(flagged_df.drop("part")) == to_multiset(
        [(1, 1), (2, 3), (3, 0), (4, 2), (5, 1)]
    )
    labels_df = spark.createDataFrame(
        [(2, True), (4, False)], "doc_id BIGINT, cited BOOLEAN"
    )
    report = audit_filters(documents, filters, lit("all"), labels_df)
    assert to_multiset(
        report.select(
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "cited_lost",
            "shapley",
        )
    ) == to_multiset(
        [
            ("short copy ", 1, 2, 3, 0, 1, 5),
            ("short copy ", 2, 1, 1, 1, 0, 3),
            ("copy short ", 1, 3, 2, 0, 1, 3),
            ("copy short ", 2, 1, 2, 1, 0, 5),
        ]
    )


@pytest.mark.parametrize(
    "filters", [{}, dict.fromkeys("abcdefg", LATER_COPY), {"a": "size(words) < 2"}]
)
def test_rejects_invalid_filters(spark, filters):
    with pytest.raises(ValueError):
        audit_filters(
            make_corpus_df(spark, []), filters, "kept", spark.range(0).toDF("doc_id")
        )


def test_empty_table(spark, tmp_path):
    assert (
        queries.filter_interactions(spark, write_data_dir(tmp_path, [], [])).collect()
        == []
    )
