"""Quality scoring tests. The low-quality texts are generated by deliberately corrupting synthetic prose."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ontoprobe.llm import queries
from ontoprobe.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from ontoprobe.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    random_text,
    read_rows,
    write_tables,
)
from tests.support.compare import to_multiset

EXAMPLES = [
    (n, random_text(n) if n % 3 else random_text(n).upper().replace(" ", "!! "))
    for n in range(150)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


def test_predicts_held_out_labels_without_leakage(spark, large_sample_dir, tmp_path):
    true_labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "quality"))
    scores = sorted(queries.quality_scores(spark, large_sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.02
    )

    flipped_labels = true_labels | {
        row.doc_id: 1 - true_labels[row.doc_id] for row in held_out_rows
    }
    flipped_dir = write_tables(
        tmp_path,
        documents=pq.read_table(
            f"{large_sample_dir}/documents.parquet", columns=["doc_id", "text"]
        ),
        labels=pa.table(
            {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
        ),
    )
    rerun_scores = sorted(queries.quality_scores(spark, flipped_dir).collect())
    assert [row.score for row in rerun_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-5
    )


def test_out_of_distribution_texts_score_low(spark, large_sample_dir):
    outliers = [None, "", " ", " \t\r\n  ", "x" * 5000, "QUJD" * 2000, "7" * 40]
    documents = spark.read.parquet(f"{large_sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents = documents.union(
        spark.createDataFrame([(-1, text) for text in outliers], documents.schema)
    )
    scores = (
        score_quality(documents, queries.training_labels(spark, large_sample_dir))
        .filter("doc_id = -1")
        .collect()
    )
    assert len(scores) == len(outliers) and max(row.score for row in scores) < 0.5


def test_statistics_match_hand_computed_values():
    actual = [
        column[0] for column in text_statistics(pa.array(["A a 12.\nok! #\nok! #"]))
    ]
    ratios = [
        1 / 19,
        2 / 19,
        1 / 19,
        2 / 19,
        2 / 19,
        2 / 19,
        4 / 7,
        3 / 7,
        1 / 7,
        1 / 6,
        1 / 3,
    ]
    assert actual == pytest.approx([np.log(8), np.log(1 + 19 / 7), *np.sqrt(ratios)])


def test_scores_match_leave_one_out_refitting(spark):
    statistics = dict(
        zip(
            STATISTIC_NAMES,
            text_statistics(pa.array([text for _, text in EXAMPLES[:60]])),
        )
    )
    label = np.array([float(n % 3 > 0 and n % 10 > 0) for n in range(60)])
    batch = pa.record_batch(
        {"doc_id": range(60), "text_key": range(60), **statistics, "label": label}
    )
    train_df = spark.createDataFrame(pa.table(batch)).repartition(3)
    model = fit_quality_model(train_df, n_features=32, ridge=0.05)
    design = model.features(batch)

    def fit_predict(train_rows):
        augmented = np.vstack(
            [design[train_rows], np.sqrt(0.05) * np.eye(33)]
        ), np.append(label[train_rows], np.zeros(33))
        return design @ np.linalg.lstsq(*augmented)[0]

    loo_scores = (
        np.round(
            500 * np.array([fit_predict(np.arange(60) != n)[n] for n in range(60)])
        )
        / 500
    )
    knots = np.unique(loo_scores)
    means = {
        (a, b): label[(a <= loo_scores) & (loo_scores <= b)].mean()
        for a in knots
        for b in knots
        if a <= b
    }
    curve = [
        max(
            min(means[a, b] for b in knots[knots >= knot]) for a in knots[knots <= knot]
        )
        for knot in knots
    ]
    expected = np.interp(fit_predict(slice(None)), knots, curve)
    assert [
        row.score for row in sorted(model.score(train_df).collect())
    ] == pytest.approx(expected, abs=1e-6)


def test_distributed_fit_approximates_gaussian_kernel_ridge_regression(spark):
    values = (
        np.random.default_rng(0).normal(size=(400, len(STATISTIC_NAMES))).clip(-3, 3)
    )
    label = (np.abs(values[:, 0]) < 0.7).astype(float)
    batch = pa.record_batch({**dict(zip(STATISTIC_NAMES, values.T)), "label": label})
    model = fit_quality_model(
        spark.createDataFrame(pa.table(batch)).repartition(5), bandwidth=4.0, ridge=0.1
    )

    design = model.features(batch)
    np.testing.assert_allclose(
        design.T @ (label - design @ model.weights), 0.1 * model.weights, atol=1e-8
    )
    standardized = (values - values.mean(axis=0)) / values.std(axis=0)
    kernel = np.exp(
        -((standardized[:, None] - standardized) ** 2).sum(axis=2) / (2 * 4.0**2)
    )
    assert np.abs(design[:, :-1] @ design[:, :-1].T - kernel).mean() < 0.08
    assert (np.diff(model.probabilities) >= 0).all()


def test_adjacent_violators_are_pooled_by_weight():
    knots, curve = fit_isotonic_curve(
        [(0.0, 2, 0), (0.2, 1, 1), (0.4, 3, 0), (0.9, 4, 4)]
    )
    assert (knots.tolist(), curve.tolist()) == ([0, 0.2, 0.4, 0.9], [0, 0.25, 0.25, 1])


def test_edge_case_rows_and_labels(spark):
    label_rows = [(n, int(n % 3 > 0)) for n in range(100)] + [
        (1, 1),
        (120, None),
        (None, 0),
        (5000, 1),
    ]
    rows = EXAMPLES + edge_case_rows()
    scores = score_quality(
        make_corpus_df(spark, rows), labels(spark, label_rows)
    ).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert scores_by_id[900] == scores_by_id[901]

    documents = make_corpus_df(
        spark, [*EXAMPLES, (None, EXAMPLES[0][1]), (None, EXAMPLES[1][1])]
    )
    filtered_df = drop_low_quality(documents, labels(spark, label_rows), 0.7)
    assert filtered_df.dtypes == documents.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [*(row for row in EXAMPLES if row[0] % 3), (None, EXAMPLES[1][1])]
    )


@pytest.mark.parametrize(
    "given, score", [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, given, score):
    assert {
        row.score
        for row in score_quality(
            make_corpus_df(spark, EXAMPLES), labels(spark, given)
        ).collect()
    } == {score}


def test_empty_table(spark):
    assert (
        score_quality(make_corpus_df(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )
