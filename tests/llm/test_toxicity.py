"""Tests for the toxicity classifier. All abusive text in this module is synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ontoprobe.llm import queries
from ontoprobe.llm.boosted_trees import fit_boosted_trees
from ontoprobe.llm.toxicity import NUM_FOLDS, fit_toxicity_model, learn_lexicons
from ontoprobe.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_lexicon_terms,
    extract_toxicity_features,
    deobfuscate,
)
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    random_text,
    read_rows,
    write_tables,
)
from tests.support.compare import to_multiset

# The last three are not in any built-in word list, so the model has to learn them.
TOXIC_WORDS = ["idiot", "moron", "pathetic", "grommock", "zwarfling", "skeb"]


def make_post(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = random_text(seed).split()
    for word in rng.choices(
        rng.choice([TOXIC_WORDS[:3], TOXIC_WORDS[3:]]), k=3 * is_toxic
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


POSTS = [(n, make_post(n, n % 4 == 0)) for n in range(400)]
LABELS = [(n, int(n % 4 == 0)) for n in range(300)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(1, 0), (304, None), (None, 1), (5000, 1), (900, 0), (910, 0)]
    return fit_toxicity_model(
        make_corpus_df(spark, POSTS + edge_case_rows()),
        labels(spark, LABELS + edge_case_labels),
    )


def test_features_match_hand_computed_values():
    texts = [
        "dropped",
        "YOU 1d10t, idiot!! I hate damn grommocks. Idiot",
        "",
        "so you",
        "stupid, a b c d e f your",
    ]
    features = extract_toxicity_features(
        pa.array(texts)[1:], Lexicon(["gromm*", "hate"], [2.5, 7.0])
    )
    assert dict(zip(FEATURES, features[0])) == pytest.approx(
        {
            "insult_density": 3 / 8,
            "profanity_density": 1 / 8,
            "threat_density": 1 / 8,
            "learned_density": 9.5 / 8,
            "hit_density": 33.5 / 8,
            "hit_weight": 33.5,
            "distinct_hit_weight": 27.5,
            "strongest_hit": 7,
            "second_person_proximity": 1,
            "addressed_hits": 4,
            "masked_hits": 1,
            "log_words": math.log(9),
            "second_person_density": 1 / 8,
            "capitals": 5 / 39,
            "shouted_words": 1 / 8,
            "exclamations": 2 / 47,
            "punctuation": 4 / 47,
            "obfuscated_words": 1 / 8,
        }
    )
    assert not features[1].any()
    assert features[2:, FEATURES.index("second_person_proximity")].tolist() == [
        0,
        1 / 7,
    ]


def test_deobfuscate_recovers_obfuscated_words():
    expected = {
        "i.d.i.o.t": "idiot",
        "$tup!d": "stupid",
        "loooser": "loser",
        "f**k": "fuck",
        "half-moron": "moron",
    }
    expected |= {
        "you're": "youre",
        "a.s": None,
        "class-room": None,
        "u.s.a": None,
        "h2o": None,
    }
    assert {word: deobfuscate(word) for word in expected} == expected


def test_stump_matches_exhaustive_split_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (300, 4)).astype(float)
    label = (features[:, 2] + rng.normal(0, 3, 300) < 8).astype(float)
    stump = fit_boosted_trees(
        features, label, np.zeros(4, bool), trees=1, depth=1, rate=1, ridge=2
    )

    prior = 1 / (1 + math.exp(-stump.bias))

    def compute_newton_steps(is_left):
        leaf_values = [
            (label[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 2)
            for mask in (is_left, ~is_left)
        ]
        return np.where(is_left, *leaf_values)

    candidates = [
        compute_newton_steps(column <= threshold)
        for column in features.T
        for threshold in range(20)
    ]
    np.testing.assert_allclose(
        stump.margins(features) - stump.bias,
        max(candidates, key=lambda steps: steps @ (label - prior)),
    )


def test_trees_learn_interactions_and_respect_monotonic_constraints():
    features = np.random.default_rng(1).random((3000, 3))
    label = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    unconstrained = fit_boosted_trees(features[:2000], label[:2000], np.zeros(3, bool))
    assert np.mean((unconstrained.margins(features[2000:]) > 0) == label[2000:]) > 0.97

    constrained = fit_boosted_trees(features, label, np.array([True, False, False]))
    curves = [
        constrained.margins(np.column_stack([np.full(200, x), features[:200, 1:]]))
        for x in np.linspace(-1, 2, 100)
    ]
    assert np.diff(curves, axis=0).min() >= -1e-12 < 1 < np.ptp(curves, axis=0).max()


def test_lexicons_match_python_reference(spark):
    rows = [(n, n % NUM_FOLDS, float(n % 4 == 0), text) for n, text in POSTS[:200]]
    terms = extract_lexicon_terms(pa.array([text for *_, text in rows])).to_pylist()
    words = set(rows[0][3].lower().replace(".", "").split())
    assert sorted(terms[0]) == sorted(
        [*words, *(word[:5] + "*" for word in words if len(word) >= 5)]
    )

    examples_df = spark.createDataFrame(
        rows, "text_key BIGINT, fold INT, label DOUBLE, text STRING"
    )
    for held_out_fold, lexicon in enumerate(learn_lexicons(examples_df, 1000)):
        toxic, clean = (
            [terms[n] for n, fold, y, _ in rows if fold != held_out_fold and y == label]
            for label in (1, 0)
        )
        term_counts, expected = [Counter(chain(*docs)) for docs in (toxic, clean)], {}
        for doc_terms in toxic:
            counts = (
                (term, term_counts[0][term], term_counts[1][term])
                for term in set(doc_terms)
            )
            log_ratios = (
                (
                    term,
                    n_toxic,
                    math.log(
                        n_toxic / (len(toxic) + 1) * (len(clean) + 1) / (n_clean + 1)
                    ),
                )
                for term, n_toxic, n_clean in counts
            )
            ranked_terms = sorted(
                (-n_toxic * weight, term, weight)
                for term, n_toxic, weight in log_ratios
                if n_toxic >= 2 and weight >= 2
            )
            expected |= {term: weight for _, term, weight in ranked_terms[:3]}
        assert dict(zip(*lexicon)) == pytest.approx(expected)


def test_detects_unseen_inflections_and_obfuscations_anywhere_in_text(spark, model):
    suffixes = [
        "",
        "grommocks and zwarflings",
        "you st00pid l0ser, 1diot",
        "IMBECILE! cretin! " * 500,
    ]
    scores_df = model.score(
        make_corpus_df(
            spark,
            [(n, f"{random_text(7)} {suffix}") for n, suffix in enumerate(suffixes)],
        )
    )
    assert [row.score >= 0.5 for row in sorted(scores_df.collect())] == [
        False,
        True,
        True,
        True,
    ]
    assert (np.diff(model.probabilities) >= 0).all()


def test_handles_edge_case_rows(spark, model):
    rows = [*POSTS[300:], *edge_case_rows(), (None, POSTS[0][1]), POSTS[304]]
    scores = model.score(make_corpus_df(spark, rows)).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert {row.score for row in scores if row.doc_id in (900, 901)} == {0}

    documents_df = make_corpus_df(spark, rows)
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [*(row for row in POSTS[300:] if row[0] % 4), *edge_case_rows()]
    )
    assert (
        model.score(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"))
        .first()
        .score
        == 0
    )
    assert model.score(make_corpus_df(spark, [])).collect() == []


def test_sample_size_is_capped_and_near_duplicates_do_not_skew_lexicon(spark):
    near_duplicates = [
        (
            1000 + n,
            f"{random_text(n, 2)} harmless words about gardens, idiot moron pathetic",
        )
        for n in range(150)
    ]
    labels_df = labels(spark, LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates])
    model = fit_toxicity_model(
        make_corpus_df(spark, POSTS + near_duplicates), labels_df, max_examples=200
    )
    assert {"harmless", "harml*", "gardens", "about"}.isdisjoint(model.lexicon.terms)
    num_toxic_examples = 201 / (1 + math.exp(-model.trees.bias)) - 0.5
    assert num_toxic_examples == pytest.approx(round(num_toxic_examples))


@pytest.mark.parametrize(
    "rows, given, score",
    [([], [(1, 1)], 0), (POSTS, [], 0), (POSTS, [(1, 1), (2, 1)], 1)],
)
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, rows, given, score
):
    model = fit_toxicity_model(make_corpus_df(spark, rows), labels(spark, given))
    assert {
        row.score for row in model.score(make_corpus_df(spark, POSTS[:20])).collect()
    } == {score}


def test_predicts_held_out_labels_without_leakage(spark, large_sample_dir, tmp_path):
    true_labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scores = sorted(queries.toxicity_scores(spark, large_sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        > 0.93
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not true_labels[row.doc_id]])
        < 0.01
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.01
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
            {"doc_id": list(flipped_labels), "toxic": list(flipped_labels.values())}
        ),
    )
    assert sorted(queries.toxicity_scores(spark, flipped_dir).collect()) == scores
