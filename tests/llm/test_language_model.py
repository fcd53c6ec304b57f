import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ontoprobe.llm import queries
from ontoprobe.llm.backoff_automaton import END, BackoffAutomaton, NGrams, Smoothing
from ontoprobe.llm.language_model import score_texts
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    random_text,
    read_rows,
    whitespace_words,
)


def reference_scores(rows, is_held_out, order):
    """Score each row with the model's recursive formula, using n-gram counts keyed by word tuple."""
    novelty, growth, pseudo_count = Smoothing()

    def extract_longest_ngrams(text):
        tokens = ["", *whitespace_words(text), ""]
        return [
            tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = (
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_longest_ngrams(text)
    )
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + pseudo_count) / (
                total_tokens + pseudo_count * (len(unigram_counts) + 1)
            )
        backoff_mass = novelty * max(counts[ngram[:-1]], 1) ** growth
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_mass
        )

    for doc_id, text in rows:
        ngrams = extract_longest_ngrams(text)
        num_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score, score = (
            math.fsum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, is_held_out(doc_id), len(
            ngrams
        ), num_in_vocab, total_tokens, base_score, score


def assert_scores_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), row[6]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual],
        [row[5:] for row in expected],
        rtol=1e-10,
        atol=1e-12,
    )


def test_query_matches_reference_and_beats_unigrams_on_held_out_text(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert_scores_close(
        scores,
        reference_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0, 2
        ),
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_edge_cases_across_many_blocks_and_shards(spark, order):
    rows = [(n, random_text(n, n % 40, 30)) for n in range(150)] + edge_case_rows(
        20_000
    )
    scores = score_texts(
        make_corpus_df(spark, rows),
        col("doc_id") % 4 == 0,
        order,
        block_bytes=2000,
        shard_grams=3000,
    )
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, order
    )
    assert_scores_close(scores.collect(), expected)


@pytest.mark.parametrize("fan_out", [2, 3])
def test_scores_are_independent_of_fan_out(spark, fan_out):
    rows = [(n, random_text(n, n % 40, 30)) for n in range(150)] + edge_case_rows(
        20_000
    )
    options = {"block_bytes": 2000, "shard_grams": 3000, "fan_out": fan_out}
    scores = score_texts(make_corpus_df(spark, rows), col("doc_id") % 4 == 0, **options)
    assert_scores_close(
        scores.collect(),
        reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, 2
        ),
    )


def test_next_token_probabilities_sum_to_one():
    tokens = np.append(np.random.default_rng(0).integers(0, 5, 60), END).astype(
        np.int32
    )
    unknown_id = 5
    ngrams = NGrams(
        tokens,
        np.ones(len(tokens), bool),
        np.arange(6, dtype=np.uint64) * np.uint64(2),
        3,
    )
    automaton = BackoffAutomaton(ngrams, ngrams.counts, len(tokens), 5, Smoothing())
    for history in (
        [],
        [1],
        [2, 3],
        [4, 4, 1],
        [unknown_id],
        [1, unknown_id],
        [3, END],
    ):
        log_probs = (
            automaton.traverse(np.array([*history, token_id]))[-1]
            for token_id in range(6)
        )
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_word_order_affects_score(spark):
    words = random_text(1, 200).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    _, original, shuffled = sorted(
        score_texts(make_corpus_df(spark, rows), col("doc_id") > 0).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > shuffled.score


def test_empty_training_set_and_empty_table(spark):
    assert score_texts(make_corpus_df(spark, [(1, "a b")]), lit(True)).collect() == [
        (1, True, 3, 0, 0, 0, 0)
    ]
    assert score_texts(make_corpus_df(spark, []), lit(False)).collect() == []
