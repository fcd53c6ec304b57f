import random
from collections import defaultdict

import pytest

from ontoprobe.llm import queries
from ontoprobe.llm.license_templates import LicenseTemplate
from ontoprobe.llm.licenses import scan_licenses
from tests.llm.support import (
    make_corpus_df,
    make_corpus_table,
    edge_case_rows,
    reference_words,
    random_text,
    read_rows,
    write_tables,
)
from tests.support.compare import to_multiset
from tests.support.plans import executed_plans, uses_python

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_base_columns(doc_id, text):
    words = reference_words(text)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    with executed_plans(spark) as plans:
        actual = to_multiset(
            queries.license_labels(spark, sample_dir).drop("labels", "score")
        )
    expected = [
        expected_base_columns(*row)
        for row in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert actual == to_multiset(expected)
    assert any("documents.parquet" in plan for plan in plans) and not any(
        map(uses_python, plans)
    )


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_edge_cases_and_adjacent_matches(spark, tmp_path, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [
        (1, "CC-BY cc_by cc cc by"),
        (2, "all rights\nRESERVED; GNU General-Public-License"),
        (3, "all rights not reserved, cc éby, general public"),
        (4, random_text(4, 100_000) + " cc by"),
        (5, "Released under the MIT License."),
        *[(6, "cc by, all rights reserved")] * 300,
        *edge_case_rows(),
    ]
    results = queries.license_labels(
        spark, write_tables(tmp_path, documents=make_corpus_table(rows))
    ).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        expected_base_columns(*row) for row in rows
    )
    assert {
        row.doc_id: (row.labels, row.score)
        for row in results
        if row.labels or row.score
    } == {
        1: ("cc-by", 1),
        2: ("gpl,reserved", 1),
        4: ("cc-by", 1),
        5: ("mit", 1),
        6: ("cc-by,reserved", 1),
    }


def test_neighbouring_diagonals_merge_into_verified_spans(spark):
    words = [f"w{n}" for n in range(20)]
    texts = {
        1: ["x", *words, "y", *words],
        2: [*words[:10], "two", "more", *words[10:]],
        3: words[:8] + words[9:],
        4: [*words[:10], *"abcdef", *words[10:]],
        5: words[10:] + words[:10],
        6: words[:13],
    }
    documents = make_corpus_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    results = scan_licenses(
        documents, [LicenseTemplate("made-up", " ".join(words), 0.7)]
    ).collect()
    assert {
        row.doc_id: [(span.start, span.end, span.score) for span in row.spans]
        for row in results
    } == {
        1: [(1, 21, 1), (22, 42, 1)],
        2: [(0, 22, 20 / 22)],
        3: [(0, 19, 19 / 20)],
        4: [],
        5: [],
        6: [],
    }


def reference_spans(words, template, ngram_size=3, max_drift=3):
    """Yield matching spans by comparing every text position with every template position, without hashing."""
    template_words = template.text.split()
    hits_by_diagonal = defaultdict(list)
    bands = []
    k = min(ngram_size, len(template_words))
    for text_pos in range(len(words) - k + 1):
        for template_pos in range(len(template_words) - k + 1):
            if (
                words[text_pos : text_pos + k]
                == template_words[template_pos : template_pos + k]
            ):
                hits_by_diagonal[text_pos - template_pos].append(
                    (text_pos, template_pos)
                )
    max_gap = min(max_drift, len(template_words) - 1) if template.min_score < 1 else 0
    for diagonal in sorted(hits_by_diagonal):
        if not any(diagonal - gap in hits_by_diagonal for gap in range(1, max_gap + 1)):
            bands.append([])
        bands[-1] += hits_by_diagonal[diagonal]
    for band in map(sorted, bands):
        alignment = []
        for text_pos, template_pos in (
            (i + offset, j + offset) for i, j in band for offset in range(k)
        ):
            if not alignment or (
                text_pos > alignment[-1][0] and template_pos > alignment[-1][1]
            ):
                alignment.append((text_pos, template_pos))
        start, end = alignment[0][0], alignment[-1][0] + 1
        if (
            score := len(alignment) / max(len(template_words), end - start)
        ) >= template.min_score:
            yield start, end, template.label, score


def test_spans_of_mutated_templates_match_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(9)]
    templates = [
        LicenseTemplate(
            f"made-up-{size}", " ".join(rng.choices(vocabulary, k=size)), min_score
        )
        for size, min_score in [(2, 1.0), (3, 0.5), (6, 1.0), (15, 0.6), (40, 0.5)]
    ]

    def mutate(template):
        edits = (
            [[word], [], [word, rng.choice(vocabulary)], ["other"]]
            for word in template.text.split()
        )
        return [
            word for options in edits for word in rng.choices(options, [30, 1, 1, 1])[0]
        ]

    texts = [
        [word for template in rng.choices(templates, k=4) for word in mutate(template)]
        for _ in range(200)
    ]
    results = scan_licenses(
        make_corpus_df(spark, list(enumerate(map(" ".join, texts)))), templates
    ).collect()
    expected = [
        (n, *span)
        for n, words in enumerate(texts)
        for template in templates
        for span in reference_spans(words, template)
    ]
    assert sum(score < 1 for *_, score in expected) > 100
    actual = [
        (row.doc_id, span.start, span.end, span.label, span.score)
        for row in results
        for span in row.spans
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_table(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
