import bisect
import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ontoprobe.llm import queries
from ontoprobe.llm.galloping import galloping_search, intersect_token_spans
from ontoprobe.llm.tables import resolve_tokenizer_path
from ontoprobe.llm.token_alignment import (
    ID_PAIRS_SCHEMA,
    align_tokens,
    count_id_pairs,
    score_links,
)
from ontoprobe.llm.tokenizer_pair import TokenizerPair, TokenBatch
from tests.llm.support import (
    make_corpus_df,
    make_corpus_table,
    edge_case_rows,
    random_text,
    read_rows,
    write_tables,
)
from tests.support.compare import to_multiset

FRAGMENTS = [
    *"ab Z1.,'<[\n\t\r\x00\x1c\x85\xa0\u2003\u3000▁\ufffdé中😀",
    *(
        "  ",
        "    ",
        "'s",
        "...",
        " the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
]


def files():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_MODEL
    )


@cache
def pair():
    return TokenizerPair(*(Path(path).read_bytes() for path in files()))


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(files()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files()[1])


def reference_tokens(text):
    """Return each tokenizer's tokens as (id, start, end), encoding the whole text in a single library call."""
    byte_tokenizer, sp_model = libraries()
    a_encoding = byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
    b_ids = sp_model.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids))
    ]
    if not text or b"".join(pieces) != b" " + text.encode():
        return [], []
    return tuple(
        [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise([0, *accumulate(map(len, tokens))]))
        ]
        for ids, tokens in ((a_encoding.ids, a_encoding.tokens), (b_ids, pieces))
    )


def reference_alignment(text):
    """Return the alignment groups, links and linked ID pairs. Each link joins two tokens that cover the same byte."""
    a, b = reference_tokens(text)
    shared_boundaries = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate((a, b)):
        for token_id, _, end in tokens:
            groups[bisect.bisect_left(shared_boundaries, end)][side].append(token_id)
    byte_to_token = (
        [index for index, (_, start, end) in enumerate(side) for _ in range(start, end)]
        for side in (a, b)
    )
    links = sorted(set(zip(*byte_to_token)))
    return groups, links, [(a[i][0], b[j][0]) for i, j in links]


def reference_report(rows):
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(id_pair for *_, id_pairs in alignments for id_pair in id_pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (groups, _, id_pairs) in zip(rows, alignments):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(id_pairs),
            sum(counts[id_pair] == max_counts[id_pair[1]] for id_pair in id_pairs),
            sum(counts[id_pair] for id_pair in id_pairs),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["a\n\n<|endoftext|>", "   indented\n    more ", "▁", ""])
def test_chunked_encoding_matches_both_tokenizers(texts):
    for side, batch in enumerate(pair().encode([text.encode() for text in texts])):
        expected = [reference_tokens(text)[side] for text in texts]
        assert batch.counts.tolist() == list(map(len, expected))
        assert batch.ids.tolist() == [
            token_id for tokens in expected for token_id, _, _ in tokens
        ]
        assert batch.ends.tolist() == list(
            accumulate(end - start for tokens in expected for _, start, end in tokens)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sets(st.integers(1, 299), max_size=200)] * 2) | st.none(),
        min_size=1,
        max_size=4,
    )
)
@example(
    [
        (set(range(1, 300)), set()),
        None,
        ({150}, set(range(1, 300, 2))),
        (set(range(1, 300)),) * 2,
    ]
)
def test_galloping_intersection_matches_brute_force(doc_boundaries):
    spans = [
        [
            (
                list(
                    pairwise(
                        300 * n + end for end in sorted({0, *boundaries[side], 300})
                    )
                )
                if boundaries
                else []
            )
            for n, boundaries in docs
        ]
        for side, docs in enumerate([list(enumerate(doc_boundaries))] * 2)
    ]
    a, b = (sum(side, []) for side in spans)
    batches = (
        TokenBatch(
            None,
            np.array([end for _, end in flat_spans], np.int64),
            np.array(list(map(len, side))),
        )
        for flat_spans, side in zip((a, b), spans)
    )
    shared_ends, links = intersect_token_spans(*batches)
    overlaps = [
        (i, j)
        for i in range(len(a))
        for j in range(len(b))
        if a[i][0] < b[j][1] and b[j][0] < a[i][1]
    ]
    assert list(zip(links.a, links.b)) == overlaps
    assert list(zip(shared_ends.a, shared_ends.b)) == [
        (i, j) for i, j in overlaps if a[i][1] == b[j][1]
    ]
    assert links.counts.tolist() == [
        sum(a[i][0] // 300 == n for i, _ in overlaps)
        for n in range(len(doc_boundaries))
    ]


def test_galloping_search_probe_count_is_logarithmic_in_distance():
    class ProbeCountingArray:
        probes = 0

        def __getitem__(self, indices):
            self.probes += len(indices)
            return 3 * indices

    for distance, max_probes in [(0, 1), (1, 2), (1000, 21)]:
        ends = ProbeCountingArray()
        assert (
            galloping_search(
                ends,
                np.array([3 * (50 + distance) - 1]),
                np.array([50]),
                np.array([10**12]),
            )
            == 50 + distance
        )
        assert ends.probes <= max_probes


def test_query_matches_reference(spark, sample_dir):
    expected = reference_report(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert to_multiset(queries.tokenizer_agreement(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_cases(spark, tmp_path):
    rows = [
        *edge_case_rows(20_000),
        (1, "a ▁ mark"),
        (2, "<s> and <|endoftext|>"),
        (3, "中文" * 3000),
    ]
    report = queries.tokenizer_agreement(
        spark, write_tables(tmp_path, documents=make_corpus_table(rows))
    )
    assert to_multiset(report) == to_multiset(reference_report(rows))
    assert to_multiset(report.filter("doc_id IN (1, 900, 901)").drop("doc_id")) == {
        (0, 0, 0, 0, 0, 0, ""): 3
    }
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 7 + ["string"]


def test_groups_links_and_vocabulary_mapping_match_reference(spark):
    rows = [(1, "Tokenizers disagree on 12345 😀"), (2, None), (3, "2 2")]
    aligned_df = align_tokens(make_corpus_df(spark, rows), *files())
    expected = [reference_alignment(text) for _, text in rows]
    actual = [
        (list(zip(row.a_groups, row.b_groups)), row.links)
        for row in sorted(aligned_df.collect())
    ]
    assert actual == [(groups, links) for groups, links, _ in expected]

    counts = Counter(id_pair for *_, id_pairs in expected for id_pair in id_pairs)
    best_pairs = {
        id_pair
        for id_pair in counts
        if counts[id_pair]
        == max(n for other, n in counts.items() if other[1] == id_pair[1])
    }
    assert len({b_id for _, b_id in best_pairs}) < len(best_pairs) < len(counts)
    assert to_multiset(count_id_pairs(aligned_df).drop("id_pair")) == to_multiset(
        (*id_pair, n, id_pair in best_pairs) for id_pair, n in counts.items()
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_scores_are_independent_of_broadcast_limit(spark, configure, broadcast_pairs):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, random_text(n % 20)) for n in range(30)] + [(None, "")]
    scored_df = score_links(
        align_tokens(make_corpus_df(spark, rows), *files(), ID_PAIRS_SCHEMA),
        broadcast_pairs,
    )
    assert to_multiset(scored_df) == to_multiset(
        (row[0], *row[5:7]) for row in reference_report(rows)
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes(),
            Path(files()[1]).read_bytes(),
        )


def test_empty_table(spark, tmp_path):
    assert (
        queries.tokenizer_agreement(
            spark, write_tables(tmp_path, documents=make_corpus_table([]))
        ).collect()
        == []
    )
