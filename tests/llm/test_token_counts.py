from functools import cache

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from ontoprobe.llm import queries
from ontoprobe.llm.tables import resolve_tokenizer_path
from ontoprobe.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    PretokenTrie,
    count_tokens,
    read_piece_scores,
)
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    get_executed_plan,
    read_rows,
)
from tests.support.compare import to_multiset


def brute_force_segmentation(word, piece_scores):
    unknown_score = min(piece_scores.values(), default=0) - UNKNOWN_PENALTY

    def enumerate_segmentations(suffix):
        if not suffix:
            return [(0, 0)]
        prefixes = [
            (end, -piece_scores[suffix[:end]], 1)
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_scores
        ]
        prefixes += (
            []
            if suffix[0] in piece_scores
            else [(1, -unknown_score, len(suffix[0].encode()))]
        )
        return [
            (cost + tail_cost, count + tail_count)
            for end, cost, count in prefixes
            for tail_cost, tail_count in enumerate_segmentations(suffix[end:])
        ]

    return min(enumerate_segmentations(word))[1]


def reference_token_counts(rows, piece_scores):
    """Yield the expected counts per document, using the ``tokenizers`` unigram model with the same vocabulary."""
    fallback_pieces = [
        (piece, min(piece_scores.values()))
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram(
        [*fallback_pieces, *piece_scores.items()], unk_id=0, byte_fallback=True
    )
    count_word_tokens = cache(lambda word: len(model.tokenize(WORD_START + word)))
    for doc_id, text in rows:
        words = text.split(" ") if text else []
        yield doc_id, len((text or "").encode()), len(words), sum(
            map(count_word_tokens, words)
        )


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=12
    ),
    st.lists(st.text("abé😀", max_size=8), max_size=12),
    st.sampled_from([5, 1000]),
)
def test_trie_finds_optimal_segmentation(piece_scores, words, max_nodes):
    trie = PretokenTrie(piece_scores, max_nodes)
    assert [trie.insert(word) for word in words] == [
        brute_force_segmentation(word, piece_scores) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = PretokenTrie({"token": -1.0}, 100)
    for word in ("token", "tokens", "tokenize", "to", "tokens"):
        trie.insert(word)
    assert len(trie) == len("token" + "s" + "ize")


def test_query_matches_unigram_tokenizer_without_shuffle(spark, sample_dir):
    piece_scores = read_piece_scores(resolve_tokenizer_path(queries.PIECE_MODEL))
    counts_df = queries.token_counts(spark, sample_dir)
    assert to_multiset(counts_df) == to_multiset(
        reference_token_counts(
            read_rows(sample_dir, "documents", "doc_id", "text"), piece_scores
        )
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    piece_scores = read_piece_scores(resolve_tokenizer_path(queries.PIECE_MODEL))
    rows = edge_case_rows(long_words=500_000)
    assert to_multiset(
        count_tokens(make_corpus_df(spark, rows), piece_scores).drop("text_key")
    ) == to_multiset(reference_token_counts(rows, piece_scores))
    assert count_tokens(make_corpus_df(spark, []), piece_scores).collect() == []
