"""Count unigram tokens with dynamic programming, memoized across pre-tokens in a trie.

A unigram tokenizer (Kudo, "Subword Regularization", ACL 2018) segments a pre-token into the pieces with the
highest total score. The best score of a prefix does not depend on what follows it, so it is computed once,
at the prefix's trie node, and reused by all pre-tokens with that prefix.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ontoprobe.llm.batches import map_texts, segment_sums, to_utf8_bytes
from ontoprobe.llm.corpus import select_keyed_texts

# SentencePiece's word-start marker, and its penalty for an unknown character relative to the lowest piece score.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

# Larger slices have a lower proportion of distinct pre-tokens, so deduplication saves more work.
_SLICE_BYTES = 32 << 20


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log-probabilities of the non-special pieces of a SentencePiece model.

    A BPE model stores integer ranks instead, which are converted to probabilities with Zipf's law. Token counts
    then match a unigram tokenizer with the same pieces and only approximate those of BPE.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece
        for piece in range(model.get_piece_size())
        if not any(check(piece) for check in special_checks)
    ]
    scores = [model.get_score(piece) for piece in ids]
    if all(score.is_integer() for score in scores):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum()).tolist()
    return dict(zip(model.id_to_piece(ids), scores))


def count_tokens(
    documents: DataFrame, piece_scores: Mapping[str, float], max_nodes: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_bytes``, ``n_pretokens`` and ``n_tokens`` for each input row.

    The full text is split on every space, and each part is prefixed with ``WORD_START`` to form a pre-token. An
    out-of-vocabulary character costs one token per UTF-8 byte. Score ties go to the segmentation with fewer tokens.
    Null and empty texts have counts of 0. Document ids are passed through and may be null or duplicated.

    No shuffle is needed. Each task has its own trie, which is cleared once it exceeds ``max_nodes``; this bounds
    memory without affecting the counts.
    """
    trie = PretokenTrie(piece_scores, max_nodes)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
        parts = pc.split_pattern(texts.cast(pa.large_binary()), " ")
        n_pretokens = parts.value_lengths().to_numpy().astype(np.int64)
        pretokens = parts.flatten().dictionary_encode()
        # Sorting makes pre-tokens with a common prefix adjacent, so a small trie gets as much reuse as a large one.
        order = pc.sort_indices(pretokens.dictionary)
        words = to_utf8_bytes(pretokens.dictionary.take(order))
        tokens_per_word = np.empty(len(words), np.int32)
        tokens_per_word[order] = [
            trie.insert(WORD_START + word.decode(errors="replace")) for word in words
        ]
        n_tokens = segment_sums(
            tokens_per_word[pretokens.indices.to_numpy()], n_pretokens
        )
        return [n_bytes, n_pretokens * (n_bytes > 0), n_tokens * (n_bytes > 0)]

    schema = "n_bytes BIGINT, n_pretokens BIGINT, n_tokens BIGINT"
    return map_texts(select_keyed_texts(documents), count_batch, schema, _SLICE_BYTES)


class PretokenTrie:
    """A trie whose nodes store the score and token count of their prefix's best segmentation."""

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int):
        # Include proper suffixes of pieces, so the backward search from a node can stop at the first miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(1, len(piece))
        }
        self._endings.update(piece_scores)
        self._unknown_score = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def _clear(self) -> None:
        # An edge key packs the parent node id above a 21-bit code point. Node 0 is the root (the empty prefix).
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0]), array("q", [0])

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token and return its token count. Only new prefixes are scored."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pretoken):
            edge = node << 21 | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._counts[node]

    def _add_node(self, pretoken: str, ancestors: list[int]) -> int:
        """Score the prefix that extends the last ancestor by one character, and return its new node id."""
        suffix_scores = self._endings
        scores = self._scores
        counts = self._counts
        end = len(ancestors)
        parent = ancestors[-1]
        character = pretoken[end - 1]
        best_score = scores[parent] + suffix_scores.get(character, -math.inf)
        count = counts[parent] + 1
        if best_score == -math.inf:
            best_score = scores[parent] + self._unknown_score
            count = counts[parent] + len(character.encode())
        for start in range(end - 2, -1, -1):
            piece_score = suffix_scores.get(pretoken[start:end])
            if piece_score is None:
                break
            ancestor = ancestors[start]
            score = scores[ancestor] + piece_score
            if score > best_score or (score == best_score and counts[ancestor] < count):
                best_score, count = score, counts[ancestor] + 1
        scores.append(best_score)
        counts.append(count)
        return len(counts) - 1
