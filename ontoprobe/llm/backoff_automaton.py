"""N-gram indexing for a block of text, and a backoff language model as a weighted automaton with failure arcs.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models" (ACL 2003).
Each state represents a history. Each n-gram seen in training is an arc from its history state. Any other word
follows the state's failure arc, which applies the backoff weight and drops the first word of the history.
"""

from typing import NamedTuple

import numpy as np

# End-of-text token. As a history, it marks the start of the next text.
END = 0
ROOT_STATE = -1

_LANE_TOKENS = 256


class Smoothing(NamedTuple):
    """``P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m)``, where ``h'`` is ``h`` without its first word.

    In Witten-Bell smoothing, ``m`` is the number of distinct words that follow ``h``. Here it is estimated by Heaps'
    law as ``novelty * c(h) ** growth``, so only raw counts are needed. Unigrams use additive smoothing:
    ``pseudo_count`` is added to each vocabulary word and to one extra out-of-vocabulary word.
    """

    novelty: float = 5.0
    growth: float = 0.8
    pseudo_count: float = 0.1


class NGrams:
    """The distinct n-grams of ``tokens``, with IDs assigned from the lowest order up. N-grams never span texts.

    Tokens are indices into ``word_hashes``, and a word's ID is also its unigram ID. ``keys`` are hashes that are
    stable across blocks and odd only for unigrams. ``counts`` include only the positions selected by ``count_mask``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        count_mask: np.ndarray,
        word_hashes: np.ndarray,
        order: int,
    ):
        self.n_words = len(word_hashes)
        self.words = np.arange(self.n_words, dtype=np.int32)
        self.histories = self.suffixes = np.full(self.n_words, ROOT_STATE, np.int32)
        self.keys = word_hashes | np.uint64(1)
        self.counts = np.bincount(tokens[count_mask], minlength=self.n_words)
        self.orders = [slice(0, self.n_words)]

        # Per token: whether its history is long enough, that history's ID, and the previous-order n-gram ending there.
        has_history = np.ones(len(tokens), bool)
        history_ids = np.roll(tokens, 1)
        ngram_ids = tokens.copy()
        for _ in range(order - 1):
            ngram_ids[has_history] = self._add_order(
                history_ids[has_history],
                tokens[has_history],
                ngram_ids[has_history],
                count_mask[has_history],
            )
            has_history = np.roll(has_history & (tokens != END), 1)
            history_ids = np.roll(ngram_ids, 1)

    def _add_order(
        self,
        history_ids: np.ndarray,
        word_ids: np.ndarray,
        suffix_ids: np.ndarray,
        count_mask: np.ndarray,
    ) -> np.ndarray:
        codes, inverse = np.unique(
            history_ids.astype(np.int64) * self.n_words + word_ids, return_inverse=True
        )
        histories, words = (
            part.astype(np.int32) for part in np.divmod(codes, self.n_words)
        )
        suffixes = np.empty(len(codes), np.int32)
        suffixes[inverse] = suffix_ids
        offset = len(self.keys)
        self.orders.append(slice(offset, offset + len(codes)))
        self.keys = np.append(
            self.keys,
            _splitmix64_finalize(
                _splitmix64_finalize(self.keys[histories]) + self.keys[words]
            )
            & ~np.uint64(1),
        )
        self.counts = np.append(
            self.counts, np.bincount(inverse[count_mask], minlength=len(codes))
        )
        self.histories, self.words = np.append(self.histories, histories), np.append(
            self.words, words
        )
        self.suffixes = np.append(self.suffixes, suffixes)
        return inverse + offset


def _splitmix64_finalize(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each key."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(multiplier)
    return keys ^ keys >> np.uint64(31)


class BackoffAutomaton:
    """The subset of the corpus automaton reachable from one block, built from the corpus ``counts`` of its n-grams.

    A state's ID is the ID of its n-gram. ``ROOT_STATE``, the empty history, has an arc for every word.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        tokens: int,
        vocabulary: int,
        smoothing: Smoothing,
    ):
        backoff_mass = smoothing.novelty * np.maximum(counts, 1) ** smoothing.growth
        probability = (counts + smoothing.pseudo_count) / (
            tokens + smoothing.pseudo_count * (vocabulary + 1)
        )
        for order in ngrams.orders[1:]:
            history = ngrams.histories[order]
            backoff_term = backoff_mass[history] * probability[ngrams.suffixes[order]]
            probability[order] = (counts[order] + backoff_term) / (
                counts[history] + backoff_mass[history]
            )

        targets = np.arange(len(counts), dtype=np.int32)
        targets[ngrams.orders[-1]] = ngrams.suffixes[ngrams.orders[-1]]
        targets[ngrams.words == END] = targets[END]

        arcs = np.flatnonzero((counts > 0) | (ngrams.histories == ROOT_STATE))
        self._n_words = ngrams.n_words
        self._memory = len(ngrams.orders) - 1
        self._arc_labels = self._labels(ngrams.histories[arcs], ngrams.words[arcs])
        self._arc_weights = np.log10(probability[arcs])
        self._arc_targets = targets[arcs]
        self._failure_weights = np.log10(backoff_mass / (counts + backoff_mass))
        self._failure_targets = ngrams.suffixes
        self.unigram_weights = self._arc_weights[: ngrams.n_words]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one stateful left-to-right pass.

        For vectorization, the tokens are split into lanes that advance in lockstep. Each lane warms up on the few
        tokens that precede it, so it starts in exactly the state in which the previous lane ends.
        """
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, _LANE_TOKENS), constant_values=END)
        states = np.full(num_lanes, ROOT_STATE)
        step_weights = [
            self._step(states, padded[offset::_LANE_TOKENS][:num_lanes])
            for offset in range(self._memory + _LANE_TOKENS)
        ]
        return np.column_stack(step_weights[self._memory :]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            labels = self._labels(states[active], words[active])
            arcs = np.searchsorted(self._arc_labels, labels, side="right") - 1
            found = self._arc_labels[arcs] == labels
            weights[active] += np.where(
                found, self._arc_weights[arcs], self._failure_weights[states[active]]
            )
            states[active] = np.where(
                found, self._arc_targets[arcs], self._failure_targets[states[active]]
            )
            active = active[~found]
        return weights

    def _labels(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words
