"""Intersect the token end offsets of two tokenizations by galloping search, vectorized across texts.

Bentley and Yao, "An almost optimal algorithm for unbounded searching" (1976). For each text, the shorter list of
offsets is the probe side: each offset is searched for in the longer list from the previous result, by exponential and
then binary search. Offsets common to both lists split the tokens into groups, and the ranks of two consecutive
offsets bound the tokens that overlap the token between them.
"""

from typing import NamedTuple

import numpy as np

from ontoprobe.llm.batches import concat_ranges, segment_starts, segment_sums
from ontoprobe.llm.tokenizer_pair import TokenBatch

# The probe offsets are split into lanes of this length, and all lanes are searched in lockstep.
_LANE_SIZE = 64


class Overlaps(NamedTuple):
    """Pairs of indices into A's and B's tokens, ordered by text, with the number of pairs per text in ``counts``."""

    a: np.ndarray
    b: np.ndarray
    counts: np.ndarray


def intersect_token_spans(a: TokenBatch, b: TokenBatch) -> tuple[Overlaps, Overlaps]:
    """Return the token pairs that share an end offset, and all pairs whose bytes overlap. Tokens must be non-empty."""
    ends = np.concatenate([a.ends, b.ends])
    starts = segment_starts(a.counts), segment_starts(b.counts) + len(a.ends)
    probe_counts = np.minimum(a.counts, b.counts)
    target_counts = np.maximum(a.counts, b.counts)
    probe_starts, target_starts = np.where(a.counts <= b.counts, starts, starts[::-1])
    probe_indices = concat_ranges(probe_starts, probe_counts)
    needles = ends[probe_indices]
    ranks = _search_ranks(
        ends,
        needles,
        np.repeat(target_starts, probe_counts),
        np.repeat(target_starts + target_counts - 1, probe_counts),
    )

    is_common = ends[ranks] == needles
    overlap_starts = np.roll(ranks + is_common, 1)
    overlap_starts[segment_starts(probe_counts)[probe_counts > 0]] = target_starts[
        probe_counts > 0
    ]
    overlap_counts = ranks - overlap_starts + 1

    def build_overlaps(
        probe: np.ndarray, target: np.ndarray, pair_counts: np.ndarray
    ) -> Overlaps:
        return Overlaps(
            np.minimum(probe, target),
            np.maximum(probe, target) - len(a.ends),
            segment_sums(pair_counts, probe_counts),
        )

    return (
        build_overlaps(probe_indices[is_common], ranks[is_common], is_common),
        build_overlaps(
            np.repeat(probe_indices, overlap_counts),
            concat_ranges(overlap_starts, overlap_counts),
            overlap_counts,
        ),
    )


def _search_ranks(
    ends: np.ndarray, needles: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Run ``galloping_search`` for every needle, starting from the previous needle's rank in the same lane and text."""
    ranks = np.empty_like(first)
    for step in range(min(_LANE_SIZE, len(needles))):
        current = slice(step, None, _LANE_SIZE)
        previous = slice(step - 1, -1, _LANE_SIZE)
        search_start = (
            np.where(first[previous] == first[current], ranks[previous], first[current])
            if step
            else first[current]
        )
        ranks[current] = galloping_search(
            ends, needles[current].copy(), search_start, last[current]
        )
    return ranks


def galloping_search(
    ends: np.ndarray, needles: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return each needle's lowest index ``i >= first`` with ``ends[i] >= needle``. Requires ``ends[last] >= needle``."""
    low, high, stride = first.copy(), first.copy(), 1
    unbracketed = np.flatnonzero(ends[high] < needles)
    while len(unbracketed):
        low[unbracketed] = high[unbracketed] + 1
        high[unbracketed] = np.minimum(high[unbracketed] + stride, last[unbracketed])
        unbracketed = unbracketed[ends[high[unbracketed]] < needles[unbracketed]]
        stride = 2 * stride
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = ends[mid] < needles[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low
