"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993) with vectorized batch search.

A node splits points by their Hamming distance from a vantage point. By the triangle inequality, two points
that are within ``reach`` of each other differ by at most ``reach`` in this distance, so only queries near the
boundary need to search the other branch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_CANDIDATES, _TRIAL_POINTS = 6, 512


class Metric(NamedTuple):
    """Hamming distance over the bits of ``mask``. ``reach`` is the maximum distance between matching points."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


class _Split(NamedTuple):
    metric: Metric
    vantage: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantageTree:
    """A vantage-point tree over distinct ``points``. ``leaves`` holds the indices of each leaf's points.

    Each node splits on whichever of ``metrics`` prunes best. One metric must cover all bits, so that any two
    points can be separated.
    """

    def __init__(self, points: np.ndarray, metrics: Sequence[Metric], leaf_size: int):
        self.leaves: list[np.ndarray] = []
        rng = np.random.default_rng(0)

        def build_subtree(indices: np.ndarray) -> _Split | int:
            if len(indices) <= leaf_size:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            metric, vantage, radius = _find_best_split(
                points[indices[:_TRIAL_POINTS]], metrics
            )
            is_inside = metric.distances(points[indices], vantage) <= radius
            return _Split(
                metric,
                vantage,
                radius,
                build_subtree(indices[is_inside]),
                build_subtree(indices[~is_inside]),
            )

        self._root = build_subtree(rng.permutation(len(points)))

    def route(
        self, points: np.ndarray, at_home: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the leaf ID, member indices and probe indices for each leaf reached.

        With ``at_home`` (a self-join), each point is a member of one leaf and probes across boundaries only
        inwards. That is enough for one point of each close pair to reach the other's leaf. Otherwise, points
        probe every leaf that could contain a neighbour.
        """
        indices = np.arange(len(points))
        stack = [
            (
                (self._root, indices, indices[:0])
                if at_home
                else (self._root, indices[:0], indices)
            )
        ]
        while stack:
            node, members, probes = stack.pop()
            if not len(members) + len(probes):
                continue
            if isinstance(node, int):
                yield node, members, probes
                continue
            member_offset, probe_offset = (
                node.metric.distances(points[group], node.vantage) - node.radius
                for group in (members, probes)
            )
            threshold = node.metric.reach
            inside_probes = [
                probes[probe_offset <= threshold],
                members[(member_offset > 0) & (member_offset <= threshold)],
            ]
            stack.append(
                (
                    node.inside,
                    members[member_offset <= 0],
                    np.concatenate(inside_probes),
                )
            )
            stack.append(
                (
                    node.outside,
                    members[member_offset > 0],
                    probes[probe_offset > -threshold],
                )
            )


def _find_best_split(
    points: np.ndarray, metrics: Sequence[Metric]
) -> tuple[Metric, np.uint64, int]:
    """Evaluate a few median-distance splits and return the one that leaves the fewest pairs to compare."""
    candidates = []
    for metric in metrics:
        for vantage in points[-_CANDIDATES:]:
            cdf = np.cumsum(np.bincount(metric.distances(points, vantage))) / len(
                points
            )
            radius = int(np.abs(cdf - 0.5).argmin())
            p_inside = cdf[radius]
            p_border = cdf[min(radius + metric.reach, len(cdf) - 1)] - p_inside
            if p_inside < 1:
                candidates.append(
                    (
                        p_inside**2 + (1 - p_inside) ** 2 + p_inside * p_border,
                        metric,
                        vantage,
                        radius,
                    )
                )
    return min(candidates)[1:]
