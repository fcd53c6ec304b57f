"""Canonical labelling of the few blank nodes in a graph that colour refinement cannot distinguish."""

import hashlib
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (subject, label, object). An endpoint that is not an unresolved blank node is None and is encoded in the label.
Edge = tuple[str | None, str, str | None]


class CanonicalForm(NamedTuple):
    digest: str
    """Equal for two graphs if and only if they are isomorphic."""
    order: list[str]
    """The nodes in canonical order, which defines an isomorphism between graphs with the same digest."""
    symmetric: set[tuple[str, str]]
    """Pairs of nodes found to be equivalent under an automorphism."""


def canonical_form(edges: list[Edge], chosen: str | None = None) -> CanonicalForm:
    """Compute the canonical form of a graph, individualizing the node ``chosen`` if given."""
    colours = _refine_colours(edges, chosen)
    class_sizes = Counter(colours.values())
    fixed = {
        node: colour for node, colour in colours.items() if class_sizes[colour] == 1
    }
    if not fixed:
        rarest_colour = min(
            class_sizes, key=lambda colour: (class_sizes[colour], colour)
        )
        return _search_candidates(
            edges, [node for node, colour in colours.items() if colour == rarest_colour]
        )

    edges = [
        (
            None if s in fixed else s,
            _digest((fixed.get(s), label, fixed.get(o))),
            None if o in fixed else o,
        )
        for s, label, o in edges
    ]
    find_root = _roots((s, o) for s, _, o in edges if s is not None and o is not None)
    components = defaultdict(list)
    for s, label, o in edges:
        components[find_root(o if s is None else s)].append((s, label, o))
    resolved_labels = sorted(label for _, label, _ in components.pop(None, ()))
    forms = sorted(map(canonical_form, components.values()))
    isomorphisms = (
        zip(left.order, right.order)
        for left, right in pairwise(forms)
        if left.digest == right.digest
    )
    return CanonicalForm(
        _digest((resolved_labels, [form.digest for form in forms])),
        sorted(fixed, key=fixed.get) + [node for form in forms for node in form.order],
        set().union(*isomorphisms, *(form.symmetric for form in forms)),
    )


def _search_candidates(edges: list[Edge], candidates: list[str]) -> CanonicalForm:
    """Individualize each candidate in turn, skipping those known to share an orbit with one already tried."""
    orders = {}
    symmetric = set()
    tried = []
    orbit = _roots(())
    for node in candidates:
        if orbit(node) not in map(orbit, tried):
            tried.append(node)
            form = canonical_form(edges, node)
            symmetric.update(
                form.symmetric,
                zip(orders.setdefault(form.digest, form.order), form.order),
            )
            orbit = _roots(symmetric)
    return CanonicalForm(*min(orders.items()), symmetric)


def _refine_colours(edges: list[Edge], chosen: str | None) -> dict[str, int]:
    adjacency = defaultdict(list)
    for s, label, o in edges:
        adjacency[s].append((label, 0, o))
        adjacency[o].append((label, 1, s))
    adjacency.pop(None, None)
    colours = {node: int(node == chosen) for node in adjacency}
    while True:
        signatures = {
            node: (
                colours[node],
                *sorted(
                    (label, direction, colours.get(other, -1))
                    for label, direction, other in links
                ),
            )
            for node, links in adjacency.items()
        }
        ranks = {
            signature: rank
            for rank, signature in enumerate(sorted(set(signatures.values())))
        }
        if len(ranks) == len(set(colours.values())):
            return colours
        colours = {node: ranks[signature] for node, signature in signatures.items()}


def _roots(
    pairs: Iterable[tuple[Hashable, Hashable]],
) -> Callable[[Hashable], Hashable]:
    """Build a union-find over ``pairs`` and return a function that maps each item to its set's representative."""
    parent = {}

    def find_root(item):
        while parent.setdefault(item, item) != item:
            parent[item] = parent[parent[item]]
            item = parent[item]
        return item

    for left, right in pairs:
        parent[find_root(left)] = find_root(right)
    return find_root


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
