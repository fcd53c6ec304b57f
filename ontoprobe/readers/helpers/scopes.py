"""Resolve the base IRI and prefixes in scope for each piece of a Turtle document, applying directives in order."""

from collections.abc import Iterator

import pyarrow as pa

from ontoprobe.readers.helpers.references import resolve

_SCOPES_TYPE = pa.list_(
    pa.struct([("base", pa.string()), ("prefixes", pa.map_(pa.string(), pa.string()))])
)


def scopes_of_all(bases: pa.Array, outlines: pa.Array) -> pa.Array:
    """Return one ``struct(base, prefixes)`` per piece for each document.

    A piece's outline contains its ``directives`` (an empty ``prefix`` sets the base IRI) and the ``names``
    that precede its colons. Each scope is pruned to the prefixes that are a suffix of one of those names, so
    a dump with thousands of prefixes does not copy them all to each piece. If ``names`` is null, all are included.
    """
    return pa.array(
        [
            list(_scopes(*document))
            for document in zip(bases.to_pylist(), outlines.to_pylist())
        ],
        _SCOPES_TYPE,
    )


def _scopes(base: str, outline: list[dict] | None) -> Iterator[tuple]:
    prefixes, lengths = {}, set()
    for piece in outline or ():
        for directive in piece["directives"]:
            prefix, iri = directive["prefix"], resolve(base, directive["reference"])
            if prefix:
                prefixes[prefix] = iri
                lengths.add(len(prefix))
            else:
                base = iri
        candidates = (
            prefixes
            if piece["names"] is None
            else {name[-n:] for name in piece["names"] for n in lengths}
        )
        yield base, [
            (prefix, prefixes[prefix])
            for prefix in sorted(candidates)
            if prefix in prefixes
        ]
