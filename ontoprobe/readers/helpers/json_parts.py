"""Executor-side scanning and reading of JSON file splits. ``readers.splitting`` combines the per-split results."""

import re

import numpy as np

from ontoprobe.readers.helpers.json_text import load_json
from ontoprobe.storage import read_range, seek_past

SCAN_RESULT_SCHEMA = (
    "deeper_by BIGINT, marks ARRAY<STRUCT<at BIGINT, mark STRING, level BIGINT>>"
)
# The node array is either the document root, the root object's @graph, or the @graph of an object in the root array.
MAX_DEPTH = 3
# Replaces the items that belong to other parts, so that a stray comma still causes a parse error.
OTHER_ITEMS_PLACEHOLDER = b"null"

_NO_BACKSLASH = re.compile(rb"[^\\]")
_ESCAPE = re.compile(rb"\\.", re.DOTALL)


def lex_split(uri: str, start: int, end: int) -> list[tuple]:
    """Scan a split for both possible start states: outside and inside a string.

    Return one row holding the end state and the ``SCAN_RESULT_SCHEMA`` fields for each start state. ``marks`` lists
    the brackets whose matching bracket is in another split, and the first comma of each array or object that crosses
    a split boundary.
    """
    scan_start = start and seek_past(uri, start, _NO_BACKSLASH)
    data = np.frombuffer(
        _ESCAPE.sub(
            b"  ", read_range(uri, scan_start, seek_past(uri, end, _NO_BACKSLASH))
        ),
        np.uint8,
    )
    is_quote = data == ord('"')
    is_delimiter = np.isin(data, list(b"[]{},"))
    scan_results = []
    for in_string in (False, True):
        offsets = np.flatnonzero(
            is_delimiter & (np.logical_xor.accumulate(is_quote) == in_string)
        )
        depth_delta = np.isin(data[offsets], list(b"[{")).astype(np.int64) - np.isin(
            data[offsets], list(b"]}")
        )
        depth = np.cumsum(np.r_[0, depth_delta])
        level = np.maximum(depth[:-1], depth[1:])
        opened_before = np.minimum.accumulate(depth)[:-1] >= level
        closed_after = np.minimum.accumulate(depth[::-1])[::-1][1:] >= level
        cross_split_indices = np.flatnonzero(
            (opened_before | closed_after) & (level <= depth.min() + MAX_DEPTH)
        )
        dedup_keys = (3 * level + depth_delta) * 2 + opened_before
        first_indices = cross_split_indices[
            np.unique(dedup_keys[cross_split_indices], return_index=True)[1]
        ]
        marks = [
            (scan_start + int(offsets[i]), chr(data[offsets[i]]), int(level[i]))
            for i in first_indices
        ]
        scan_results.append(
            (int(in_string + is_quote.sum()) % 2, int(depth[-1]), marks)
        )
    return [(scan_results,)]


def read_frame(
    uri: str, size: int, level: int, opened_at: int, closed_at: int | None
) -> list[tuple]:
    """Return the bytes before and after an array, or no row unless they supply only the items' context and graph."""
    head = read_range(uri, 0, opened_at + 1)
    tail = b"]}]"[:level] if closed_at is None else read_range(uri, closed_at, size)
    try:
        # A duplicate key overrides earlier ones, so check that this array's items appear in the parsed document.
        parsed_nodes = [
            _get_nodes(load_json(head + items + tail)) for items in (b"", b"0")
        ]
    except ValueError:
        return []
    return [(head, tail)] if parsed_nodes == [[], [0]] else []


def _get_nodes(document: object) -> object:
    match document:
        case {"@graph": nodes, **rest} | [
            {"@graph": nodes, "@id": _, **rest}
        ] if rest.keys() <= {"@context", "@id"}:
            return nodes
    return document


def read_part(
    uri: str, size: int, start: int, end: int, head: bytes, tail: bytes
) -> list[tuple]:
    """Read the array items between two commas and wrap them as a standalone JSON document."""
    prefix = head + OTHER_ITEMS_PLACEHOLDER if start else b""
    suffix = b"," + OTHER_ITEMS_PLACEHOLDER + tail if end < size else b""
    return [(prefix + read_range(uri, start, end) + suffix,)]
