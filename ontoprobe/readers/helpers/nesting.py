"""Parse nested Turtle statements into the token positions of each triple's subject, predicate and object.

The tokens stay in the JVM. The parser receives only a one-character symbol per token:

    I  IRI         B  blank node or empty list   S  string   N  number or boolean
    @  language    ^  datatype marker            a  "a" or "="
    h  "has"       i  "is"                       o  "of"     !  anything invalid

The punctuation tokens ``. ; , [ ] ( )`` are passed through unchanged.
"""

import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa

# Sentinel token positions. Values below FAULT identify the cells of a collection after the first.
FIRST, REST, NIL, FAULT = -1, -2, -3, -4

_VERB_TRANSITIONS = {"I": "object", "a": "object", "h": "has", "i": "is"}
_END_TRANSITIONS = {".": "subject", "]": None}
_GRAMMAR = {
    "subject": {"I": "verb", "B": "verb", "(": "verb", "[": "verb or end"},
    "verb": _VERB_TRANSITIONS,
    "verb or end": _VERB_TRANSITIONS | _END_TRANSITIONS,
    "next verb": _VERB_TRANSITIONS | _END_TRANSITIONS | {";": "next verb"},
    "has": {"I": "object"},
    "is": {"I": "of"},
    "of": {"o": "object"},
    "object": dict.fromkeys("IBSN[(", "separator"),
    "separator": _END_TRANSITIONS | {",": "object", ";": "next verb"},
    "first member": dict.fromkeys("IBSN[(", "member"),
    "member": dict.fromkeys("IBSN[(", "member") | {")": None},
}
_STATE_BY_OPENER = {"[": "verb", "(": "first member"}
_ANNOTATED_STRING = re.compile(r"S@|S\^I")
_STATEMENT = re.compile(r"[^.]*+\.|[^.]++")


def arrange_all(pieces: pa.Array) -> pa.Array:
    """Apply ``arrange`` to a batch of symbol strings, returning a list of ``struct(s, p, o)`` for each.

    Each distinct statement pattern is parsed once and cached. Its positions are then shifted by the statement's offset.
    """
    cache = {}
    positions = array("i")
    starts = array("i")
    sizes = array("i")
    offsets = [0]
    for symbols in pieces.to_pylist():
        for statement in _STATEMENT.finditer(symbols):
            if (triples := cache.get(statement[0])) is None:
                triples = cache[statement[0]] = array(
                    "i", chain.from_iterable(arrange(statement[0]))
                )
            positions.extend(triples)
            starts.append(statement.start())
            sizes.append(len(triples))
            if triples and triples[-2] == FAULT:
                break
        offsets.append(len(positions) // 3)
    local = np.asarray(positions, np.int32)
    shift = np.repeat(np.asarray(starts, np.int32), sizes)
    columns = (
        np.select([local >= 0, local < FAULT], [local + shift, local - shift], local)
        .reshape(-1, 3)
        .T
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns), names=["s", "p", "o"])
    )


def arrange(symbols: str) -> list[tuple[int, int, int]]:
    """Parse a symbol string into triples of token positions, in source order.

    On a syntax error, parsing stops and ``(FAULT, FAULT, position)`` replaces the incomplete statement's triples.
    """
    triples, stack, complete_count = [], [], 0
    state = "subject"
    subject = FAULT
    verb = FAULT
    inverse = False
    for pos, symbol in enumerate(
        _ANNOTATED_STRING.sub(lambda match: "S".ljust(len(match[0])), symbols)
    ):
        if symbol == " ":
            continue
        is_unbalanced = symbol == ("." if stack else "]")
        is_literal_subject = inverse and symbol in "SN"
        if symbol not in _GRAMMAR[state] or is_unbalanced or is_literal_subject:
            return [*triples[:complete_count], (FAULT, FAULT, pos)]

        if state == "object":
            triples.append((pos, verb, subject) if inverse else (subject, verb, pos))
        elif state == "subject":
            subject = pos
        elif symbol == ")":
            triples.append((subject, REST, NIL))
        elif state == "first member":
            triples.append((subject, FIRST, pos))
        elif state == "member":
            cell = FAULT - pos
            triples += [(subject, REST, cell), (cell, FIRST, pos)]
            subject = cell
        elif symbol in "Ia":
            verb, inverse = pos, state == "is"

        state = _GRAMMAR[state][symbol]
        if symbol in _STATE_BY_OPENER:
            stack.append((state, subject, verb, inverse))
            state = _STATE_BY_OPENER[symbol]
            subject = pos
            inverse = False
        elif state is None:
            state, subject, verb, inverse = stack.pop()
        elif symbol == ".":
            complete_count = len(triples)
    return (
        triples
        if state == "subject"
        else [*triples[:complete_count], (FAULT, FAULT, len(symbols))]
    )
