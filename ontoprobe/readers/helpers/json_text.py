"""Strict JSON parsing with unlimited nesting depth, and canonical JSON serialization (RFC 8785)."""

import json
import json.scanner
import math
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

_SURROGATE_ESCAPE = re.compile(
    r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(u[dD][89a-fA-F])|\\."
)


@contextmanager
def any_depth() -> Iterator[None]:
    """Temporarily lift the recursion limit. Python-to-Python calls use the heap, so only memory limits their depth."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load_json(text: str | bytes, byte_offset: int = 0) -> object:
    """Parse UTF-8 JSON text, ignoring a leading byte-order mark.

    Invalid input raises ``ValueError``. Error positions include ``byte_offset``, the text's offset within its file.
    """
    try:
        return _decode(text)
    except json.JSONDecodeError as error:
        size = len(text if isinstance(text, bytes) else text.encode())
        error_offset = byte_offset + size - len(error.doc[error.pos :].encode())
        raise ValueError(
            f"{error.msg.removesuffix(' at')} at byte {error_offset}"
        ) from None


def _decode(text: str | bytes) -> object:
    try:
        text = (text.decode() if isinstance(text, bytes) else text).removeprefix(
            "\ufeff"
        )
    except UnicodeDecodeError:
        raise ValueError("the text is not UTF-8") from None
    if any(_SURROGATE_ESCAPE.findall(text)):
        _reject_constant("half a surrogate pair")
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        with any_depth():
            return decoder.decode(text)


def find_context_references(document: object) -> set[str]:
    """Collect ``@context`` and ``@import`` strings, including direct array elements, anywhere outside ``@value``."""
    references, stack = set(), [document]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            stack += value
        elif isinstance(value, dict):
            for context in (value.get("@context"), value.get("@import")):
                references.update(
                    item
                    for item in (context if isinstance(context, list) else [context])
                    if isinstance(item, str)
                )
            stack += (item for key, item in value.items() if key != "@value")
    return references


def canonical_json(value: object) -> str:
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                [f"{canonical_json(key)}:{canonical_json(value[key])}" for key in keys]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([canonical_json(item) for item in value]) + "]"
    if isinstance(value, (str, bool)) or value is None:
        return json.dumps(value, ensure_ascii=False)
    if not math.isfinite(value):
        _reject_constant("a number out of range")
    decimal_value = Decimal(repr(value + 0.0)).normalize()
    return (
        f"{decimal_value:f}"
        if value == 0 or 1e-6 <= abs(value) < 1e21
        else f"{decimal_value:e}"
    )
