"""Language-agnostic, document-level statistics that distinguish prose from low-quality text."""

import math
import operator
import string

import numpy as np
import pyarrow as pa

from ontoprobe.llm.batches import to_utf8_bytes

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "line_breaks",
    "one_byte_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)

# Character classes for the statistics "capitals" through "line_breaks", in order.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per entry in ``STATISTIC_NAMES``. All statistics are 0 for an empty text."""
    return list(
        np.array([_compute_statistics(text) for text in to_utf8_bytes(texts)]).T
    )


def _compute_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    n_words = max(len(words), 1)
    ratios = [
        *_CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        operator.countOf(map(len, words), 1) / n_words,
        _duplicate_ratio(words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        _duplicate_ratio(list(map(operator.add, words, words[1:]))),
        _duplicate_ratio([line for line in text.splitlines() if line]),
    ]
    # The square root stabilizes the variance, so small and large ratios have similar noise.
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / n_words if words else 0),
        *map(math.sqrt, ratios),
    ]


def _duplicate_ratio(items: list[bytes]) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0
