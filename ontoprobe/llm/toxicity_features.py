"""Dense document-level toxicity features. Each distinct token in a batch is processed once."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ontoprobe.llm.batches import lists, segment_sums
from ontoprobe.llm.toxic_words import (
    INSULTS,
    LEETSPEAK_MAP,
    PROFANITY,
    SECOND_PERSON,
    THREATS,
)

# Toxicity is monotonically non-decreasing in each of these features.
MONOTONIC_FEATURES = (
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_density",
    "hit_density",
    "hit_weight",
    "distinct_hit_weight",
    "strongest_hit",
    "second_person_proximity",
    "addressed_hits",
    "masked_hits",
)
FEATURES = (
    *MONOTONIC_FEATURES,
    "log_words",
    "second_person_density",
    "capitals",
    "shouted_words",
    "exclamations",
    "punctuation",
    "obfuscated_words",
)

# Word prefixes are also used as terms, so a learned word generalizes to its other inflections.
_STEM_LENGTH = 5
# Log-odds weight of a word-list match, on the same scale as the learned term weights.
_WORD_LIST_WEIGHT = 6.0
_SECOND_PERSON_WINDOW = 5

_WORD_LISTS = INSULTS, PROFANITY, THREATS, SECOND_PERSON
_SECOND_PERSON_LIST_ID = len(_WORD_LISTS)
_LIST_ID_BY_WORD = {
    word + "s" * plural: list_id
    for list_id, words in enumerate(_WORD_LISTS, 1)
    for word in words
    for plural in {0, list_id < _SECOND_PERSON_LIST_ID}
}
_SEPARATORS = b'",/:;?()[]{}<>=|'
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in ("!?", string.punctuation)
    ]
)
_STRIP_CHARS = "!#%&'*+-.\\^_`~¡«»¿–—‘’“”„…"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[a-z][^\pL\pM]+[a-z]|[0-9@$][a-z]|[a-z][0-9@$]",
        *(3 * c for c in string.ascii_lowercase),
    ]
)
_LEETSPEAK_TRANSLATION = str.maketrans(LEETSPEAK_MAP)
_REPEATS = re.compile(r"(.)\1+")
_FILLERS = re.compile(r"[^\w*]|_")
_JOINTS = re.compile(r"\W+")
_WORD_BY_COLLAPSED_FORM = {
    _REPEATS.sub(r"\1", word): word
    for word in sorted(_LIST_ID_BY_WORD, key=len, reverse=True)
}
_MAX_LISTED_WORD_LENGTH = max(map(len, _LIST_ID_BY_WORD))


class Lexicon(NamedTuple):
    """Learned words and stems (ending in ``*``) with their toxicity log-odds weights."""

    terms: Sequence[str] = ()
    weights: Sequence[float] = ()


class _TokenizedTexts(NamedTuple):
    """A vocabulary in raw (``written``) and normalized (``plain``) form, indexed by the ``tokens`` of all texts."""

    written: pa.Array
    plain: pa.Array
    tokens: np.ndarray
    counts: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all 0 if it is empty. A *hit* is a word-list or lexicon match."""
    words = _tokenize(texts)
    text_ids = words.text_numbers
    n_words = np.maximum(words.counts, 1)
    is_obfuscated = _to_numpy_mask(
        pc.match_substring_regex(words.plain, _OBFUSCATION_PATTERN)
    )
    exact_list_ids = _look_up(
        words.plain, list(_LIST_ID_BY_WORD), list(_LIST_ID_BY_WORD.values())
    )
    list_ids = exact_list_ids.copy()
    list_ids[is_obfuscated] = [
        _LIST_ID_BY_WORD.get(deobfuscate(word), 0)
        for word in words.plain.filter(is_obfuscated).to_pylist()
    ]
    learned_weights = np.max(
        [_look_up(terms, *lexicon) for terms in _words_and_stems(words.plain)], axis=0
    )
    weights = np.maximum(
        learned_weights, _WORD_LIST_WEIGHT * (list_ids % _SECOND_PERSON_LIST_ID > 0)
    )

    hits, pronouns = (
        np.flatnonzero(mask[words.tokens])
        for mask in (weights > 0, list_ids == _SECOND_PERSON_LIST_ID)
    )
    hit_words = words.tokens[hits]
    proximity = _second_person_proximity(hits, pronouns, text_ids)
    normalized_ids = words.plain.take(hit_words).dictionary_encode().indices.to_numpy()
    is_first = np.isin(
        np.arange(len(hits)),
        np.unique(text_ids[hits] << 32 | normalized_ids, return_index=True)[1],
    )
    capitals = pc.count_substring_regex(words.written, r"\p{Lu}").to_numpy()

    def aggregate_hits(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        by_text = np.zeros(len(texts))
        reducer.at(by_text, text_ids[hits], values)
        return by_text

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[words.tokens], words.counts)

    return np.column_stack(
        [
            *(
                aggregate_hits(list_ids[hit_words] == list_id) / n_words
                for list_id in range(1, _SECOND_PERSON_LIST_ID)
            ),
            aggregate_hits(learned_weights[hit_words]) / n_words,
            aggregate_hits(weights[hit_words]) / n_words,
            aggregate_hits(weights[hit_words]),
            aggregate_hits(weights[hit_words] * is_first),
            aggregate_hits(weights[hit_words], np.maximum),
            aggregate_hits(proximity, np.maximum),
            aggregate_hits(proximity >= 1 / _SECOND_PERSON_WINDOW),
            aggregate_hits((list_ids != exact_list_ids)[hit_words]),
            np.log1p(words.counts),
            sum_per_text(list_ids == _SECOND_PERSON_LIST_ID) / n_words,
            sum_per_text(capitals)
            / np.maximum(sum_per_text(pc.utf8_length(words.written).to_numpy()), 1),
            sum_per_text(
                _to_numpy_mask(pc.utf8_is_upper(words.written)) & (capitals > 2)
            )
            / n_words,
            *_byte_class_ratios(texts),
            sum_per_text(is_obfuscated) / n_words,
        ]
    )


def extract_lexicon_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and their stems. A stem appears once per distinct word that has it."""
    words = _tokenize(texts)
    encoded = words.plain.dictionary_encode()
    pair_keys = np.sort(
        words.text_numbers << 32 | encoded.indices.to_numpy()[words.tokens]
    )
    text_ids, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], 1 << 32
    )
    term_indices = word_ids[:, None] + [0, len(encoded.dictionary)]
    terms = pa.concat_arrays(_words_and_stems(encoded.dictionary)).take(
        term_indices.ravel()
    )
    return lists(
        terms.drop_null(),
        np.bincount(
            text_ids.repeat(2)[_to_numpy_mask(terms.is_valid())], minlength=len(texts)
        ),
    )


def deobfuscate(word: str) -> str | None:
    """Return the word-list entry obscured by leetspeak, fillers, repeated letters, asterisks or compounding, if any."""
    letters = _FILLERS.sub("", word.translate(_LEETSPEAK_TRANSLATION))
    candidates = [letters, *(part for part in _JOINTS.split(word) if len(part) > 2)]
    if len(
        base_word := _WORD_BY_COLLAPSED_FORM.get(_REPEATS.sub(r"\1", letters), letters)
    ) < len(letters):
        candidates.append(base_word)
    if "*" in letters and len(letters) <= _MAX_LISTED_WORD_LENGTH:
        candidates += filter(
            re.compile(letters.replace("*", ".")).fullmatch, _LIST_ID_BY_WORD
        )
    return next(filter(_LIST_ID_BY_WORD.__contains__, candidates), None)


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    data, offsets = _bytes_and_offsets(texts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_SEPARATOR_TO_SPACE[data])]
    split = pc.utf8_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), buffers)
    )
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    tokens = split.flatten().filter(is_word).dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_trim(tokens.dictionary, _STRIP_CHARS))
    counts = segment_sums(is_word, split.value_lengths().to_numpy())
    return _TokenizedTexts(
        tokens.dictionary, normalized, tokens.indices.to_numpy(), counts
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems. The stem is null for words shorter than ``_STEM_LENGTH``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "*", ""
    )
    return [
        words,
        pc.if_else(pc.greater_equal(pc.utf8_length(words), _STEM_LENGTH), stems, None),
    ]


def _second_person_proximity(
    hits: np.ndarray, pronouns: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse token distance to the nearest second-person pronoun in its text, or 0 if none."""
    if not len(pronouns):
        return np.zeros(len(hits))
    neighbours = pronouns.take(
        np.searchsorted(pronouns, hits) - [[1], [0]], mode="clip"
    )
    return np.max(
        (text_ids[neighbours] == text_ids[hits])
        / np.maximum(abs(neighbours - hits), 1),
        axis=0,
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = _bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return _BYTE_CLASSES @ counts.T / np.maximum(np.diff(offsets), 1)


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _look_up(
    words: pa.Array, keys: Sequence[str], values: Sequence[float]
) -> np.ndarray:
    return np.array([*values, 0])[
        pc.index_in(words, pa.array(keys, pa.string())).fill_null(-1).to_numpy()
    ]


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
