"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ontoprobe.llm.batches import to_binary_array, slice_text_batches, to_utf8_bytes
from ontoprobe.llm.chunk_memory import TOKEN_ID_DTYPE, ChunkTokenCache
from ontoprobe.llm.corpus import DOCUMENT_KEY, select_keyed_texts

_PIECES_SCHEMA = (
    "doc_id BIGINT, text_key BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
)
_CHUNKS_PER_CALL = 256


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``text_key``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids. Each full text is encoded with the ``tokenizers`` file and followed
    by ``eos_id``; a null or empty text yields only ``eos_id``. Only documents longer than ``max_tokens`` are split,
    and only the first piece may be shorter. Document ids may be null, and duplicate rows each produce their pieces.
    """
    # Broadcast values persist across tasks in a Python worker, so this one also caches the encoder built there.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"settings": Path(tokenizer_path).read_bytes()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder.of(
                Tokenizer.from_buffer(broadcast.value["settings"])
            )
        for batch in slice_text_batches(batches):
            ids, counts = broadcast.value["encoder"].encode(
                to_utf8_bytes(batch["text"])
            )
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            n_pieces = counts // max_tokens + 1
            row_index = np.repeat(np.arange(len(batch)), n_pieces)
            piece_index = (
                np.arange(len(row_index)) - (np.cumsum(n_pieces) - n_pieces)[row_index]
            )
            end = counts[row_index] % max_tokens + 1 + piece_index * max_tokens
            length = np.minimum(end, max_tokens)
            columns = {
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            keys = {name: batch[name].take(row_index) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {
                    **keys,
                    **columns,
                    "ids": to_binary_array(ids, np.cumsum(length)).cast(pa.binary()),
                }
            )

    return select_keyed_texts(documents).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class Encoder(NamedTuple):
    """A caching wrapper that produces the same ids as ``tokenizer`` but encodes each distinct word only once.

    Texts are split into chunks at guaranteed boundaries of the byte-level split pattern, so a text's ids are the
    concatenation of its chunks' ids. Tokenizers that pre-tokenize any other way fall back to encoding whole texts.
    """

    tokenizer: Tokenizer
    splits_by_pattern: bool
    token_bytes: np.ndarray
    known: dict[bytes, bytes]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "Encoder":
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        byte_lengths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        return cls(
            tokenizer,
            _supports_chunked_encoding(json.loads(tokenizer.to_str())),
            byte_lengths,
            {},
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.splits_by_pattern:
            ids_per_text = self._ask(
                [text.decode(errors="replace") for text in texts], is_pretokenized=False
            )
            return np.concatenate(ids_per_text), np.array(list(map(len, ids_per_text)))
        return ChunkTokenCache(sure_cuts, self.encode_chunks, self.known).encode(texts)

    def encode_chunks(self, chunks: list[str]) -> np.ndarray:
        """Return each chunk's token ids as bytes. Requires ``splits_by_pattern``."""
        batches = [
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        ids = np.concatenate(
            [self._ask([batch], is_pretokenized=True)[0] for batch in batches]
        )
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), chunk_ends, side="right"
        )
        return to_binary_array(ids, ends).to_numpy(zero_copy_only=False)

    def _ask(self, inputs: list, is_pretokenized: bool) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]


def _supports_chunked_encoding(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    model = config["model"]
    has_markers = (
        model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or model.get("unk_token")
    )

    def is_chunk_safe(token: dict) -> bool:
        content_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        is_bracketed = token["content"].isascii() and token["content"][0] + token[
            "content"
        ][-1] in ("<>", "[]")
        return is_bracketed and not (
            token["lstrip"] or token["rstrip"] or sure_cuts(content_bytes).any()
        )

    return (
        is_plain
        and not (config["normalizer"] or has_markers)
        and all(map(is_chunk_safe, config["added_tokens"]))
    )


def sure_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries over all byte offsets, including the end offset.

    A pre-token starts at the last whitespace before a visible character, and at a period or comma after a letter.
    """
    # UTF-8 sequences that start with C2 or E1 to E3 may be whitespace.
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    # Added tokens are extracted before the pattern is applied, so the whitespace preceding one is not split.
    is_visible &= (data != ord("<")) & (data != ord("["))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & is_visible[1:]
    is_boundary[1:-1] |= ((data >= ord("a")) & (data <= ord("z")))[:-1] & (
        (data == ord(".")) | (data == ord(","))
    )[1:]
    return is_boundary
