"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B)."""

import os
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ontoprobe.llm.batches import to_binary_array, segment_sums
from ontoprobe.llm.chunk_memory import TOKEN_ID_DTYPE, ChunkTokenCache
from ontoprobe.llm.token_pieces import Encoder, sure_cuts

# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }". Appending it to a model overrides that field.
_DISABLE_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_SPACE_MARKER = "▁"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))
)
_TOKENIZER_B_FLAG = 1 << 31


class TokenBatch(NamedTuple):
    """Concatenated token ``ids`` of several texts, with token end byte offsets (``ends``) and per-text ``counts``."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TokenizerPair:
    """Tokenizers loaded from the contents of a ``tokenizers`` file and a SentencePiece model. Neither may normalize."""

    def __init__(self, byte_level_json: bytes, sentence_piece_proto: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Encoder.of(Tokenizer.from_buffer(byte_level_json))
        self._a.tokenizer.encode_special_tokens = True
        self._b = SentencePieceProcessor(
            model_proto=sentence_piece_proto + _DISABLE_DUMMY_PREFIX_PROTO
        )
        probe = " A  ﬁ\t"
        if not self._a.splits_by_pattern or self._b.normalize(probe) != probe.replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                "Alignment needs a plain byte-level tokenizer and a model that keeps text as it is."
            )
        self._spellings = _byte_level_token_bytes(
            self._a.tokenizer
        ), _sentencepiece_token_bytes(self._b)
        self._may_join = np.zeros((256, 256), bool)
        for piece in map(list, self._spellings[1].to_pylist()):
            self._may_join[piece[:-1], piece[1:]] = True
        self._memory = ChunkTokenCache(self._common_cuts, self._encode_chunks, {})

    def encode(self, texts: list[bytes]) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text with a leading space. Texts that are empty or fail either round trip get no tokens."""
        prefixed = [text and b" " + text for text in texts]
        combined_ids, counts = self._memory.encode(prefixed)
        is_from_b = combined_ids >= _TOKENIZER_B_FLAG
        batches, is_lossless = [], np.ones(len(texts), bool)
        for mask, token_bytes in zip((~is_from_b, is_from_b), self._spellings):
            ids = (combined_ids[mask] % _TOKENIZER_B_FLAG).astype(np.int32)
            token_counts = segment_sums(mask, counts)
            _, offsets, data = token_bytes.take(ids).buffers()
            offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
            decoded = to_binary_array(
                np.frombuffer(data, np.uint8), offsets[np.cumsum(token_counts)]
            )
            is_lossless &= pc.equal(
                decoded, pa.array(prefixed, pa.large_binary())
            ).to_numpy(zero_copy_only=False)
            batches.append(TokenBatch(ids, offsets[1:], token_counts))
        if not is_lossless.all():
            return self.encode(
                [
                    text if is_valid else b""
                    for text, is_valid in zip(texts, is_lossless)
                ]
            )
        return batches[0], batches[1]

    def _common_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of A's guaranteed boundaries whose surrounding byte pair occurs in no piece of B."""
        is_boundary = sure_cuts(data)
        interior_offsets = np.flatnonzero(is_boundary[1:-1]) + 1
        is_boundary[interior_offsets] = ~self._may_join[
            data[interior_offsets - 1], data[interior_offsets]
        ]
        return is_boundary

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        b_ids = self._b.encode(chunks, num_threads=1)
        flagged_ids = np.fromiter(
            chain.from_iterable(b_ids), TOKEN_ID_DTYPE
        ) + TOKEN_ID_DTYPE.type(_TOKENIZER_B_FLAG)
        b_encoded = to_binary_array(flagged_ids, np.cumsum(list(map(len, b_ids))))
        return self._a.encode_chunks(chunks) + b_encoded.to_numpy(zero_copy_only=False)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    code_points = count(0x100)
    to_byte = {
        byte if byte in _PRINTABLE_BYTES else next(code_points): byte
        for byte in range(256)
    }
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return pa.array(
        [
            (token or "").translate(to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        "large_binary",
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.Array:
    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return pa.array(map(decode_piece, range(model.get_piece_size())), "large_binary")
