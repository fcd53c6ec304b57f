"""Encode texts in chunks and cache the token ids, so that each word is tokenized only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ontoprobe.llm.batches import to_binary_array, segment_sums, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_CHUNKS = 300_000
_LONGEST_REMEMBERED = 64


class ChunkTokenCache(NamedTuple):
    """A cache of token ids by chunk. ``cuts`` flags the byte offsets, end included, that are certain token boundaries.

    A text's ids are therefore its chunks' ids concatenated. ``encode_chunks`` returns each chunk's ids as bytes.
    """

    cuts: Callable[[np.ndarray], np.ndarray]
    encode_chunks: Callable[[list[str]], Sequence[bytes]]
    known: dict[bytes, bytes]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum(list(map(len, texts)))
        is_boundary = self.cuts(data)
        # A boundary before the last byte of a text may depend on the first byte of the next text.
        is_boundary[text_ends - 1] = False
        is_boundary[text_ends] = True
        chunk_ends = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_ends).dictionary_encode()
        encoded = pa.array(
            self._look_up(to_utf8_bytes(chunks.dictionary)), pa.large_binary()
        ).take(chunks.indices)
        chunk_counts = np.diff(
            np.searchsorted(chunk_ends, text_ends, side="right"), prepend=0
        )
        token_counts = (
            segment_sums(pc.binary_length(encoded).to_numpy(), chunk_counts)
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.frombuffer(encoded.buffers()[2], TOKEN_ID_DTYPE, token_counts.sum()),
            token_counts,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = np.array(list(map(self.known.get, chunks)), object)
        miss_indices = np.flatnonzero(np.equal(encoded, None))
        if len(miss_indices):
            uncached = [chunks[index] for index in miss_indices.tolist()]
            encoded[miss_indices] = self.encode_chunks(
                [chunk.decode(errors="replace") for chunk in uncached]
            )
            # Common words appear early, so nothing is evicted once the cache is full.
            if len(self.known) < _REMEMBERED_CHUNKS:
                self.known.update(
                    entry
                    for entry in zip(uncached, encoded[miss_indices])
                    if len(entry[0]) <= _LONGEST_REMEMBERED
                )
        return encoded.tolist()
