"""Score texts with a distributed n-gram model of the whole corpus that need not fit on one machine.

Texts are encoded once into blocks. Each block sends its distinct n-grams and their counts to hash-partitioned
shards, so even the most frequent n-gram is shuffled only once per block. Each shard sums the counts and responds
with the corpus totals. From the responses, a block builds its part of the backoff automaton and traverses it.
Nothing is pruned, sampled or broadcast.

If every block wrote to every shard, the number of messages would grow quadratically with corpus size, so each
sender has at most ``fan_out`` destinations. When there are more shards, relays merge the requests of many
blocks for a hash range, forward them as if from a single block, and route the responses back.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from xxhash import xxh64_intdigest

from ontoprobe.llm.backoff_automaton import END, BackoffAutomaton, NGrams, Smoothing
from ontoprobe.llm.batches import segment_sums, slice_text_batches, to_utf8_bytes
from ontoprobe.llm.corpus import null_to_empty
from ontoprobe.operators.scratch import materialize
from ontoprobe.session import get_shuffle_partitions

_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, size BIGINT, tokens BINARY, word_hashes BINARY"
_REQUEST_SCHEMA = "shard BIGINT, block BIGINT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = (
    "shard BIGINT, block BIGINT, counts BINARY, tokens BIGINT, vocabulary BIGINT"
)
_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


def score_texts(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 10 << 20,
    shard_grams: int = 1_500_000,
    fan_out: int = 8192,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score every input row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under the unigram model (``base_score``) and the n-gram model of ``order`` (``score``).
    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or blank text has
    only the end token. IDs may be null, and duplicate rows are each counted and scored. Identical texts get identical
    scores. With no training rows, all scores are 0. N-grams are identified by 63-bit hashes.

    ``block_bytes`` (of text) and ``shard_grams`` bound per-task memory. Like ``fan_out``, they do not affect results.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("The order must be at least 1, and the fan-out at least 2.")
    texts = documents.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        null_to_empty("text").alias("text"),
    )
    encoded = texts.mapInArrow(
        lambda batches: map(_encode_block, slice_text_batches(batches, block_bytes)),
        _BLOCK_SCHEMA,
    )
    blocks = materialize(encoded.withColumn("block", monotonically_increasing_id()))

    num_shards = math.ceil(
        (blocks.agg(F.sum("size")).first()[0] or 1) * max(order - 1, 1) / shard_grams
    )
    num_hops = max(math.ceil(math.log(num_shards, fan_out)), 1)
    hop_fan_out = min(math.ceil(num_shards ** (1 / num_hops)), fan_out)
    num_partitions = max(num_shards, get_shuffle_partitions(documents.sparkSession))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        return (_build_block_requests(block, order, hop_fan_out) for block in rows)

    responses = _resolve_count_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA),
        hop_fan_out,
        hop_fan_out,
        num_hops - 1,
        num_partitions,
    )
    train_tokens, vocab_size = responses.agg(
        F.sum("tokens"), F.sum("vocabulary")
    ).first()

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        tokens, lengths, ngrams = _decode_block(block, order)
        counts = np.empty(len(ngrams.keys))
        counts[np.argsort(ngrams.keys)] = _unpack_response_counts(block_responses)
        automaton = BackoffAutomaton(
            ngrams, counts, train_tokens, vocab_size, smoothing
        )
        starts = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": block["held_out"][0].values,
                "n_tokens": lengths,
                "n_known": segment_sums((counts > 0)[tokens], lengths),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": np.add.reduceat(
                    automaton.unigram_weights[tokens], starts
                ),
                "score": np.add.reduceat(automaton.traverse(tokens), starts),
            }
        )

    response_counts = responses.select("block", "shard", "counts")
    return (
        _repartition_and_group(blocks, "block", num_partitions)
        .cogroup(_repartition_and_group(response_counts, "block", num_partitions))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _repartition_and_group(df: DataFrame, key: str, num_partitions: int) -> GroupedData:
    """Repartition and group by ``key``.

    With the session's fixed shuffle partition count, the data each task sorts would grow with the corpus.
    """
    return df.repartition(num_partitions, key).groupBy(key)


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch of texts into one row, with tokens stored as indices into the distinct word hashes."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts["text"]))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    end_offsets = np.cumsum(segment_sums(is_word, parts.value_lengths().to_numpy()))
    tokens = np.insert(words.indices.to_numpy() + 1, end_offsets, END)
    hashes = np.fromiter(
        map(xxh64_intdigest, [b"", *to_utf8_bytes(words.dictionary)]), np.uint64
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array([texts["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "held_out": [texts["held_out"].to_pylist()],
            "size": [len(tokens)],
            "tokens": [_pack_uints(tokens)],
            "word_hashes": [_pack_uints(hashes)],
        }
    )


def _decode_block(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, NGrams]:
    tokens = _unpack_uints(block["tokens"][0]).astype(np.int32)
    lengths = np.diff(np.flatnonzero(tokens == END), prepend=-1)
    train_mask = np.repeat(
        ~block["held_out"][0].values.to_numpy(zero_copy_only=False), lengths
    )
    return (
        tokens,
        lengths,
        NGrams(
            tokens,
            train_mask,
            _unpack_uints(block["word_hashes"][0]).astype(np.uint64),
            order,
        ),
    )


def _resolve_count_requests(
    requests: DataFrame,
    num_ranges: int,
    fan_out: int,
    relay_levels: int,
    num_partitions: int,
) -> DataFrame:
    """Return materialized responses to requests over ``num_ranges`` hash ranges. Each relay level subdivides them."""
    if not relay_levels:
        return materialize(
            _repartition_and_group(requests, "shard", num_partitions).applyInArrow(
                _build_shard_responses, _RESPONSE_SCHEMA
            )
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, totals, _ = _merge_requests(relay_requests)
        return pa.table(
            _build_range_requests(
                relay_requests["relay"][0], keys, totals, num_ranges * fan_out
            )
        )

    def route_responses(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        train_tokens, vocab_size = (
            pc.sum(relay_responses[name]).as_py() for name in ("tokens", "vocabulary")
        )
        _, _, key_indices = _merge_requests(relay_requests)
        return _build_responses(
            relay_requests,
            _unpack_response_counts(relay_responses),
            key_indices,
            train_tokens,
            vocab_size,
        )

    # Each range has as many relays as shards, so a relay handles as much data as a shard.
    relays_per_range = fan_out**relay_levels
    relay_id = col("shard") * relays_per_range + pmod(
        xxhash64("block"), lit(relays_per_range)
    )
    requests_by_relay = _repartition_and_group(
        materialize(requests.withColumn("relay", relay_id)), "relay", num_partitions
    )
    responses = _resolve_count_requests(
        requests_by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        num_ranges * fan_out,
        fan_out,
        relay_levels - 1,
        num_partitions,
    )
    return materialize(
        requests_by_relay.cogroup(responses.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )
    )


def _build_block_requests(
    block: pa.RecordBatch, order: int, num_ranges: int
) -> pa.RecordBatch:
    _, _, ngrams = _decode_block(block, order)
    sort_indices = np.argsort(ngrams.keys)
    return _build_range_requests(
        block["block"][0],
        ngrams.keys[sort_indices],
        ngrams.counts[sort_indices],
        num_ranges,
    )


def _build_range_requests(
    sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Build one request row per non-empty hash range. ``keys`` must be sorted and are delta-encoded."""
    shard_ids = (keys >> np.uint64(32)).astype(np.int64) * num_ranges >> 32
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    shard_slices = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "block": pa.repeat(sender_id, len(shard_slices)),
            "keys": [
                _pack_uints(np.diff(keys[shard_slice], prepend=np.uint64(0)))
                for shard_slice in shard_slices
            ],
            "counts": [
                _pack_uints(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(_unpack_uints(deltas), dtype=np.uint64) for deltas in requests["keys"]
    ]
    keys, inverse_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    totals = np.bincount(
        inverse_indices, np.concatenate(list(map(_unpack_uints, requests["counts"])))
    ).astype(np.int64)
    return (
        keys,
        totals,
        np.split(inverse_indices, np.cumsum(list(map(len, request_keys)))[:-1]),
    )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    keys, totals, key_indices = _merge_requests(requests)
    unigram_counts = totals[keys % 2 == 1]
    return _build_responses(
        requests,
        totals,
        key_indices,
        unigram_counts.sum(),
        np.count_nonzero(unigram_counts),
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    """Return corpus counts in request order. The first row also carries partial training token and vocabulary totals."""
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [_pack_uints(totals[indices]) for indices in key_indices],
            "tokens": is_first * train_tokens,
            "vocabulary": is_first * vocab_size,
        }
    )


def _unpack_response_counts(responses: pa.Table) -> np.ndarray:
    """Return the counts from one sender's responses, in sorted key order."""
    return np.concatenate(
        list(map(_unpack_uints, responses.sort_by("shard")["counts"]))
    )


def _pack_uints(values: np.ndarray) -> bytes:
    """Compress unsigned integers, grouping their bytes into planes first since the high bytes have low entropy."""
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_uints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return byte_planes.T.ravel().view(f"<u{data[0]}")
