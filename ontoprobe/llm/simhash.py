"""Group near duplicates by SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

The top levels of a tree, fitted on a sample, partition the distinct fingerprints into shards. A fingerprint near a
boundary is also replicated to the neighboring shards. Each shard builds the rest of the tree for its own fingerprints
and compares all 64 bits, so the sample only affects shard balance and causes no missing or spurious edges.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from ontoprobe.llm.batches import map_texts, materialize_from_texts, to_utf8_bytes
from ontoprobe.llm.corpus import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from ontoprobe.llm.vantage_tree import Metric, VantageTree
from ontoprobe.operators.components import connected_components
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.session import get_shuffle_partitions

HASH_SEED = 42

# In at least one 32-bit half, two fingerprints differ by at most half their Hamming distance. One tree per half has
# much narrower boundary regions than a single tree would, and together the trees still find every close pair.
_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_SHARD_POINTS = 1 << 18
_LEAST_SHARD_POINTS = 1 << 10
_MAX_SHARDS = 1 << 16
_SAMPLE_PER_SHARD, _LEAF_POINTS = 32, 256
_HASHED_AT_ONCE, _COMPARED_AT_ONCE = 8192, 4096


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``leader`` (the group's representative key) for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group. The
    leader has the smallest id, with nulls ordered last and ties broken by text hash. Null or blank texts have
    fingerprint 0 and are grouped like any other. Duplicate input rows each produce an output row.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                [simhash(text, shingle_words) for text in to_utf8_bytes(texts)],
                np.uint64,
            ).view(np.int64)
        ]

    hashed = materialize_from_texts(
        map_texts(
            select_keyed_texts(documents), compute_fingerprints, "fingerprint BIGINT"
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY)
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, num_shards)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders = members.groupBy("component").agg(
        F.min("leader").dropFields("is_unnamed").alias("leader")
    )
    fingerprint_leaders = join_lookup(members.drop("leader"), leaders, "component")
    return join_lookup(hashed, fingerprint_leaders, "fingerprint").select(
        *DOCUMENT_KEY, "fingerprint", "leader"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each group's leader with all its columns. Rows with the same id and text as the leader are also kept."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    return exclude_documents(
        documents,
        materialize(
            groups.filter(struct(*DOCUMENT_KEY) != col("leader")).select(*DOCUMENT_KEY)
        ),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the bitwise majority of the shingles' XXH64 hashes. A text shorter than a shingle counts as one."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces[shingle_words - 1 :], len(normalized))
    bit_counts = np.zeros(64, np.uint32)
    for batch_start in range(0, len(ends), _HASHED_AT_ONCE):
        shingles = zip(
            *(
                offsets[batch_start : batch_start + _HASHED_AT_ONCE].tolist()
                for offsets in (starts, ends)
            )
        )
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:end], HASH_SEED)
                for start, end in shingles
            ],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(np.packbits(bit_counts > len(ends) // 2).tobytes())


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, num_shards: int | None = None
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all close pairs of distinct ``fingerprint`` values.

    Each shard merges its pairs with union-find, so a dense group yields about one edge per member and shard.
    ``num_shards`` is per tree and by default scales with the number of fingerprints.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    default_shards = max(
        count // _SHARD_POINTS,
        min(get_shuffle_partitions(spark), count // _LEAST_SHARD_POINTS),
        1,
    )
    num_shards = min(num_shards or default_shards, _MAX_SHARDS)
    fraction = min((num_shards - 1) * _SAMPLE_PER_SHARD / max(count, 1), 0.5)
    sample = np.array(
        [point for (point,) in fingerprints.sample(fraction, seed=0).collect()],
        np.int64,
    ).view(np.uint64)
    metrics = [
        (Metric(mask, max_distance // 2), Metric(sum(_HALF_MASKS), max_distance))
        for mask in _HALF_MASKS
    ]
    routing_trees = [
        VantageTree(sample, tree_metrics, _SAMPLE_PER_SHARD) for tree_metrics in metrics
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree_index, tree in enumerate(routing_trees):
                leaves, primaries, replicas = zip(
                    *tree.route(_points(batch), at_home=True)
                )
                sizes = [len(group) for group in primaries + replicas]
                yield pa.record_batch(
                    {
                        "shard": np.repeat(leaves + leaves, sizes) * len(routing_trees)
                        + tree_index,
                        "visits": np.repeat(
                            np.arange(len(sizes)) >= len(primaries), sizes
                        ),
                        "fingerprint": batch["fingerprint"].take(
                            np.concatenate(primaries + replicas)
                        ),
                    }
                )

    def find_shard_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id, index = None, None
        for (shard_id, is_replica), slices in groupby(
            _iter_shard_slices(batches), key=lambda item: item[0]
        ):
            if not is_replica:
                points = np.concatenate([points for _, points in slices])
                current_shard_id, index = shard_id, _ShardIndex(
                    points, metrics[shard_id % len(metrics)], max_distance
                )
                yield index.own_links()
            elif shard_id == current_shard_id:
                yield from (index.visitor_links(points) for _, points in slices)

    sharded = fingerprints.mapInArrow(
        assign_shards, "shard BIGINT, visits BOOLEAN, fingerprint BIGINT"
    )
    # Sort each shard's own fingerprints first, so that any number of replicas can be streamed against its index.
    ordered = sharded.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "visits", "fingerprint"
    )
    return ordered.mapInArrow(find_shard_edges, "a BIGINT, b BIGINT")


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _iter_shard_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    for batch in batches:
        keys = batch["shard"].to_numpy() * 2 + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(batch)]
        ):
            yield divmod(int(keys[start]), 2), _points(batch)[start:end]


class _ShardIndex:
    """A vantage-point tree over one shard's fingerprints, with a union-find forest of their close pairs."""

    def __init__(
        self, points: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
    ):
        self._points = points
        self._max_distance = max_distance
        self._tree = VantageTree(points, metrics, _LEAF_POINTS)
        self._parents = np.arange(len(points))
        for src, dst in self._close_pairs(points, at_home=True):
            while (
                is_unmerged := (src := self._roots(src)) != (dst := self._roots(dst))
            ).any():
                src, dst = (
                    np.minimum(src, dst)[is_unmerged],
                    np.maximum(src, dst)[is_unmerged],
                )
                np.minimum.at(self._parents, dst, src)

    def own_links(self) -> pa.RecordBatch:
        return _build_edge_batch(
            self._points, self._points[self._roots(np.arange(len(self._points)))]
        )

    def visitor_links(self, replicas: np.ndarray) -> pa.RecordBatch:
        n_points = len(self._points)
        edge_keys = [
            np.unique(src * n_points + self._roots(dst))
            for src, dst in self._close_pairs(replicas, False)
        ]
        src, roots = np.divmod(np.unique(np.concatenate(edge_keys)), n_points)
        return _build_edge_batch(replicas[src], self._points[roots])

    def _close_pairs(
        self, queries: np.ndarray, at_home: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leaf, primaries, replicas in self._tree.route(queries, at_home):
            members = self._tree.leaves[leaf]
            query_indices = np.concatenate([primaries, replicas])
            for start in range(0, len(query_indices), _COMPARED_AT_ONCE):
                batch_indices = query_indices[start : start + _COMPARED_AT_ONCE]
                distances = np.bitwise_count(
                    queries[batch_indices, None] ^ self._points[members]
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= self._max_distance), len(members)
                )
                yield batch_indices[rows], members[columns]

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[nodes] = roots = parents
        return roots


def _build_edge_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    is_distinct = src != dst
    return pa.record_batch(
        {"a": src[is_distinct].view(np.int64), "b": dst[is_distinct].view(np.int64)}
    )
