import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ontoprobe.llm import queries
from ontoprobe.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from ontoprobe.llm.vantage_tree import Metric, VantageTree
from tests.llm.support import (
    make_corpus_df,
    make_corpus_table,
    edge_case_rows,
    random_text,
    read_rows,
    whitespace_words,
    write_tables,
)
from tests.support.compare import to_multiset


def reference_simhash(text, shingle_size=3):
    words = whitespace_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_near_pairs(points, max_distance):
    return zip(
        *np.nonzero(
            np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
        )
    )


def reference_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [int(find_root(node)) for node in range(num_nodes)]


def clustered_points(num_points):
    """Generate chains of fingerprints a few bits apart, plus one dense cluster with about a third of the points."""
    rng = np.random.default_rng(1)

    def flip_random_bits(point):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False)
        )

    points = [
        0,
        2**64 - 1,
        *(int(bits) << 20 for bits in rng.integers(1 << 14, size=num_points // 3)),
    ]
    while len(points) < num_points:
        points.append(
            flip_random_bits(points[-1])
            if rng.random() < 0.7
            else int(rng.integers(2**64, dtype=np.uint64))
        )
    return np.unique(np.array(points, np.uint64))


@given(st.text("aB é\t\n\x1c É", max_size=40), st.integers(1, 4))
def test_simhash_matches_reference(text, shingle_size):
    assert simhash(text.encode(), shingle_size) == reference_simhash(text, shingle_size)


def test_vantage_tree_covers_all_near_pairs_and_prunes_most_others():
    points = clustered_points(3000)
    tree = VantageTree(points, [Metric(2**64 - 1, 3)], 8)
    candidate_pairs = {
        frozenset((left, right))
        for _, members, probes in tree.route(points, at_home=True)
        for left in (*members.tolist(), *probes.tolist())
        for right in members.tolist()
    }
    assert all(
        frozenset(pair) in candidate_pairs for pair in brute_force_near_pairs(points, 3)
    )
    assert len(candidate_pairs) < 0.25 * len(points) ** 2 / 2


@pytest.mark.parametrize("distance, shards", [(3, 1), (3, 20), (1, 20), (4, 7), (0, 5)])
def test_spanning_edges_preserve_connected_components(
    spark, configure, distance, shards
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    points = clustered_points(3000)
    index_by_point = {
        point: i for i, point in enumerate(points.view(np.int64).tolist())
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    edges = [
        (index_by_point[a], index_by_point[b])
        for a, b in find_spanning_edges(fingerprints_df, distance, shards).collect()
    ]
    assert reference_connected_components(
        len(points), edges
    ) == reference_connected_components(
        len(points), brute_force_near_pairs(points, distance)
    )
    assert len(edges) < 6 * len(points)


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    rows += [(-1 - doc_id, text + " one more") for doc_id, text in rows[:200]]
    data_dir = write_tables(tmp_path, documents=make_corpus_table(rows))
    ids, texts = zip(*sorted(rows))
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        len(ids), brute_force_near_pairs(np.array(fingerprints, np.uint64), 3)
    )
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert to_multiset(queries.near_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


def test_edge_cases_and_large_duplicate_group_without_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text = random_text(1, 3000)
    duplicates = [
        (None, text),
        (1, text),
        (2, text + " more"),
        *((n, text) for n in range(3, 40)),
    ]
    documents = make_corpus_df(spark, edge_case_rows() + duplicates)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [row for row in edge_case_rows() if row[0] not in (901, 902)] + [
        (1, text)
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).collect() == []
