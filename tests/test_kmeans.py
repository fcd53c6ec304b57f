import random

import numpy as np

from ontoprobe.learning.kmeans import sparse_kmeans
from ontoprobe.operators.scratch import materialize


def assign_point_clusters(
    spark, points: list[tuple[int, set[int]]], num_clusters: int
) -> list[int]:
    """Run sparse k-means on (weight, feature set) points and return the cluster label of each."""
    rows = [
        (n, weight, feature, len(features) ** -0.5)
        for n, (weight, features) in enumerate(points)
        for feature in features
    ]
    entries_df = materialize(
        spark.createDataFrame(
            rows, "point INT, copies BIGINT, feature BIGINT, value DOUBLE"
        )
    )
    assignments = sorted(sparse_kmeans(entries_df, num_clusters, tolerance=0).collect())
    assert [point for point, _ in assignments] == list(range(len(points)))
    return [cluster for _, cluster in assignments]


def test_recovers_synthetic_topics_and_assigns_points_to_nearest_weighted_centroid(
    spark,
):
    rng = random.Random(3)
    # The feature indices are too large for a dense vector. Every point contains feature 0.
    topics = [[(topic + 1 << 50) + n for n in range(12)] for topic in range(3)]
    points = [
        (rng.choice([1, 1, 5]), {0, *rng.sample(topics[n % 3], 7)}) for n in range(90)
    ]
    labels = np.array(assign_point_clusters(spark, points, 3))
    assert (
        len(set(labels)) == len({(n % 3, label) for n, label in enumerate(labels)}) == 3
    )

    weights = np.array([weight for weight, _ in points])
    vectors = (
        np.array(
            [
                [feature in features for feature in sum(topics, [0])]
                for _, features in points
            ]
        )
        / 8**0.5
    )
    centroids = np.array(
        [np.average(vectors[labels == n], 0, weights[labels == n]) for n in range(3)]
    )
    assert (
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1).tolist()
        == labels.tolist()
    )


def test_fewer_points_than_clusters(spark):
    assert assign_point_clusters(spark, [], 8) == []
    assert len(set(assign_point_clusters(spark, [(1000, {1, 2}), (1, {3})], 8))) == 2
