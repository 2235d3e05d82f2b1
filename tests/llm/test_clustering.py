"""Tests that compare clustering with a brute-force k-means reference implementation."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.clustering import cluster_vectors
from clinicmart.llm.jobs import embedding_clusters
from clinicmart.llm.ptolemy import Pivots
from tests.helpers import assert_matches_spec, to_multiset, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=8
).map(np.array)


def nearest(point, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, dimensions, num_clusters, num_iterations=3):
    points = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    points.sort(
        key=lambda row: (
            "z" if row[0] is None else sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )
    )
    centroids = [point for _, point in points[:num_clusters]]
    for _ in range(num_iterations):
        labels = [nearest(point, centroids)[0] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


@settings(deadline=None, database=None, max_examples=300)
@given(POINTS, POINTS, POINTS, st.sampled_from([1, 7, 123_456_789]))
def test_lower_bounds_hold_and_nearest_centroid_matches_brute_force(
    points, centroids, pivot_points, scale
):
    """Points on a small grid are often collinear or concyclic, where Ptolemy's inequality is tight."""
    points, centroids, pivots = (
        points * scale,
        centroids * scale,
        Pivots(pivot_points * scale),
    )
    bounds = pivots.lower_bounds(pivots.distances(points), pivots.distances(centroids))
    assert (bounds <= ((points[:, None] - centroids) ** 2).sum(axis=2)).all()
    result = pivots.nearest(points, pivots.distances(points), centroids)
    assert list(zip(result.cluster, result.distance)) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_prunes_most_distance_computations_for_well_separated_clusters(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(16, 5))[rng.integers(16, size=600)] @ rng.normal(
        size=(5, 32)
    )
    rows = list(enumerate((vectors + rng.normal(0, 0.05, vectors.shape)).tolist()))
    members = (
        cluster_vectors(create_df(spark, VECTORS_SCHEMA, rows), 32)
        .members.drop("embedding")
        .collect()
    )
    assert to_multiset(row[:3] for row in members) == to_multiset(
        reference_kmeans(rows, 32, 16)[0]
    )
    assert np.mean([row.exact_checks for row in members]) < 16 / 4


@pytest.mark.parametrize("clusters, pivots", [(5, 1), (9, 6), (200, 4)])
def test_edge_case_vectors_match_reference_kmeans(spark, clusters, pivots):
    rng = random.Random(clusters)
    rows = [
        (rng.choice([None, *range(-9, 30)]), rng.choices([-0.02, -0.0, 0.02, 3e5], k=3))
        for _ in range(80)
    ]
    rows += [*rows[:10], (1, None), (2, []), (3, [1.0] * 50_000), (4, [1.0, None, 1.0])]
    rows += [
        (5, [1.0, non_finite, 1.0]) for non_finite in (math.nan, math.inf, -math.inf)
    ]
    schema = f"{VECTORS_SCHEMA}, cluster string, row string, point string, `a.b` string"
    vectors_df = create_df(
        spark, schema, [(*row, *"wxyz") for row in rows]
    ).repartition(3)
    result = cluster_vectors(vectors_df, 3, clusters=clusters, pivots=pivots)

    members, centroids = reference_kmeans(rows, 3, clusters)
    assert to_multiset(result.members.drop("embedding", "exact_checks")) == to_multiset(
        (m[0], *"xyz", *m[1:]) for m in members
    )
    distances = [
        [dist for _, label, dist in members if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected = [
        (cluster_id, centroids[cluster_id], len(dists), sum(dists))
        for cluster_id, dists in enumerate(distances)
    ]
    assert sorted(result.clusters.collect()) == expected


def test_embedding_clusters_match_sql_spec_on_sample_data(spark, sample_tables):
    assert_matches_spec(
        embedding_clusters(spark, sample_tables), sample_tables, "embedding_clusters"
    )


def test_empty_or_null_input_returns_no_clusters(spark):
    assert embedding_clusters(
        spark, {"embeddings": create_df(spark, VECTORS_SCHEMA, [])}
    ).isEmpty()
    assert cluster_vectors(
        create_df(spark, VECTORS_SCHEMA, [(1, None)]), 2, rounds=1
    ).clusters.isEmpty()


def test_raises_when_distances_could_overflow(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(create_df(spark, VECTORS_SCHEMA, [(1, [0.0, -1e30])]), 2)
