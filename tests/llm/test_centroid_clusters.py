"""Clusters against a plain version that measures every distance."""

import hashlib
import random

import pytest

from clinicscope.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds):
    kept = [(i, [int(256 * x // 1) for x in v]) for i, v, _ in rows
            if v and len(v) == 3 and all(x is not None and abs(x) < 1e30 for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs)]
    placed = [(i, *nearest(v)) for i, v in kept]
    return sorted((i, k, d, sum(e for _, e, j in placed if j == k), sum(e for _, e, _ in placed), centroids[k]) for i, d, k in placed)


def vectors(seed, n, values):
    rng = random.Random(seed)
    rows = [(i, [rng.choice(values) for _ in range(3)], "own") for i in range(n)]
    return rows + [(900, None, None), (901, [], "x"), (902, [0.5, 0.5], "x"), (903, [0.5, None, 0.5], "x"),
                   (904, [float("nan"), 0.0, 0.0], "x"), (905, [float("inf"), 0.0, 0.0], "x"), (0, rows[0][1], "again")]


# few distinct values give many equal distances and equal vectors
@pytest.mark.parametrize("values", [[x / 37 for x in range(-40, 40)], [0.0, 0.25, -0.25]])
def test_clusters_match_a_plain_version(spark, values):
    rows = vectors(4, 300, values)
    for clusters, rounds in ((12, 3), (1, 1), (500, 1)):
        found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters, rounds, dims=3).collect()
        assert sorted(tuple(r) for r in found) == plain(rows, clusters, rounds)


def test_no_usable_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dims=3).collect() == []
    assert cluster_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA), dims=3).collect() == []


def test_components_out_of_range_are_refused(spark):
    with pytest.raises(Exception, match="must be below"):
        cluster_vectors(spark.createDataFrame([(1, [1e20, 0.0, 0.0], "x")], SCHEMA), dims=3).collect()
