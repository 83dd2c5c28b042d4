"""Exact clustering against a plain version with Python integers."""

import hashlib
import math
import random

import numpy as np

from contractflow.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain_clusters(rows, k, rounds):
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v, *_ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(means))

    for _ in range(rounds):
        groups = [[] for _ in means]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        means = [[sum(col) // len(g) for col in zip(*g)] if g else c for g, c in zip(groups, means)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), means


def made_up_vectors():
    rng = random.Random(2)
    # Few distinct values, so that many vectors lie exactly between two centroids.
    rows = [(i, [float(np.float32(rng.choice((-0.3, 0.0, 0.02, 0.5)))) for _ in range(64)], "x", 1) for i in range(300)]
    rows += [(300 + i, [0.25] * 64, None, None) for i in range(20)] + [rows[5], rows[5]]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    return rows + [(400 + i, v, "odd", 0) for i, v in enumerate(odd)]


def test_clusters_equal_plain_k_means(spark):
    rows = made_up_vectors()
    for k in (1, 5, 16):
        vectors = C.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
        found, means = C.cluster_vectors(vectors, clusters=k)
        expected, expected_means = plain_clusters(rows, k, 3)
        assert sorted(map(tuple, found.collect())) == expected
        assert means.tolist() == expected_means


def test_query_adds_inertias_and_checksums(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, means = plain_clusters(rows, 16, 3)
    inertia = [sum(d for _, c, d in expected if c == k) for k in range(16)]
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    got = sorted(map(tuple, C.embedding_clusters(spark, str(tmp_path)).collect()))
    assert got == [(i, c, d, inertia[c], sum(inertia), names[c]) for i, c, d in expected]


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    rows = made_up_vectors()[:3]
    found, means = C.cluster_vectors(C.whole_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert len(means) == 3 and {r.distance for r in found.collect()} == {0}
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert C.embedding_clusters(spark, str(tmp_path)).collect() == []
