"""Clusters against plain k-means in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from voltaframe.llm.centroids import cluster

SCHEMA = "cluster string, embedding array<double>, vec_id long"


def plain(rows, clusters, rounds, seed):
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for p in points.values():
            members.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else old
                     for k, old in enumerate(centroids)]
    last = {i: nearest(p) for i, p in points.items()}
    inertia = [sum(d for d, k in last.values() if k == c) for c in range(clusters)]
    return {i: (k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in last.items()}


@pytest.mark.parametrize("spread", [0.01, 1.0, 300.0])
def test_equals_plain_clustering(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 12)) * spread
    rows = [(i, (centres[i % 9] + rng.normal(size=12) * spread / 2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [(2000, [0.0] * 12), (2001, [-0.0001] * 12)]
    odd = [(3000, None), (3001, []), (3002, [1.0]), (3003, [float("nan")] * 12), (3004, [None] * 12), (3005, [float("-inf")] * 12)]
    df = spark.createDataFrame([("x", v, i) for i, v in rows + odd], SCHEMA)
    got = {r["vec_id"]: tuple(r)[1:] for r in cluster(df, 11, 6, 5, 12).collect()}
    assert got == plain(rows, 11, 6, 5)


def test_few_repeated_and_huge_vectors(spark):
    def run(rows):
        return sorted(tuple(r)[:3] for r in cluster(spark.createDataFrame([("x", v, i) for i, v in rows], SCHEMA), components=2).collect())

    assert run([]) == []
    assert run([(1, [1.0, 2.0])] * 3) == [(1, 0, 0)] * 3
    assert {r[2] for r in run([(1, [1e300, 0.0]), (2, [0.0, 0.0])])} == {0}
