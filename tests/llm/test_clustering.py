"""Clusters against a plain computation with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from snapflow.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def expected(rows, clusters: int = 8, rounds: int = 10) -> list[tuple]:
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in seeds[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), names[n]) for (i, _), (d, n) in zip(kept, found))


def spread(count: int, seed: int) -> list[list[float]]:
    r = np.random.default_rng(seed)
    return [np.float32(r.normal(size=64) * 0.1 + (i % 5) * 0.2).tolist() for i in range(count)]


ODD = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
CASES = {
    "spread": spread(300, 1),
    "odd": ODD + spread(60, 2) + [[0.0] * 64] * 20,
    "few": spread(3, 3),
    "alike": [[0.25] * 64] * 40 + [[-0.25] * 64],
    "on a line": [[i / 8] * 64 for i in range(30)],
    "far apart": [[random.Random(i).choice([-90000.0, 90000.0, 0.001]) for _ in range(64)] for i in range(50)],
}


@pytest.mark.parametrize("name", CASES)
def test_clusters_equal_plain_ones(spark, name):
    rows = list(enumerate(CASES[name]))
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, clustering.cluster_vectors(table).collect())) == expected(rows)


def test_nothing_to_cluster(spark):
    for rows in ([], [(1, None, None)]):
        assert clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_components_too_large_for_exact_distances_are_limited(spark):
    rows = [(1, [3e38] * 64, None), (2, [-3e38] * 64, None), (None, [0.0] * 64, None)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: r["distance"] for r in found} == {1: 0, 2: 0, None: 0}


def test_bounds_hold_and_rule_out_centroids():
    vectors = np.floor(np.array(spread(400, 5)) * 1024).astype(np.int64)
    simplex = clustering.Simplex.over(vectors[:8])
    apexes = simplex.apexes(vectors)
    exact = ((vectors[:, None] - vectors[None, :20]) ** 2).sum(2)
    flat = ((apexes[:, None, :-1] - apexes[None, :20, :-1]) ** 2).sum(2)
    last = apexes[:, None, -1], apexes[None, :20, -1]
    assert (flat + (last[0] - last[1]) ** 2 <= exact + 1).all() and (flat + (last[0] + last[1]) ** 2 >= exact - 1).all()
