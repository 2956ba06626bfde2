"""Clusters of vectors against a plain version that reads every vector in every round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from textkv.llm.clustering import Block, cluster_vectors, clustered_embeddings, distances


def by_brute_force(rows, clusters=8, rounds=10, seed=3, components=64, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, vs in groups.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = sum(d for _, d, _ in found)
    return sorted((i, k, d, sum(e for _, e, j in found if j == k), inertia,
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found)


@pytest.mark.parametrize("components", [4, 5])
def test_clusters_equal_brute_force(spark, components):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 3, components) + rng.normal(0, .2, components)).astype("f4").tolist())
            for i in range(600)]
    rows += [(600, rows[0][1]), (601, [0.0] * components), (602, [0.0] * components)]
    odd = [(700, None), (701, []), (702, [1.0] * (components + 1)), (703, [None] + [1.0] * (components - 1)),
           (704, [float("nan")] * components), (705, [float("-inf")] * components)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = cluster_vectors(df, components=components)
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, components=components)
    assert cluster_vectors(df.where("vec_id > 699"), components=components).count() == 0


def test_all_embeddings_equal_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, clustered_embeddings(spark, sf0001).collect())) == by_brute_force(rows)


def test_repeated_rows_and_few_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(df, components=2).collect()
    assert sorted((r.id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(Exception, match="exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], df.schema), components=2)


def test_intervals_decide_most_vectors_and_fetch_the_rest_by_range(scratch):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (4, 16))
    vectors = centroids[rng.integers(0, 4, 3000)] + rng.integers(-100, 100, (3000, 16))
    block = Block.write(f"{scratch}/block", vectors)
    found = block.nearest(centroids)
    decided = found >= 0
    assert decided.mean() > 0.9
    assert (found == distances(vectors, centroids).argmin(axis=0))[decided].all()
    some = np.array([0, 5, 6, 400, 2999])
    assert (block.fetch(some, 16) == vectors[some]).all()
