"""Clustering against plain Lloyd rounds in whole numbers."""

import math
import os
from hashlib import sha256

import numpy as np
import pytest

from transitlake.llm.centroid_clusters import cluster_vectors, clustered_embeddings, loosening


def plain_clusters(rows, count=8, rounds=10, dimensions=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:count]]
    squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for _ in range(rounds):
        near = [min(range(len(centroids)), key=lambda k: (squared(v, centroids[k]), k)) for _, v in kept]
        for k in range(len(centroids)):
            if own := [v for (_, v), n in zip(kept, near, strict=True) if n == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    near = [min((squared(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, near, strict=True)), centroids


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_embeddings_equal_plain_rounds(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(path, "embeddings.parquet")).collect()]
    want, centroids = plain_clusters(rows)
    got = clustered_embeddings(spark, path).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia) == (sum(d for _, k, d in want if k == r.cluster), sum(d for _, _, d in want))


def test_odd_vectors(spark):
    """Few vectors, copies, ties, unusable ones and clashing column names."""
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=2) * 50).tolist()) for i in range(300)] + [(1000 + i, [1.0, 2.0]) for i in range(200)]
    odd = [(1, None), (2, []), (3, [1.0]), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (None, [1.0, 1.0]), (7, [0.0, 0.0]), (7, [0.0, 0.0])]
    for some in (rows + odd, odd, [(1, [1.0, 2.0]), (2, [1.0, 2.0])], []):
        frame = spark.createDataFrame([(*r, 1, 2.0) for r in some], "vec_id long, embedding array<double>, cluster int, upper double")
        want, centroids = plain_clusters([r for r in some if r[0] is not None], dimensions=2)
        got, means = cluster_vectors(frame, dimensions=2)
        assert sorted((r.vec_id, r.cluster, r.distance) for r in got.collect()) == want
        assert means.tolist() == centroids


def test_no_vector_comes_nearer_than_the_bound():
    rng = np.random.default_rng(2)
    for _ in range(200):
        old, new, radius = rng.normal(size=(4, 3)) * 10, rng.normal(size=(4, 3)) * 10, rng.uniform(0, 12, 4)
        new = old + (new - old) * rng.choice([0.0, 0.05, 1.0])
        bound = loosening(old, new, radius)
        assert (bound <= np.linalg.norm(new - old, axis=1).max() + 1e-9).all()
        for a in range(4):
            x = rng.normal(size=(500, 3))
            x = old[a] + x / np.linalg.norm(x, axis=1, keepdims=True) * radius[a] * rng.choice([1.0, 0.5])
            nearer = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in range(4) if j != a]
            assert np.max(nearer) <= bound[a] + 1e-9
