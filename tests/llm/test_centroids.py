"""Clustering with bounds against plain Lloyd rounds over all distances."""

import hashlib

import numpy as np

from stridewise.llm import centroids


def lloyd(vectors, start, rounds):
    centres = np.array(start)
    for k in range(rounds + 1):
        apart = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if k < rounds:
            centres = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return own, apart.min(axis=1), centres


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((9, 8))[draw.integers(0, 9, 900)] + 0.3 * draw.standard_normal((900, 8))).tolist()
    vectors[100:140] = [vectors[0]] * 40
    vectors[5] = [1e30] + [0.0] * 7
    odd = [None, [], [0.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>").withColumn("cluster", centroids.F.lit("x"))
    found = {r.vec_id: r for r in centroids.cluster_vectors(table, clusters=12, rounds=4, dimensions=8).collect()}
    assert sorted(found) == list(range(900))
    whole = np.clip(np.floor(np.array(vectors) * 64), -centroids.LARGEST, centroids.LARGEST).astype(np.int64)
    first = sorted(range(900), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:12]
    own, apart, centres = lloyd(whole, whole[first], 4)
    assert [found[i].cluster for i in range(900)] == own.tolist()
    assert [found[i].distance for i in range(900)] == apart.tolist()
    assert all(found[i].centroid == centres[own[i]].tolist() for i in range(900))
    assert all(found[i].cluster_inertia == apart[own == own[i]].sum() and found[i].inertia == apart.sum() for i in range(900))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, dimensions=2).collect()
    assert len(found) == 3 and all(r.inertia == 0 for r in found)
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0


def test_loosening_bounds_every_member_and_is_less_than_the_drift():
    draw = np.random.default_rng(4)
    before = 100 * draw.standard_normal((6, 3))
    after = before + 10 * draw.standard_normal((6, 3))
    radius = draw.uniform(5, 40, 6)
    bound = centroids.loosening(before, after, radius)
    drift = np.linalg.norm(after - before, axis=1)
    for k in range(6):
        ways = draw.standard_normal((5000, 3))
        members = before[k] + radius[k] * ways / np.linalg.norm(ways, axis=1, keepdims=True) * draw.uniform(0, 1, (5000, 1)) ** 0.2
        nearer = np.linalg.norm(members[:, None] - before, axis=2) - np.linalg.norm(members[:, None] - after, axis=2)
        assert np.delete(nearer, k, axis=1).max() <= bound[k] <= np.delete(drift, k).max() + 1e-9
    assert bound.sum() < 0.99 * sum(np.delete(drift, k).max() for k in range(6))


def test_clear_bounds_save_full_measurements():
    draw = np.random.default_rng(5)
    centres = draw.integers(-1000, 1000, (8, 4))
    vectors = centres[draw.integers(0, 8, 500)] + draw.integers(-9, 9, (500, 4))
    cluster, distance, others, measured = centroids.assign(vectors, centres, np.zeros(500, int), np.zeros(500))
    assert measured == 500
    again = centroids.assign(vectors, centres + 1, cluster, others - 2)
    assert again[3] < 50 and (again[0] == cluster).all()
