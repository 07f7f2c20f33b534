"""Clusters and whitening of embeddings against brute force in exact arithmetic."""

import hashlib
import math

import numpy as np
import pytest

from wharf.llm import centroids, whitening
from wharf.llm.centroids import CentroidTree
from wharf.llm.contour_eigen import leading_eigenpairs

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, x int"


def _land(spark, tmp_path, vectors):
    """``vectors`` by id, beside columns whose names the operators use themselves."""
    rows = [(i, v, "other", 7) for i, v in vectors]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def _odd_vectors(size):
    """Made-up vectors: three groups, copies, and rows that can't be used."""
    rng = np.random.default_rng(5)
    found = [(i, (rng.standard_normal(size) / 8 + i % 3).astype(np.float32).tolist()) for i in range(90)]
    found += [(100 + i, found[4][1]) for i in range(40)]
    broken = list(found[0][1])
    unusable = [None, [None, *broken[1:]], [math.nan, *broken[1:]], [*broken[1:], -math.inf]]
    return found, found + [(200 + i, v) for i, v in enumerate(unusable)]


@pytest.mark.parametrize("seed", range(8))
def test_tree_finds_the_nearest_and_breaks_ties_by_number(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (int(rng.integers(1, 60)), int(rng.integers(1, 6))))
    vectors = rng.integers(-3, 4, (500, points.shape[1]))
    squared = ((vectors[:, None] - points[None]) ** 2).sum(2)
    number, least = CentroidTree(points).nearest(vectors)
    assert (number == squared.argmin(1)).all() and (least == squared.min(1)).all()


def test_clusters_equal_brute_force(spark, tmp_path):
    usable, landed = _odd_vectors(64)
    got = {r.vec_id: tuple(r)[1:] for r in centroids.embedding_clusters(spark, _land(spark, tmp_path, landed)).collect()}
    points = {i: [math.floor(1024 * c) for c in v] for i, v in usable}
    means = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(p, m)) for m in means] for i, p in points.items()}
        return {i: (f.index(min(f)), min(f)) for i, f in far.items()}

    for _ in range(10):
        own = assign()
        for k in range(8):
            members = [points[i] for i in points if own[i][0] == k]
            if members:
                means[k] = [sum(c) // len(members) for c in zip(*members)]
    own = assign()
    inertia = [sum(d for k, d in own.values() if k == c) for c in range(8)]
    assert got == {i: (k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, means[k])).encode()).hexdigest())
                   for i, (k, d) in own.items()}


@pytest.mark.parametrize("landed", [[], [(1, None)], [(1, [0.5] * 3)], [(1, []), (2, [])]])
def test_no_usable_vector_gives_no_cluster(spark, tmp_path, landed):
    assert centroids.embedding_clusters(spark, _land(spark, tmp_path, landed)).count() == 0


def test_fewer_vectors_than_clusters(spark, tmp_path):
    got = centroids.embedding_clusters(spark, _land(spark, tmp_path, [(1, [0.5] * 64), (None, [0.5] * 64), (3, [0.5] * 64)]))
    assert [(r.cluster, r.distance, r.inertia) for r in got.collect()] == [(0, 0, 0)] * 3


@pytest.mark.parametrize("eigenvalues", [
    [5, 4, 3, 2, 1, 1, 0, 0], [3, 3, 3, 3, 3, 3, 1], [1, 1e-6, 1e-9, 1e-12, 1e-13], [2, 0, 0], [7], [1] * 9,
    np.repeat(np.arange(20, 0, -1), 3)])
def test_eigenpairs_of_known_matrices(eigenvalues):
    values = np.array(eigenvalues, float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    a = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenpairs((a + a.T) / 2, 4)
    assert len(found) == min(4, np.count_nonzero(values))
    assert np.allclose(found, values[:len(found)], rtol=0, atol=1e-14 * values.sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * values.sum()


def test_whitened_vectors_equal_brute_force(spark, tmp_path):
    usable, landed = _odd_vectors(6)
    rows = whitening.whitened_embeddings(spark, _land(spark, tmp_path, landed + [(300, [1.0, 2.0])])).collect()
    got = {(r.vec_id, r.component): r for r in rows}
    points = {i: [math.floor(256 * c) for c in v] for i, v in usable}
    fit = np.array(sorted(set(map(tuple, points.values()))))
    n, sums = len(fit), fit.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert set(got) == {(i, c) for i in points for c in (1, 2, 3, 4)} and n == 90
    for c in (1, 2, 3, 4):
        axis, variance = axes[:, -c], variances[-c]
        whitened = {i: (np.array(p) - sums / n) @ axis / np.sqrt(variance) for i, p in points.items()}
        sign = np.sign(whitened[0] * got[0, c].whitened)
        for i, p in points.items():
            row = got[i, c]
            assert abs(row.whitened - sign * whitened[i]) < 1e-9 and abs(row.explained - variance / variances.sum()) < 1e-12
            assert (row.n, row.deviation) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(p, sums)))
            assert row.identity_error < 1e-12


@pytest.mark.parametrize("landed, rows", [([], 0), ([(1, None)], 0), ([(1, [0.5, 1.0]), (2, [0.5, 1.0])], 0),
                                          ([(1, [0.5, 1.0]), (2, [0.5, 2.0])], 2)])
def test_only_dimensions_with_variance_give_components(spark, tmp_path, landed, rows):
    assert whitening.whitened_embeddings(spark, _land(spark, tmp_path, landed)).count() == rows
