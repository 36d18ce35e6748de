"""Hard negatives against brute force, and whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepanel.llm import hard_negatives, whitening
from tradepanel.llm.spectral import eigenvectors

#: Extra columns have names that the operators use themselves.
VECTORS = "vec_id long, embedding array<float>, label int, id string, vector string, row string, part string"


@pytest.fixture(scope="session")
def vectors(spark):
    return lambda rows: spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], VECTORS)


def brute_force(rows, anchor_step, positives=5, negatives=3, band=(50, 95)):
    def score(a, b):
        return sum(int(np.floor(256 * float(np.float32(x)))) * int(np.floor(256 * float(np.float32(y)))) for x, y in zip(a, b))

    out = set()
    for anchor, vector, label in rows:
        if anchor % anchor_step == 0:
            others = sorted((-score(vector, other), key, kind) for key, other, kind in rows if key != anchor)
            for best, positive, _ in [row for row in others if row[2] == label][:positives]:
                inside = [row for row in others if row[2] != label and band[0] * -best <= 100 * -row[0] <= band[1] * -best]
                out |= {(anchor, positive, rank, key, -best, -worse) for rank, (worse, key, _) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("size", [1, 7])
def test_hard_negatives_equal_brute_force(vectors, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 50)  # several groups, each of several parts
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    rng = np.random.default_rng(size)
    # few different values, so that scores tie
    rows = [(key, (rng.integers(-2, 4, size) / 8).tolist(), int(rng.integers(3))) for key in range(240)]
    found = hard_negatives.mine_hard_negatives(vectors(rows), lambda key: key % 8 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, 8)


def test_unusable_and_repeated_vectors(vectors):
    rows = [(0, [1.0, 0.5], 1), (2, [1.0, 0.0], 1), (3, [0.75], 2), (4, [0.5, 0.5], 2)]
    bad = [(5, None, 2), (6, [0.75, None], 2), (7, [0.75, float("nan")], 2), (8, [float("inf"), 0.0], 2), (9, [0.75, 0.0], None), (None, [0.75, 0.0], 2)]
    found = hard_negatives.mine_hard_negatives(vectors(rows * 2 + bad + [(2, [9.0, 9.0], 1)]), lambda key: key == 0).collect()
    assert set(map(tuple, found)) == brute_force([(key, (vector + [0.0])[:2], label) for key, vector, label in rows], 50) != set()
    assert hard_negatives.mine_hard_negatives(vectors([]), lambda key: key == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors(rows[:1]), lambda key: key == 0).count() == 0


@pytest.mark.parametrize("top", [1, 100, 2**20, 2**28])
def test_packed_scores_are_exact(top):
    rng = np.random.default_rng(top)
    anchors, rows = (rng.integers(-top, top, (count, 9)) for count in (5, 11))
    for part, scores in hard_negatives.packed_scores(anchors, rows):
        assert (scores == anchors[part] @ rows.T).all()


def test_packed_scores_refuse_to_overflow():
    with pytest.raises(OverflowError):
        list(hard_negatives.packed_scores(np.array([[0, 2**40]]), np.array([[0, 2**40]])))


@pytest.mark.parametrize("values", [[1.0], [3, 2, 1], [2, 2, 1, 1, 1, 0], [0, 0], [10.0**-power for power in range(12)], np.linspace(1, 2, 40)])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, columns = eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14)
    assert np.allclose(columns.T @ columns, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ columns, columns * found, atol=1e-14)


def test_whitened_vectors_are_uncorrelated_however_far_from_zero(spark):
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) * 20).astype(int) + 10**12
    frame = spark.createDataFrame([(key, row) for key, row in enumerate(rows.tolist())], "vec_id long, vector array<long>").repartition(5)
    fitted = whitening.fit_whitening(frame, components=4)
    found = {row.vec_id: row for row in whitening.whiten(frame, fitted).collect()}
    white = np.array([found[key].whitened for key in range(700)])
    assert white.shape == (700, 4) and np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    values = np.linalg.eigvalsh(np.cov((rows - 10**12).T, bias=True))[::-1]
    assert np.allclose(fitted.variances, values[:4]) and np.allclose(fitted.explained, values[:4] / values.sum()) and fitted.identity_error < 1e-9
    exact = ((700 * rows.astype(object) - rows.astype(object).sum(0)) ** 2).sum(1)
    assert [int(found[key].deviation) for key in range(700)] == exact.tolist()


def test_whitening_of_odd_vectors(vectors, spark):
    rows = [(1, [0.0, 1.0, 5.0], 1), (1, [0.0, 1.0, 5.0], 1), (None, [0.0, 2.0, 5.0], None), (3, [0.0, 9.0, 5.0], 1)]
    bad = [(4, None, 1), (5, [], 1), (6, [1.0, None, 1.0], 1), (7, [1.0, float("nan"), 1.0], 1), (8, [1.0] * 4, 1), (9, [1.0], 1)]
    frame = vectors(rows + bad).select("vec_id", whitening.on_grid(F.col("embedding"), 64).alias("vector"))
    fitted = whitening.fit_whitening(frame)
    assert fitted.count == 4 and fitted.explained.tolist() == [1.0]  # one dimension varies
    assert sorted(row.vec_id or 0 for row in whitening.whiten(frame, fitted).collect()) == [0, 1, 1, 3]
    for few in (frame.limit(0), frame.where("vec_id = 4"), frame.where("vec_id = 1")):
        alone = whitening.fit_whitening(few)
        assert len(alone.explained) == 0 and all(row.whitened == [] for row in whitening.whiten(few, alone).collect())
