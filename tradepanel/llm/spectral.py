"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues 1 and -1: the sign of each
eigenvalue's distance from the shift. That gives the projector on the eigenvectors above the
shift, and with it two smaller problems. The polar factor comes from the QR-based dynamically
weighted Halley iteration (QDWH), which needs no inverse and settles in a few steps.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a square matrix; its singular values go to 1."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPSILON
    for _ in range(40):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        change, x, low = np.linalg.norm(new - x), new, min(1.0, low * (a + b * square) / (1 + c * square))
        if 1 - low < 10 * EPSILON and change < 1e-12:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and
    their number. The shift is the mean eigenvalue, moved a little if it meets one."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / size
    best = None
    for move in (0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):
        sign = polar_factor(matrix - (middle + move * spread) * np.eye(size))
        projector = (sign + sign.T) / 4 + np.eye(size) / 2
        above = round(np.trace(projector))
        if not 0 < above < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, above))
        basis = np.linalg.qr(projector @ start)[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ matrix @ basis[:, :above])
        if best is None or left < best[0]:
            best = left, basis, above
        if left <= 10 * size * EPSILON * scale:
            break
    if best is None:
        raise ArithmeticError("the matrix can't be split: it isn't finite")
    return best[1:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    values, columns = [], []
    least = len(matrix) * EPSILON * np.linalg.norm(matrix)
    todo = [np.eye(len(matrix))] if len(matrix) else []
    while todo:
        basis = todo.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        size = len(inner)
        if size == 1 or np.linalg.norm(inner - np.trace(inner) / size * np.eye(size)) <= least:
            values.append(np.diag(inner))  # equal eigenvalues: any basis will do
            columns.append(basis)
        else:
            turned, above = split(inner)
            todo += [basis @ turned[:, :above], basis @ turned[:, above:]]
    if not values:
        return np.zeros(0), np.zeros((0, 0))
    values, columns = np.concatenate(values), np.hstack(columns)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order]
