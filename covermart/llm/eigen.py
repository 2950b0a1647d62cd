"""Leading eigenvectors of a symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections. Counts of
negative pivots (Sturm counts) bracket the leading eigenvalues by bisection, and
inverse iteration finds their vectors, which are made orthogonal within each
cluster of close eigenvalues and turned back by the reflections.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            rest = a[k + 1:, k + 1:]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_above(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - at
    above = (pivot > 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - at - e * e / pivot
        above += pivot > 0
    return above


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling."""
    radius = np.r_[np.abs(off), 0] + np.r_[0, np.abs(off)]
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    rank = np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        more = count_above(diagonal, off, middle) > rank
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) y = right`` by elimination with row exchanges."""
    n = len(diagonal)
    d, y = diagonal - shift, right.copy()
    upper, second = np.r_[off, 0.0], np.zeros(n)
    for i in range(n - 1):
        below, own, beyond = off[i], d[i + 1], upper[i + 1]
        if abs(d[i]) < abs(below):  # exchange rows i and i + 1
            factor = d[i] / below
            d[i], upper[i], second[i], d[i + 1], upper[i + 1] = below, own, beyond, upper[i] - factor * own, -factor * beyond
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > least else least
            factor = below / d[i]
            d[i + 1] = own - factor * upper[i]
            y[i + 1] -= factor * y[i]
    for i in range(n - 1, -1, -1):
        pivot = d[i] if abs(d[i]) > least else least
        y[i] = (y[i] - (upper[i] * y[i + 1] if i + 1 < n else 0) - (second[i] * y[i + 2] if i + 2 < n else 0)) / pivot
    return y


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit vectors as rows.

    Fewer where the matrix is smaller. Each vector's greatest entry is positive,
    so the same matrix gives the same signs.
    """
    size = len(matrix)
    count = min(count, size)
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return np.zeros(count), np.eye(size)[:count]
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    least = np.finfo(float).eps * norm
    random = np.random.default_rng(size)
    vectors: list[np.ndarray] = []
    start = 0  # of the cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * norm:
            start = i
        y = random.uniform(-1, 1, size)
        for _ in range(5):
            y = _solve(diagonal, off, value, y / np.linalg.norm(y), least)
            for _ in range(2):
                for other in vectors[start:i]:
                    y -= (other @ y) * other
        vectors.append(y / np.linalg.norm(y))
    found = np.array(vectors).reshape(count, size)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        found[:, k + 1:] -= 2 * np.outer(found[:, k + 1:] @ v, v)
    signs = np.sign(found[np.arange(count), np.abs(found).argmax(axis=1)])
    return values * scale, found * signs[:, None]
