"""Leading eigenvalues and eigenvectors of one symmetric matrix.

Householder reflections bring the matrix to tridiagonal form, bisection on
Sturm counts finds each wanted eigenvalue on its own, and inverse iteration
gives its vector.  Vectors of close eigenvalues are kept orthogonal to each
other, as inverse iteration alone would let them run together.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this part of the largest count as one cluster.
CLUSTER = 1e-3
# A smaller pivot is rounding error; it is replaced by this one.
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that lead back to the given matrix."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        reach = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= reach
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = p - (p @ v) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = reach
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.append(0.0, off)):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < EPS, -EPS, pivot)
        below += pivot < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each by halving an interval until it cannot shrink."""
    around = np.append(np.abs(off), 0.0) + np.append(0.0, np.abs(off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; a zero pivot becomes a tiny one."""
    n = len(diagonal)
    upper, b = np.zeros((n, 3)), right.astype(float).tolist()
    row = (diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0)
    for i in range(n - 1):
        below = (off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0)
        if abs(below[0]) > abs(row[0]):
            row, below, b[i], b[i + 1] = below, row, b[i + 1], b[i]
        pivot = row[0] if abs(row[0]) > EPS else EPS
        factor = below[0] / pivot
        upper[i] = pivot, row[1], row[2]
        row = (below[1] - factor * row[1], below[2] - factor * row[2], 0.0)
        b[i + 1] -= factor * b[i]
    upper[n - 1] = (row[0] if abs(row[0]) > EPS else EPS), 0.0, 0.0
    x = [0.0] * (n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (b[i] - upper[i, 1] * x[i + 1] - upper[i, 2] * x[i + 2]) / upper[i, 0]
    return np.array(x[:n])


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    k = min(k, len(matrix))
    if not k:
        return np.zeros(0), np.zeros((0, len(matrix)))
    scale = np.abs(matrix).max() or 1.0  # what follows takes numbers near 1 for granted
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = largest_values(diagonal, off, k)
    rng = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    for i, value in enumerate(values):
        close = vectors[:i][values[:i] - value <= CLUSTER * abs(values[0])]
        x = rng.normal(size=len(matrix))
        for _ in range(5):
            x /= np.abs(x).max()
            x = solve_shifted(diagonal, off, value, x)
            for _ in range(2):
                x -= close.T @ (close @ x)
            x /= np.linalg.norm(x)
        vectors[i] = x
    for k, v in reversed(list(enumerate(reflections))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values * scale, vectors
