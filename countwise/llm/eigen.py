"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Counting sign changes of its Sturm
sequence tells how many eigenvalues lie below a value, so bisection finds just those that are
wanted. Inverse iteration then finds their vectors, and vectors of eigenvalues that lie close
together are kept orthogonal.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3  # eigenvalues closer than this share of the largest are one cluster
_TINY = 1e-290


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal q with q @ t @ q.T == matrix."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        if not v[1:].any():
            continue
        end = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= end
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = end
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each x."""
    count = np.zeros(len(x), int)
    ratio = np.ones(len(x))
    for d, e in zip(diagonal, np.append(0.0, off), strict=True):
        ratio = d - x - e * e / ratio
        ratio[np.abs(ratio) < _TINY] = -_TINY
        count += ratio < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0.0)) + np.abs(np.append(0.0, off))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max() + _TINY)
    below = n - 1 - np.arange(k)  # eigenvalues smaller than the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        under = count_below(diagonal, off, middle) <= below
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, x: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (t - x) z = b by elimination that swaps neighbouring rows."""
    n, after = len(b), np.append(off, [0.0, 0.0])
    rows, row, right = [], (diagonal[0] - x, after[0], 0.0), b[0]
    for i in range(n - 1):
        below, b_below = (off[i], diagonal[i + 1] - x, after[i + 1]), b[i + 1]
        if abs(below[0]) > abs(row[0]):
            row, below, right, b_below = below, row, b_below, right
        pivot = row[0] if abs(row[0]) > least else least
        factor = below[0] / pivot
        rows.append((pivot, row[1], row[2], right))
        row = (below[1] - factor * row[1], below[2] - factor * row[2], 0.0)
        right = b_below - factor * right
    rows.append((row[0] if abs(row[0]) > least else least, 0.0, 0.0, right))
    z = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot, one, two, right = rows[i]
        z[i] = (right - one * z[i + 1] - two * z[i + 2]) / pivot
    return z[:n]


def vectors_of(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix, one row for each value (falling)."""
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    start = np.random.default_rng(1)
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [found[j] for j in range(k) if values[j] - value <= CLUSTER * size]
        z = start.standard_normal(len(diagonal))
        for _ in range(5):
            z = _solve(diagonal, off, value, z / np.linalg.norm(z), np.finfo(float).eps * size)
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z -= (z @ other) * other
            z /= np.linalg.norm(z)
        found.append(z)
    return np.array(found).reshape(len(values), len(diagonal))


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues (all, if there are fewer), falling, and their unit vectors
    as rows."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(min(k, len(matrix))), np.eye(len(matrix))[:k]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest_values(diagonal, off, min(k, len(matrix)))
    return values * scale, vectors_of(diagonal, off, values) @ q.T
