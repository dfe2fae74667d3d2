"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. Sturm counts say how many of its eigenvalues lie below a
value, so that bisection finds the leading ones. Inverse iteration gives their vectors; those of eigenvalues that lie
close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues nearer to each other than this share of the largest one are one cluster.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the reflections' vectors as rows; `matrix` equals Q T Q' for their product Q."""
    a = np.array(matrix, float)
    n = len(a)
    mirrors = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        v = mirrors[k, k + 1 :] = x / length
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of `at`."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    squares = np.concatenate([[0.0], off**2])
    pivot, below = np.ones_like(at), np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    around = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    n = len(diagonal)
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    wanted = n - np.arange(count)  # the i-th largest is the least value with this many eigenvalues at or below it
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        enough = count_below(diagonal, off, middle) >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; a pivot of zero is replaced by a tiny one."""
    n = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    rows = []  # each eliminated row's pivot and the two entries right of it
    x = right.astype(float).tolist()
    d, e = (diagonal - shift).tolist(), [*off.tolist(), 0.0]
    row = (d[0], e[0], 0.0)
    for i in range(n - 1):
        below = (e[i], d[i + 1], e[i + 1])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if row[0] == 0:
            row = (tiny, *row[1:])
        factor = below[0] / row[0]
        rows.append(row)
        x[i + 1] -= factor * x[i]
        row = (below[1] - factor * row[1], below[2] - factor * row[2], 0.0)
    rows.append((row[0] if abs(row[0]) > tiny else tiny, 0.0, 0.0))
    x += [0.0, 0.0]
    for i in range(n - 1, -1, -1):
        pivot, second, third = rows[i]
        x[i] = (x[i] - second * x[i + 1] - third * x[i + 2]) / pivot
    return np.array(x[:n])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, largest first, and their unit eigenvectors as rows."""
    n = len(matrix)
    count = min(count, n)
    scale = np.abs(matrix).max(initial=0)
    if count == 0 or scale == 0:
        return np.zeros(count), np.eye(n)[:count]
    diagonal, off, mirrors = tridiagonalise(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    size = max(abs(values[0]), abs(values[-1]))
    random = np.random.default_rng(0)
    vectors = np.zeros((count, n))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * size:
            first = i
        # Equal eigenvalues need different shifts, or every start would lead to the same vector.
        shift = value - (i - first) * 4 * EPS * size
        x = random.standard_normal(n)
        for _ in range(5):
            x = solve_shifted(diagonal, off, shift, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
            x /= np.linalg.norm(x)
        vectors[i] = x
    for mirror in mirrors[::-1]:
        vectors -= 2 * np.outer(vectors @ mirror, mirror)
    return values * scale, vectors
