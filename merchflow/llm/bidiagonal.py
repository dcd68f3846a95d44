"""Singular values and right singular vectors of a small square matrix, by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal, the differential quotient-difference algorithm with
shifts (dqds) finds the singular values to high relative accuracy, and a twisted factorisation of each
shifted matrix gives the vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector v and the number a for which (1 - 2 v v') x = a e1."""
    v, norm = x.copy(), float(np.linalg.norm(x))
    a = -norm if x[0] > 0 else norm
    v[0] -= a
    length = np.linalg.norm(v)
    return (v / length if length else v), a


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, superdiagonal, right`` with matrix = U B right' for an orthogonal U."""
    b = np.array(matrix, dtype=float)
    n = len(b)
    right = np.eye(n)
    for k in range(n):
        v, _ = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < n - 2:
            v, _ = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential qd step; the smallest pivot is negative if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i in range(len(e)):
        pivot = d + e[i]
        new_q.append(pivot)
        if pivot == 0:  # the matrix falls apart here
            new_e.append(0.0)
            d = q[i + 1] - shift
        else:
            ratio = q[i + 1] / pivot
            new_e.append(e[i] * ratio)
            d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in superdiagonal]
    found, passed = [], 0.0  # passed: sum of the shifts so far
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (passed + q[-1]) or e[-1] <= TINY:
            found.append(passed + max(q.pop(), 0.0))
            if e:
                e.pop()
            continue
        # the smaller eigenvalue of the last two rows, a little less, is a shift that seldom fails
        a, b, c = q[-2], e[-1], q[-1]
        half = (a + b + c) / 2
        shift = a * c / (half + max(half * half - a * c, 0.0) ** 0.5) if half else 0.0
        while True:
            new_q, new_e, least = _qd_step(q, e, shift)
            if least >= 0 or shift == 0:
                break
            shift = shift / 4 if shift > EPS * (passed + q[-1]) else 0.0
        q, e, passed = new_q, new_e, passed + shift
    return np.sort(found)[::-1]


class _Twisted:
    """B'B - value, factorised from both ends towards the row where they meet with the smallest pivot."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n, small = len(a), max(float(np.max(a**2)), TINY) * EPS**2

        def safe(x: float) -> float:
            return x if abs(x) > small else small

        s, p = np.empty(n), np.empty(n)
        self.down, self.up = np.empty(n), np.empty(n)
        s[0] = -value
        for i in range(n):
            self.down[i] = safe(s[i] + a[i] ** 2)
            if i < n - 1:
                s[i + 1] = b[i] ** 2 * s[i] / self.down[i] - value
        p[-1] = safe(a[-1] ** 2 - value)
        for i in range(n - 1, 0, -1):
            self.up[i] = safe(b[i - 1] ** 2 + p[i])
            p[i - 1] = safe(p[i] * a[i - 1] ** 2 / self.up[i] - value)
        pivots = s + p + value
        self.row = int(np.argmin(np.abs(pivots)))
        self.pivot = safe(pivots[self.row])
        self.lower = a[:-1] * b / self.down[:-1]
        self.upper = a[:-1] * b / self.up[1:]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        y, k, n = rhs.astype(float), self.row, len(rhs)
        for i in range(1, k + 1):
            y[i] -= self.lower[i - 1] * y[i - 1]
        for i in range(n - 2, k - 1, -1):
            y[i] -= self.upper[i] * y[i + 1]
        y[:k] /= self.down[:k]
        y[k + 1 :] /= self.up[k + 1 :]
        y[k] /= self.pivot
        for i in range(k - 1, -1, -1):
            y[i] -= self.lower[i] * y[i + 1]
        for i in range(k, n - 1):
            y[i + 1] -= self.upper[i] * y[i]
        return y / np.linalg.norm(y)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The squared singular values of ``matrix``, all of them, and the vectors of the first ``count`` as columns.

    Where values lie close together, a vector is made orthogonal to those before it and solved for again.
    """
    a, b, right = bidiagonalised(matrix)
    values = squared_singular_values(a, b)
    noise = np.random.default_rng(0)
    vectors = np.zeros((len(a), count))
    for j in range(count):
        factors = _Twisted(a, b, values[j])
        near = vectors[:, :j][:, np.abs(values[:j] - values[j]) <= 1e-3 * values[0]]
        vector = factors.solve(np.eye(len(a))[factors.row])
        for _ in range(4 if near.shape[1] else 0):
            rest = vector - near @ (near.T @ vector)
            if np.linalg.norm(rest) < 1e-3:
                rest = noise.standard_normal(len(a))
                rest -= near @ (near.T @ rest)
            vector = factors.solve(rest)
        vector -= near @ (near.T @ vector)
        vectors[:, j] = vector / np.linalg.norm(vector)
    return values, right @ vectors
