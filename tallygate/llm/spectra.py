"""Eigendecompositions of scatter matrices that grow by one vector at a time.

A spectrum is kept as the number of vectors, their mean, and the eigenvalues (rising) and eigenvectors (columns) of the
sum of their centred outer products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weights / (poles - x)) = 0, with one root above each of the rising poles.

    Returns the roots and the matrix of ``poles[j] - root[i]``.  A root is kept as its distance from the nearer of
    the two poles around it, so that no difference loses its digits.  Each step fits a function with
    these two poles; where that leaves the bracket, the bracket is halved.
    """
    k = len(poles)
    width = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(1)
    upper = (middle < 0) & (np.arange(k) < k - 1)
    origin = poles[np.arange(k) + upper]
    gaps = poles - origin[:, None]
    low = np.where(upper, -width / 2, 0.0)
    high = np.where(upper, 0.0, width / 2)
    high[-1] = width[-1]
    below, x = np.tri(k), (low + high) / 2
    for _ in range(100):
        inverse = 1 / (gaps - x[:, None])
        total, lower = inverse @ weights, (inverse * below) @ weights
        value = 1 + total
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        a0, a1 = np.where(upper, -width, 0.0) - x, np.where(upper, 0.0, width) - x
        inverse *= inverse
        slope, s0 = inverse @ weights, (inverse * below) @ weights
        s1 = slope - s0
        b, c = (a0 + a1) * value - a0 * a1 * slope, value - a0 * s0 - a1 * s1
        root = np.sqrt(np.maximum(b * b - 4 * a0 * a1 * value * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            next_x = x + np.where(b <= 0, (b - root) / (2 * c), 2 * a0 * a1 * value / (b + root))
        settled = np.abs(value) <= k * EPS * (1 + total - 2 * lower)
        settled |= np.abs(next_x - x) <= 8 * EPS * np.abs(x)
        if settled.all():
            break
        x = np.where(settled, x, np.where((next_x > low) & (next_x < high), next_x, (low + high) / 2))
    return origin + x, gaps - x[:, None]


@dataclass
class Spectrum:
    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0.0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def _rank_one(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself."""
        z = v @ self.vectors
        tiny = 8 * EPS * max(self.values[-1], z @ z)
        if not tiny:
            return
        # Deflation: of equal eigenvalues only the last keeps a share of v, and what is hardly touched stays.
        for i in np.flatnonzero(np.diff(self.values) <= tiny):
            if z[i]:
                length = np.hypot(z[i], z[i + 1])
                c, s = z[i + 1] / length, z[i] / length
                self.vectors[:, i : i + 2] = self.vectors[:, i : i + 2] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, length
        live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
        if not len(live):
            return
        poles = self.values[live]
        roots, left = secular_roots(poles, z[live] ** 2)
        # The vector for which these roots are exact makes the new eigenvectors orthogonal.
        gaps = poles - poles[:, None]
        np.fill_diagonal(gaps, 1.0)
        exact = np.sqrt(np.abs(np.prod(left.T / gaps, axis=1))) * np.sign(z[live])
        turn = exact[:, None] / left.T
        turn /= np.sqrt((turn**2).sum(0))
        self.vectors[:, live] = self.vectors[:, live] @ turn
        self.values[live] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector, centred on the mean so far."""
        away = x - self.mean
        self._rank_one(away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one of its axes at a time."""
        if not other.n:
            return
        for value, axis in zip(other.values, other.vectors.T):
            if value > 0:
                self._rank_one(axis * np.sqrt(value))
        away, n = other.mean - self.mean, self.n + other.n
        self._rank_one(away * np.sqrt(self.n * other.n / n))
        self.mean, self.n = self.mean + away * (other.n / n), n
