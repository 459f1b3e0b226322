"""Keeping the eigenvalues and eigenvectors of a sum of outer products up to
date while rows are added to it one by one."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_MOST_STEPS = 100


def nothing(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues and eigenvectors of a sum without rows."""
    return np.zeros(dims), np.eye(dims)


def roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of the secular equation ``1 + sum(weights / (poles - x)) = 0``.

    Poles rise and differ, weights are positive, so one root follows each pole.
    Returns the roots and, for each root (row), its distance from every pole.
    A root is searched for as a distance from the nearer of the poles around
    it, which keeps all distances exact to the last digits.
    """
    n = len(poles)
    nth = np.arange(n)
    gap = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - poles[:, None] - gap[:, None] / 2)).sum(1)
    from_left = (middle >= 0) | (nth == n - 1)
    origin = np.where(from_left, nth, np.minimum(nth + 1, n - 1))
    from_origin = poles - poles[origin][:, None]
    low = np.where(from_left, 0, -gap / 2)
    high = np.where(from_left, np.where(nth == n - 1, gap, gap / 2), 0)
    edge = np.where(from_left, gap, 0)
    before = nth[:, None] >= nth
    x = (low + high) / 2
    for _ in range(_MOST_STEPS):
        distance = from_origin - x[:, None]
        terms = weights / distance
        value = 1 + terms.sum(1)
        slopes = terms / distance
        left = (slopes * before).sum(1)
        right = slopes.sum(1) - left
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # A fraction with one pole on either side that has the same value and slopes here.
        a, b = distance[nth, nth], edge - x
        c = value - a * left - b * right
        p, q = (a + b) * value - a * b * (left + right), a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - x) <= 2 * _EPS * np.abs(new)) | (np.abs(value) <= _EPS * (1 + np.abs(terms).sum(1)))
        x = np.where(done, x, new)
        if done.all():
            break
    return poles[origin] + x, from_origin - x[:, None]


def with_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues (rising) and eigenvectors (columns) once the outer
    product of ``row`` with itself is added."""
    z = row @ vectors
    length = float(z @ z)
    least = 8 * _EPS * max(values[-1], length)
    if length <= least:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues only one needs to move, and so do none that the row doesn't touch.
    for i in np.flatnonzero(np.diff(values) <= least):
        if r := np.hypot(z[i], z[i + 1]):
            c, s = z[i + 1] / r, z[i] / r
            pair = vectors[:, i:i + 2] @ np.array([[c, s], [-s, c]])
            vectors[:, i:i + 2], z[i], z[i + 1] = pair, 0, r
    moves = np.flatnonzero(np.abs(z) * np.sqrt(length) > least)
    poles, z = values[moves], z[moves]
    found, distance = roots(poles, z * z)
    # The row whose exact roots these are: with it, the eigenvectors are orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    z = np.copysign(np.sqrt(np.abs(np.prod(distance / apart, axis=0))), z)
    turn = (z / distance).T
    vectors[:, moves] = vectors[:, moves] @ (turn / np.sqrt((turn * turn).sum(0)))
    values = values.copy()
    values[moves] = found
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def with_rows(values: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for row in rows:
        values, vectors = with_row(values, vectors, row)
    return values, vectors
