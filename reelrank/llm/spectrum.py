"""Eigenvalues and eigenvectors of a scatter matrix, kept up to date as vectors arrive.

The scatter of vectors about their mean changes by one product v v' for every
direction v that comes in.  The new eigenvalues are the roots of the secular
equation 1 + sum(z_j^2 / (d_j - x)) = 0, with z the direction in terms of the
old eigenvectors; one root lies between each two neighbours of the old values d.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
MOST_STEPS = 60


def _roots(d: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of the secular equation for rising d and positive weights.

    Returns them as differences root_i - d_j (a matrix), which stay exact
    where a root lies close to an old value, and as plain numbers.
    """
    size, last = len(d), len(d) - 1
    ends = np.append(d[1:], d[-1] + weights.sum())
    gaps = ends - d
    at_middle = 1 + (weights / (d - (d + gaps / 2)[:, None])).sum(axis=1)
    from_left = at_middle >= 0
    from_left[last] = True
    origin = np.where(from_left, d, ends)
    away = d - origin[:, None]                      # d_j - origin_i
    low = np.where(from_left, 0.0, -gaps / 2)
    high = np.where(from_left, gaps / 2, 0.0)
    high[last] = gaps[last]
    left, right = d - origin, ends - origin
    upto = np.tri(size, dtype=bool)
    at = (low + high) / 2
    for _ in range(MOST_STEPS):
        delta = away - at[:, None]
        terms = weights / delta
        slopes = terms / delta
        value, slope = 1 + terms.sum(axis=1), slopes.sum(axis=1)
        below = value < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
        found = np.abs(value) <= size * EPS * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        # Two poles that match value and slope here; their root is the next guess.
        to_left, to_right = left - at, right - at
        slope_left = np.where(upto, slopes, 0.0).sum(axis=1)
        c = value - to_left * slope_left - to_right * (slope - slope_left)
        a = (to_left + to_right) * value - to_left * to_right * slope
        b = to_left * to_right * value
        square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
        guess = at + step
        guess = np.where((guess > low) & (guess < high), guess, (low + high) / 2)
        at = np.where(found, at, guess)
    return at[:, None] - away, origin + at


def _gather_equal(d: np.ndarray, z: np.ndarray, vectors: np.ndarray, least: float) -> None:
    """Turn the eigenvectors of equal values so that only one of them meets the direction."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(d) > least) + 1, [len(d)]])
    for group in np.flatnonzero(np.diff(edges) > 1):
        start, end = edges[group], edges[group + 1]
        part = z[start:end]
        length = np.sqrt(part @ part)
        if length > 0:
            mirror = part.copy()
            mirror[-1] += length if mirror[-1] >= 0 else -length
            mirror /= np.sqrt(mirror @ mirror)
            block = vectors[:, start:end]
            block -= 2 * np.outer(block @ mirror, mirror)
            part -= 2 * (part @ mirror) * mirror
            part[:-1] = 0.0


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after direction direction' is added to the matrix."""
    z = direction @ vectors
    norm = z @ z
    if norm == 0:
        return values, vectors
    least = 8 * EPS * max(values[-1], norm)
    vectors = vectors.copy()
    _gather_equal(values, z, vectors, least)
    live = np.flatnonzero(np.abs(z) * np.sqrt(norm) > least)   # the others stay as they are
    if len(live):
        d = values[live]
        with np.errstate(all="ignore"):
            apart, roots = _roots(d, z[live] ** 2)
            # Weights for which these roots are exact keep the new vectors orthogonal.
            spans = d[:, None] - d
            spans[:-1] = np.where(np.tri(len(d) - 1, len(d), dtype=bool), spans[1:], spans[:-1])
            spans[-1] = 1.0
            exact = np.sqrt(np.abs(np.prod(apart / spans, axis=0)))
            turned = -np.copysign(exact, z[live]) / apart
            turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
        vectors[:, live] = vectors[:, live] @ turned.T
        values = values.copy()
        values[live] = roots
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of vectors; the scatter as rising eigenvalues with their vectors in columns."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, count: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``count`` vectors with this mean, whose scatter is the sum of the directions' products."""
        total = self.count + count
        apart = mean - self.mean
        for direction in [*directions, apart * np.sqrt(self.count * count / total)]:
            self.values, self.vectors = add_direction(self.values, self.vectors, direction)
        self.mean = self.mean + apart * (count / total)
        self.count = total

    def add_vectors(self, rows: np.ndarray) -> None:
        """Take in vectors; many are first reduced to as many directions as they have dimensions."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        if len(centred) > centred.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        self.add(len(rows), mean, centred)

    def add_spectrum(self, other: Spectrum) -> None:
        """Take in what another spectrum has seen, one of its eigenvectors after another."""
        if other.count:
            self.add(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
