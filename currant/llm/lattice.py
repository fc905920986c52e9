"""The E8 lattice as a vector quantiser: the nearest lattice point of 8 numbers, and its nearest neighbours."""

from __future__ import annotations

import functools
import itertools

import numpy as np


@functools.cache
def roots() -> np.ndarray:
    """The 240 shortest steps from one lattice point to another, doubled so that all are whole numbers."""
    pairs = [[sign_i * 2 * (k == i) + sign_j * 2 * (k == j) for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for sign_i in (1, -1) for sign_j in (1, -1)]
    halves = [signs for signs in itertools.product((1, -1), repeat=8) if np.prod(signs) == 1]
    return np.array(pairs + halves, np.int64)


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum, for every row."""
    whole = np.rint(points)
    odd = np.flatnonzero(whole.sum(1) % 2)
    error = points[odd] - whole[odd]
    worst = np.abs(error).argmax(1)
    whole[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return whole


def nearest(points: np.ndarray) -> np.ndarray:
    """The lattice point nearest to every row of 8 numbers, doubled: all whole or all half, with an even sum."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def neighbours(points: np.ndarray, cells: np.ndarray, count: int) -> np.ndarray:
    """For every row the ``count`` lattice points next to its own cell that are nearest to it, doubled: rows x count x 8."""
    towards = (points - cells / 2) @ roots().T
    best = np.argpartition(-towards, count, axis=1)[:, :count]
    return cells[:, None, :] + roots()[best]
