"""Short lists of the best-scoring rows, kept in numpy arrays inside Spark tasks."""

from __future__ import annotations

import numpy as np


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def ranked(item: np.ndarray, score: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by item, falling score and row id, and each one's place within its item."""
    order = np.lexsort((row, -score, item))
    first = run_starts(item[order])
    return order, np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))


class Shortlists:
    """The ``k`` best rows so far of each item; equal scores stand by row id."""

    def __init__(self, items: int, k: int, floor: int = -(2**63)):
        self.k, self.item, self.score, self.row = k, *(np.zeros(0, np.int64) for _ in range(3))
        #: What a row must beat: the last score and id of a full list, or else ``floor``.
        self.last_score, self.last_row = np.full(items, floor, np.int64), np.full(items, -(2**63), np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        item, score, row = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.row, row)))
        order, place = ranked(item, score, row)
        order, place = order[place < self.k], place[place < self.k]
        self.item, self.score, self.row = item[order], score[order], row[order]
        full = place == self.k - 1
        self.last_score[self.item[full]], self.last_row[self.item[full]] = self.score[full], self.row[full]

    def welcome(self, item: np.ndarray, score: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Whether a row of this score, and of this id or a later one, could still enter the list."""
        return (score > self.last_score[item]) | ((score == self.last_score[item]) & (row <= self.last_row[item]))
