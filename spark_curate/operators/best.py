"""The best hits so far of many questions, kept by one task while it reads its part of a collection."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Executors run this module's code without importing the package: it is pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARGIN = 1e-6  # scores are compared after rounding to 6 decimals


def reaching(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that is not below its row's ``least``; most rows are dismissed by their maximum."""
    rows = np.flatnonzero(scores.max(axis=1, initial=-np.inf) >= least)
    row, column = np.divmod(np.flatnonzero(scores[rows] >= least[rows, None]), max(scores.shape[1], 1))
    return rows[row], column


class Best:
    """The ``k`` best chunks so far of each question in a block: by score rounded to 6 decimals, ties by place."""

    def __init__(self, questions: int, k: int):
        self.scores = np.full((questions, k), -np.inf)
        self.chunks = np.full((questions, k), -1)
        self.places = np.full((questions, k), np.iinfo(np.int64).max)

    def to_beat(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """What a chunk must reach that comes after all others. A tie is not enough for it."""
        return self.scores[rows, -1].round(6) + MARGIN / 2 - 1e-11

    def may_change(self, most: np.ndarray, earliest: int) -> np.ndarray:
        """The questions that chunks scoring ``most`` at best may matter to, if the first of them has place ``earliest``."""
        to_beat = self.to_beat()
        return np.flatnonzero((most >= to_beat) | ((most >= to_beat - MARGIN) & (earliest < self.places[:, -1])))

    def add(self, rows: np.ndarray, scores: np.ndarray, first: int, places: np.ndarray | None = None) -> None:
        """Offer the chunks from number ``first`` on to the questions ``rows``; their places are their numbers by default."""
        numbers = np.arange(first, first + scores.shape[1])
        places = numbers if places is None else places
        row, chunk = reaching(scores, self.to_beat(rows) - MARGIN)
        self.add_pairs(rows[row], scores[row, chunk], numbers[chunk], places[chunk])

    def add_pairs(self, rows: np.ndarray, scores: np.ndarray, chunks: np.ndarray, places: np.ndarray) -> None:
        """Offer one chunk to each of the questions ``rows``, which may repeat, where it is better than the last of the best."""
        to_beat = self.to_beat(rows)
        better = (scores >= to_beat) | ((scores >= to_beat - MARGIN) & (places < self.places[rows, -1]))
        self.offer(rows[better], scores[better], chunks[better], places[better])

    def offer(self, rows: np.ndarray, scores: np.ndarray, chunks: np.ndarray, places: np.ndarray) -> None:
        """Offer one chunk to each of the questions ``rows``, which may repeat."""
        if not len(rows):
            return
        k = self.scores.shape[1]
        asked, row = np.unique(rows, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(asked)), k), row])
        scores, chunks, places = (np.concatenate([held[asked].ravel(), new]) for held, new in (
            (self.scores, scores), (self.chunks, chunks), (self.places, places)))
        order = np.lexsort((places, -scores.round(6), row))
        starts = np.searchsorted(row[order], np.arange(len(asked)))
        top = order[starts[:, None] + np.arange(k)]
        self.scores[asked], self.chunks[asked], self.places[asked] = scores[top], chunks[top], places[top]


def slices(batches, rows: int):
    """Cut Arrow batches into pieces of at most ``rows``, small ones first, while most rows are still among the best so far."""
    size = min(rows, 16)
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            yield batch.slice(start, size)
            start += size
            size = min(rows, size * 2)
