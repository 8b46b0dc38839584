"""Lists of different lengths in flat arrays, so that a batch of texts takes a
few numpy calls instead of one small array for each word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Ragged(NamedTuple):
    """Lists of numbers, each a stretch of one long array."""

    values: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        """The lists of some rows, one after the other."""
        counts = self.counts[rows]
        starts = counts.cumsum() - counts
        total = int(counts.sum())
        return Ragged(self.values[np.repeat(self.starts[rows] - starts, counts) + np.arange(total)], starts, counts)

    def joined(self, lengths: list[int]) -> Ragged:
        """Neighbouring lists made one: ``lengths`` of them at a time."""
        upto = np.concatenate(([0], self.counts.cumsum()))
        limits = upto[np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))]
        return Ragged(self.values, limits[:-1], np.diff(limits))

    def followed_by(self, more: Ragged) -> Ragged:
        """These lists and then ``more``."""
        return Ragged(
            np.concatenate([self.values, more.values]),
            np.concatenate([self.starts, more.starts + len(self.values)]),
            np.concatenate([self.counts, more.counts]),
        )

    @classmethod
    def none(cls, dtype: type) -> Ragged:
        return cls(np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64))


def numbered(keys: Iterable[str], numbers: dict[str, int]) -> np.ndarray:
    """The number of each key."""
    return np.fromiter(map(numbers.__getitem__, keys), np.int64)
