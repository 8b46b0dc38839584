"""Hashing of text inside Arrow batches, a whole batch per numpy call."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from quibble.session import prepare

# Text that a task takes at once; bounds its batches.
SLICE_BYTES = 4 << 20
# Text whose words are hashed at once; bounds arrays of 8 bytes for each of its
# bytes, and the tables that a worker process keeps.
BLOCK_BYTES = 1 << 19

_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    np.uint64,
)


def prepare_texts(spark: SparkSession) -> SparkSession:
    """Session settings for jobs that hand whole texts to Python: batches are
    bounded by bytes, since texts differ a thousandfold in length."""
    prepare(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))
    return spark


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random numbers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _ODD[0])


def weighted(values: np.ndarray) -> np.ndarray:
    """One number for each row of hashes; their order counts."""
    width = values.shape[1]
    return mix((values * (seeds(width, 1000) | np.uint64(1))).sum(axis=1, dtype=np.uint64))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds within the bytes) of slices of a
    string column that hold about ``size`` bytes each, or one longer text.  A
    NULL counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


class WordHasher:
    """Hashes of the words of a slice of texts.

    Words are runs of bytes other than ASCII white space, with A-Z taken as
    a-z.  A word's hash is a polynomial over its bytes, read from running sums,
    so the cost doesn't depend on the number of words."""

    def __init__(self):
        codes = np.arange(256)
        codes[65:91] += 32
        self._value = seeds(256, 5000)[codes]
        self._space = np.isin(codes, [9, 10, 11, 12, 13, 32])
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        base = int(_ODD[1])
        self._power = np.concatenate(([np.uint64(1)], np.full(size, base, np.uint64))).cumprod(dtype=np.uint64)
        self._back = np.concatenate(
            ([np.uint64(1)], np.full(size, pow(base, -1, 1 << 64), np.uint64))
        ).cumprod(dtype=np.uint64)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and for each text the index of its first word
        (with the total at the end).  Texts of any length are hashed in blocks
        that end where a word does."""
        hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        first = 0
        while first < len(data):
            end = self._block_end(data, bounds, first)
            inside = bounds[np.searchsorted(bounds, first, "left") : np.searchsorted(bounds, end, "right")] - first
            found, at = self._hash_block(data[first:end], inside)
            hashes.append(found)
            starts.append(at + first)
            first = end
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)

    def _block_end(self, data: np.ndarray, bounds: np.ndarray, first: int) -> int:
        """The first place after a block's length where no word goes on: white
        space or the end of a text."""
        text_end = int(bounds[min(np.searchsorted(bounds, first + BLOCK_BYTES, "left"), len(bounds) - 1)])
        for start in range(first + BLOCK_BYTES, text_end, BLOCK_BYTES):
            spaces = self._space[data[start : min(start + BLOCK_BYTES, text_end)]]
            if spaces.any():
                return start + int(spaces.argmax())
        return text_end

    def _hash_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self._power):
            self._grow(2 * len(data))
        first_byte = np.zeros(len(data) + 1, bool)
        first_byte[bounds] = True
        inside = ~self._space[data]
        starts = np.flatnonzero(inside & (first_byte[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (first_byte[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        sums = np.concatenate(([np.uint64(0)], (self._value[data] * self._power[: len(data)]).cumsum(dtype=np.uint64)))
        return mix((sums[ends] - sums[starts]) * self._back[starts]), starts
