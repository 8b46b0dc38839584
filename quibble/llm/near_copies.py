"""Near-duplicate documents by fast similarity sketching.

Documents are compared as sets of word shingles; two are linked when their
sets are similar enough, and a group of documents joined by links keeps one.

1.  Each text gives the hashes of its distinct shingles, a fingerprint of that
    set, and a sketch.  The sketch is filled in rounds: each round throws every
    shingle into one of the places, and a place keeps the lowest value of the
    first round that reached it.  Rounds from the middle on aim at one place
    each, so every place fills whatever the size of the set.  Two sketches
    agree in a place with the probability of the sets' similarity.
2.  Documents with equal sets count as one from here on.  Sketches are cut
    into bands; sets that agree in a whole band share a bucket.  The number of
    places per band follows from the similarity asked for, so that a pair at
    that similarity misses every bucket less than once in 10,000 times.
    Buckets with the same members are kept once.
3.  Within each bucket all sets are compared exactly, on their whole shingle
    sets.  A large bucket is cut into blocks and each pair of blocks is a unit
    of work of bounded size.  Of the links found, a unit returns a spanning
    forest: never all pairs, yet nothing that would change a group is lost.
4.  Groups are the connected components of those links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import WordHasher, mix, seeds, text_slices, weighted
from quibble.operators.components import component_labels
from quibble.operators.staging import Staging

PLACES = 256  # of a sketch; a power of two
MISSED = 1e-4  # how often a pair at the limit may share no bucket
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
PACK_SHINGLES = 2_000_000
CELLS = 4_000_000  # of the membership matrix that is held at once


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """For each row its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than ASCII white space, with A-Z lower
    case; a text shorter than ``shingle_words`` is one shingle.  Texts are
    linked when 100 * shared >= ``percent`` * union of their shingles.
    ``component_id`` is the smallest id that links lead to, the row's own
    included, and ``kept`` marks rows that carry that id.

    Empty texts, and texts that are NULL or hold only white space, have no
    shingles and link with nothing.  A row without an id links with nothing,
    has no ``component_id`` and is kept.  Repeated rows are all returned."""
    staging = Staging(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows_per_band = band_rows(percent / 100)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sketch_batches(batches, shingle_words, rows_per_band)

    rows = staging.write(
        texts.mapInArrow(sketched, f"id {id_type}, n_shingles long, set_key binary, bands array<bigint>")
    )
    sets = staging.write(
        rows.where("n_shingles > 0 and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    members = staging.write(_candidates(sets))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _shingle_batches(batches, shingle_words)

    wanted = members.join(sets, "set_key").select(F.col("first_id").alias("id")).distinct()
    shingles = (
        texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
        .mapInArrow(shingled, "set_key binary, shingles binary")
        .groupBy("set_key")
        .agg(F.first("shingles").alias("shingles"))
    )
    total = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    packs = total // PACK_SHINGLES + 1

    def compared(pack: pd.DataFrame) -> pd.DataFrame:
        return _links_of_units(pack, percent)

    links = (
        members.join(shingles, "set_key")
        .withColumn("pack", F.pmod(F.xxhash64("unit"), F.lit(packs)))
        .groupBy("pack")
        .applyInPandas(compared, "a binary, b binary")
    )
    groups = component_labels(staging.write(links)).withColumnRenamed("node", "set_key")
    named = staging.write(sets.select("set_key", "first_id").join(groups, "set_key", "left"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("first_id").alias("lowest"))
    component = staging.write(
        named.join(lowest, "component", "left").select("set_key", F.coalesce("lowest", "first_id").alias("component_id"))
    )
    grouped = rows.where("id is not null").join(component, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
    without_id = rows.where("id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(without_id).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def band_rows(similarity: float) -> int:
    """The most places per band at which a pair of this similarity still
    shares a bucket often enough."""
    fits = [r for r in range(1, PLACES + 1) if (1 - similarity**r) ** (PLACES // r) <= MISSED]
    return max(fits, default=1)


def _candidates(sets: DataFrame) -> DataFrame:
    """(unit, set_key, block, size): the sets that each unit of comparison takes."""
    placed = sets.select("set_key", "size", F.posexplode("bands").alias("band", "value"))
    shared = (
        placed.groupBy("band", "value")
        .agg(
            F.count(F.lit(1)).alias("sets"),
            F.sum("size").alias("shingles"),
            F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).alias("who"),
        )
        .where("sets > 1")
        .groupBy("sets", "shingles", "who")
        .agg(F.min(F.struct("band", "value")).alias("bucket"))
        .select(
            "bucket.*",
            F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"),
        )
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    return (
        placed.join(shared, ["band", "value"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.xxhash64("band", "value", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
            "set_key",
            F.when(F.col("blocks") > 1, F.col("block")).alias("block"),
            "size",
        )
    )


class _Shingler:
    def __init__(self, width: int):
        self._width = width
        self._words = WordHasher()
        self._weights = seeds(width, 9000) | np.uint64(1)

    def sets(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingle hashes of each text, one after another, and
        the bounds of the texts in them."""
        words, first = self._words.words(data, bounds)
        counts = np.diff(first)
        width = self._width
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        limits = np.concatenate(([0], sizes.cumsum()))
        at = np.repeat(first[:-1] - limits[:-1], sizes) + np.arange(limits[-1])
        length = np.repeat(np.minimum(counts, width), sizes)
        padded = np.concatenate((words, np.zeros(width, np.uint64)))
        hashes = length.astype(np.uint64)
        for k in range(width):
            hashes += np.where(k < length, padded[at + k] * self._weights[k], np.uint64(0))
        hashes = mix(hashes)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[limits[:-1][sizes > 0]] = True
        return hashes[new], np.concatenate(([0], new.cumsum()))[limits]


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 16-byte fingerprint of each set."""
    sums = [np.concatenate(([np.uint64(0)], mix(hashes ^ s).cumsum(dtype=np.uint64))) for s in seeds(2, 7000)]
    keys = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
    flat = pa.py_buffer(np.ascontiguousarray(keys).tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(keys), [None, flat]).cast(pa.binary())


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketch of each set, a row of ``PLACES`` numbers; empty sets get
    none filled."""
    sizes = np.diff(bounds)
    filled = np.full(len(sizes) * PLACES, np.iinfo(np.uint64).max, np.uint64)
    rows = np.repeat(np.arange(len(sizes)) * PLACES, sizes)
    open_rows = sizes > 0
    for turn, seed in enumerate(seeds(2 * PLACES, 3000)):
        thrown = mix(hashes ^ seed)
        place = (thrown % np.uint64(PLACES)).astype(np.int64) if turn < PLACES else turn - PLACES
        np.minimum.at(filled, rows + place, (thrown >> np.uint64(16)) | np.uint64(turn << 48))
        still = open_rows.copy()
        which = np.flatnonzero(open_rows)
        still[which] = (filled.reshape(-1, PLACES)[which] == np.iinfo(np.uint64).max).any(axis=1)
        if not still.any():
            break
        if still.sum() < len(which):
            keep = still[rows // PLACES]
            hashes, rows = hashes[keep], rows[keep]
            open_rows = still
    return filled.reshape(-1, PLACES)


def _sketch_batches(batches: Iterator[pa.RecordBatch], width: int, band: int) -> Iterator[pa.RecordBatch]:
    shingler = _Shingler(width)
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            hashes, limits = shingler.sets(data, bounds)
            made = sketches(hashes, limits)
            bands = PLACES // band
            values = weighted(made[:, : bands * band].reshape(-1, band)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array(np.diff(limits)),
                    _set_keys(hashes, limits),
                    pa.ListArray.from_arrays(np.arange(0, len(values) + 1, bands, np.int32), pa.array(values)),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )


def _shingle_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shingler = _Shingler(width)
    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column(1)):
            hashes, limits = shingler.sets(data, bounds)
            stored = [hashes[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
            yield pa.RecordBatch.from_arrays(
                [_set_keys(hashes, limits), pa.array(stored, pa.binary())], ["set_key", "shingles"]
            )


def _links_of_units(pack: pd.DataFrame, percent: int) -> pd.DataFrame:
    found = [pd.DataFrame({"a": [], "b": []}, dtype=object)]
    for _, unit in pack.groupby("unit", sort=False):
        keys = unit["set_key"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in unit["shingles"]]
        root = forest(similar(sets, percent))
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            found.append(pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]}))
    return pd.concat(found)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are linked, as a square matrix."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    column = new.cumsum() - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)))
    width = max(1, CELLS // len(sets))
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sets), int(column[b - 1]) - at + 1), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        shared += held @ held.T
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its component."""
    root = np.arange(len(linked))
    while True:
        lower = np.where(linked, root[None, :], len(root)).min(axis=1)
        lower = np.minimum(lower, root)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
