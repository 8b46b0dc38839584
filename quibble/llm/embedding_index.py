"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has its own codebook; a pair of codes is a cell of the
product grid, and every vector lies in one.  From a vector, cells are visited in
multi-sequence order: its distances to the codes of each half are sorted, and a
heap walks both lists together, so the nearest cell always comes next and no
distance to the whole grid is taken.  The walk ends at cells that are farther than
the vector's own by more than a fixed reach.  The reach is measured: sampled
vectors are compared with all rows, and it is wide enough to find the target share
of their links.

Vectors of a cell are compared with those that visit it by their exact cosine,
in blocks of bounded size however many share the cell.  A block returns counts
and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quibble.llm.near_copies import forest
from quibble.operators.components import component_labels
from quibble.operators.joins import size_checked_broadcast
from quibble.operators.staging import Staging

SAMPLE = 8192  # vectors that the codebooks are fitted on
ASKED = 2048  # of them are compared with all rows to measure recall
CELL_VECTORS = 200  # wanted in a cell on average
MOST_CODES = SAMPLE // 4
TARGET_RECALL = 0.999
STEP = 1e-3  # the reach is measured in steps of this size
BLOCK = 2048


def nearest_first(first: list[float], second: list[float], reach: float) -> Iterator[tuple[int, int]]:
    """Places (i, j) in the order of ``first[i] + second[j]``, as far as this is
    at most ``reach``.  Both lists ascend."""
    heap = [(first[0] + second[0], 0, 0)]
    while heap and heap[0][0] <= reach:
        _, i, j = heappop(heap)
        yield i, j
        if j + 1 < len(second):
            heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (first[i + 1] + second[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much farther than its own cell a vector
    looks, in squared distance."""

    codes: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def detours(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each half, the squared distance of each vector to each code beyond
        that to its nearest one."""
        half = self.codes[0].shape[1]
        distances = [(c**2).sum(1) - 2 * x @ c.T for x, c in zip((vectors[:, :half], vectors[:, half:]), self.codes)]
        return tuple(d - d.min(axis=1, keepdims=True) for d in distances)

    def visited(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, its own first."""
        detours = self.detours(vectors)
        orders = [d.argsort(axis=1, kind="stable") for d in detours]
        near = [(d <= self.reach).sum(axis=1) for d in detours]
        width = len(self.codes[1])
        cells = []
        for k in range(len(vectors)):
            codes = [order[k, : n[k]] for order, n in zip(orders, near)]
            lists = [d[k, of].tolist() for d, of in zip(detours, codes)]
            cells.append([int(codes[0][i]) * width + int(codes[1][j]) for i, j in nearest_first(*lists, self.reach)])
        return cells


def _codebook(points: np.ndarray, size: int, turns: int = 12) -> np.ndarray:
    rng = np.random.default_rng(1)
    codes = points[rng.choice(len(points), size, replace=False)]
    for _ in range(turns):
        own = ((codes**2).sum(1)[None, :] - 2 * points @ codes.T).argmin(1)
        counts = np.bincount(own, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, own, points)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def fit_codes(sample: np.ndarray, rows: int, cell_vectors: int = CELL_VECTORS) -> MultiIndex:
    """Codebooks for ``rows`` unit vectors like those of the sample."""
    size = int(np.clip(np.sqrt(rows / cell_vectors), 1, min(MOST_CODES, len(sample))))
    half = sample.shape[1] // 2
    return MultiIndex((_codebook(sample[:, :half], size), _codebook(sample[:, half:], size)))


def _steps_between(index: MultiIndex, asked: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Reach, in steps, with which each asked vector visits the cell of each other."""
    costs = [d[:, o.argmin(axis=1)] for d, o in zip(index.detours(asked), index.detours(others))]
    return np.ceil((costs[0] + costs[1]) / STEP).astype(np.int64)


def _made_neighbours(sample: np.ndarray, asked: np.ndarray, limit: float) -> np.ndarray:
    """A neighbour exactly at the limit for each asked vector, in a direction in
    which vectors of the sample differ."""
    rng = np.random.default_rng(2)
    aside = sample[rng.integers(len(sample), size=len(asked))] - sample[rng.integers(len(sample), size=len(asked))]
    aside -= (aside * asked).sum(1, keepdims=True) * asked
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return limit * asked + np.sqrt(1 - limit**2) * aside


def with_measured_reach(index: MultiIndex, classes: DataFrame, sample: np.ndarray, limit: float) -> MultiIndex:
    """``index`` with the reach that finds ``TARGET_RECALL`` of the links.

    The first ``ASKED`` vectors of the sample are compared with all rows.  Each
    that has links counts the same, however many it has.  Made neighbours at the
    limit count as one vector more, and decide alone where no link is seen."""
    asked = sample[:ASKED]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                units = np.array([np.frombuffer(x.as_py()) for x in batch.column(0).slice(at, 512)])
                who, whom = np.nonzero(asked @ units.T >= limit)
                differ = (asked[who] != units[whom]).any(axis=1)
                steps = _steps_between(index, asked, units)[who[differ], whom[differ]]
                found, links = np.unique(np.stack([who[differ], steps]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(links)], ["asked", "steps", "links"])

    of_asked = F.sum("links").over(Window.partitionBy("asked"))
    shares = (
        classes.select("unit")
        .mapInArrow(measured, "asked long, steps long, links long")
        .groupBy("asked", "steps")
        .agg(F.sum("links").alias("links"))
        .select("steps", (F.col("links") / of_asked).alias("share"))
        .groupBy("steps")
        .agg(F.sum("share").alias("share"))
        .collect()  # a row for each step
    )
    near = _made_neighbours(sample, asked, limit)
    made = np.concatenate([np.diag(_steps_between(index, asked[k : k + 256], near[k : k + 256])) for k in range(0, len(asked), 256)])
    steps = np.concatenate([[r.steps for r in shares], made]).astype(np.int64)
    weights = np.concatenate([[r.share for r in shares], np.full(len(made), 1 / len(made))])
    order = steps.argsort()
    seen = weights[order].cumsum()
    enough = min(int(np.searchsorted(seen, TARGET_RECALL * seen[-1])), len(steps) - 1)
    return replace(index, reach=float(steps[order][enough] * STEP))


def _unit_vectors(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold usable vectors, and these at length 1 in double precision."""
    lengths = np.diff(rows.offsets.to_numpy())
    values = rows.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    usable = np.array([ok.as_py() for ok in rows.is_valid()], bool) & (lengths > 0)
    width = int(lengths[usable].max(initial=0))
    usable &= lengths == width
    at = rows.offsets.to_numpy()[:-1][usable]
    vectors = values[at[:, None] + np.arange(width)] if width else np.empty((0, 0))
    norms = np.linalg.norm(vectors, axis=1)
    fine = np.isfinite(norms) & (norms > 0)
    usable[np.flatnonzero(usable)[~fine]] = False
    return usable, vectors[fine] / norms[fine, None]


def near_embeddings(
    embeddings: DataFrame,
    limit: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """For each row its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``limit``.  ``n_links`` counts the other vectors linked to a row directly,
    ``component_id`` is the smallest id that links lead to, the row's own
    included, and ``kept`` marks rows that carry that id.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers,
    link with nothing; so do rows without an id, which keep ``component_id``
    NULL and are kept.  All vectors have one length.  Repeated rows count as
    separate vectors.  ``cell_vectors`` is how many vectors a cell of the index
    holds on average."""
    staging = Staging(embeddings.sparkSession, "embeddings")
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = _unit_vectors(batch.column(1))
            stored = np.full(len(usable), None, object)
            stored[usable] = [x.tobytes() for x in units]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stored, pa.binary())], ["id", "unit"])

    units = staging.write(rows.mapInArrow(scaled, f"id {id_type}, unit binary"))
    # Equal vectors are one from here on, named by their smallest id.
    classes = staging.write(
        units.where("unit is not null and id is not null")
        .groupBy("unit")
        .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"))
        .withColumn("key", F.md5("unit"))
    )
    found = _compare(classes, limit, staging, cell_vectors)
    groups = component_labels(found.where("root is not null").select("key", "root"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = staging.write(
        classes.join(links, "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("unit", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    lowest = staging.write(named.groupBy("component").agg(F.min("class").alias("component_id")))
    linked = staging.write(named.join(lowest, "component").select("unit", "n_links", "component_id"))
    placed = units.where("unit is not null and id is not null").join(linked, "unit").select("id", "n_links", "component_id")
    alone = units.where("unit is null or id is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return placed.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _compare(classes: DataFrame, limit: float, staging: Staging, cell_vectors: int) -> DataFrame:
    """(key, links, root): partial counts of the vectors linked to each class,
    and links that connect what belongs together."""
    schema = "key string, links long, root string"
    chosen = [np.frombuffer(r.unit) for r in classes.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).collect()]
    if not chosen:
        return classes.sparkSession.createDataFrame([], schema)
    sample = np.array(chosen)
    index = with_measured_reach(fit_codes(sample, classes.count(), cell_vectors), classes, sample, limit)

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                cells = index.visited(np.array([np.frombuffer(x.as_py()) for x in part.column(1)]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cells, pa.list_(pa.int32()))], ["key", "unit", "copies", "cells"]
                )

    visits = staging.write(
        classes.select("key", "unit", "copies").mapInArrow(visiting, "key string, unit binary, copies long, cells array<int>")
    )
    held = visits.select("*", F.get("cells", F.lit(0)).alias("cell"), F.lit(False).alias("asks"))
    asking = visits.select("*", F.explode("cells").alias("cell"), F.lit(True).alias("asks"))
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = size_checked_broadcast(staging.write(blocks(held, "holders").join(blocks(asking, "askers"), "cell")))
    block = lambda of: F.pmod(F.xxhash64("key"), F.col(of))
    upto = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    units = (
        held.join(sizes, "cell").withColumn("holder", block("holders")).withColumn("asker", upto("askers"))
    ).unionByName(asking.join(sizes, "cell").withColumn("asker", block("askers")).withColumn("holder", upto("holders")))

    def compared(unit: pd.DataFrame) -> pd.DataFrame:
        return _links_of_unit(unit, limit)

    return staging.write(units.groupBy("cell", "holder", "asker").applyInPandas(compared, schema))


def _links_of_unit(unit: pd.DataFrame, limit: float) -> pd.DataFrame:
    asks = unit["asks"].to_numpy()
    held, asking = unit[~asks], unit[asks]
    if not len(held) or not len(asking):
        return pd.DataFrame({"key": [], "links": [], "root": []})
    units = [np.array([np.frombuffer(x) for x in part["unit"]]) for part in (asking, held)]
    keys = [part["key"].to_numpy() for part in (asking, held)]
    copies = [part["copies"].to_numpy() for part in (asking, held)]
    linked = (units[0] @ units[1].T >= limit) & (keys[0][:, None] != keys[1][None, :])
    # A pair is found from both sides when each visits the other's cell; the
    # holder counts it here only when it doesn't ask itself.
    own = np.array([cells[0] for cells in asking["cells"]])
    visited = np.concatenate(list(held["cells"]))
    visitor = np.repeat(np.arange(len(held)), [len(cells) for cells in held["cells"]])
    counts = [linked @ copies[1], np.zeros(len(held), np.int64)]
    for cell in np.unique(own[linked.any(axis=1)]):
        silent = np.ones(len(held), bool)
        silent[visitor[visited == cell]] = False
        counts[1][silent] += copies[0][own == cell] @ linked[own == cell][:, silent]
    # One graph over the keys of both sides.
    names, at = np.unique(np.concatenate(keys), return_inverse=True)
    graph = np.zeros((len(names), len(names)), bool)
    row, column = np.nonzero(linked)
    graph[at[: len(asking)][row], at[len(asking) :][column]] = True
    root = forest(graph | graph.T)
    roots = names[root][at]
    result = pd.DataFrame({"key": np.concatenate(keys), "links": np.concatenate(counts), "root": roots})
    result["root"] = result["root"].where(result["root"] != result["key"], None)
    return result[(result["links"] > 0) | result["root"].notna()]
