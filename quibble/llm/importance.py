"""Importance resampling: a sample of a corpus that reads like target texts.

Two generative models are counted, one over the target texts and one over the
whole corpus.  Both describe a text as a bag of hashed words and word pairs.
The log-ratio of the two probabilities of a text is its importance weight.
Adding Gumbel noise to the weights and taking the k largest draws k texts
without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quibble.llm.hashing import WordHasher, mix, text_slices
from quibble.operators.staging import Staging

BUCKETS = 1 << 16
SMOOTHING = 1.0


class _Grams:
    """Buckets of the words and neighbouring word pairs of texts."""

    def __init__(self):
        self._words = WordHasher()

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, first = self._words.words(data, bounds)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        same = rows[1:] == rows[:-1]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
        buckets = np.concatenate((words, pairs)) % np.uint64(BUCKETS)
        return np.concatenate((rows, rows[1:][same])), buckets.astype(np.int64)


def gram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each of the ``BUCKETS`` occurs over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, total = _Grams(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                total += np.bincount(grams(data, bounds)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    found = (
        docs.select(F.col(text_col))
        .mapInArrow(counted, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toPandas()
    )
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy(int)] = found["count"]
    return counts


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.5,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each row its id, ``log_weight``, ``sample_key`` and ``selected``.

    ``target`` holds the texts to resemble, in a column named ``text_col``.
    ``selected`` marks the ``share`` of the rows with the largest keys, to the
    row.  A NULL or empty text has no words and weight 0 in logarithms.  The
    noise follows from the seed, the id and the text, so a run can be repeated;
    repeated rows draw the same noise, and ties go to any of them."""
    staging = Staging(docs.sparkSession, "importance")
    raw = gram_counts(docs, text_col) + SMOOTHING
    wanted = gram_counts(target, text_col) + SMOOTHING
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = _Grams()
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                rows, buckets = grams(data, bounds)
                weights = np.bincount(rows, ratio[buckets], minlength=end - first)
                ids, noise = batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(weights), noise], ["id", "log_weight", "noise"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text"), 12) + 0.5) / float(1 << 52)
    id_type = texts.schema["id"].dataType.simpleString()
    keys = staging.write(
        texts.withColumn("noise", -F.log(-F.log(uniform)))
        .mapInArrow(weighed, f"id {id_type}, log_weight double, noise double")
        .select("id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("sample_key"))
    )
    return _mark_largest(keys, share).withColumnRenamed("id", id_col)


def _mark_largest(keys: DataFrame, share: float) -> DataFrame:
    """``keys`` with ``selected`` on exactly the wanted share of rows.

    Two approximate quantiles enclose the limit.  Rows beyond them are decided
    by comparison; only the few rows in between are ranked."""
    accuracy = 10_000
    slack = 2 / accuracy
    rows, low, high = keys.agg(
        F.count(F.lit(1)),
        F.percentile_approx("sample_key", max(0.0, 1 - share - slack), accuracy),
        F.percentile_approx("sample_key", min(1.0, 1 - share + slack), accuracy),
    ).first()
    if not rows:
        return keys.withColumn("selected", F.lit(False))
    above = keys.where(F.col("sample_key") > high).count()
    between = F.col("sample_key").between(low, high)
    chosen = round(share * rows) - above
    place = F.row_number().over(Window.orderBy(F.col("sample_key").desc(), "id"))
    return (
        keys.where(~between)
        .withColumn("selected", F.col("sample_key") > high)
        .union(keys.where(between).withColumn("selected", place <= chosen))
    )
