"""Language identification for texts that may mix languages.

Each language has a model of hashed character trigrams, counted over all
labelled texts.  A text is read as a mixture of those models.  Expectation
maximisation finds the share of each language: every trigram is split among the
languages by how likely each one, at its present share, makes it, and the sums
give the next shares.  This works on the counts of trigrams, a block of texts
at a time.

More languages always fit a text better, so each one must pay: the set of
languages is the one with the highest likelihood after a penalty for each
language beyond the first that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import BLOCK_BYTES, text_slices

BUCKETS = 4096
ROUNDS = 12
BLOCK = 512  # texts whose counts are held at once
# Neighbouring trigrams share letters, so they count for less than independent
# ones would; the penalty is raised in turn.
PENALTY = 4.0
UNKNOWN = "und"

_CODE = np.arange(256, dtype=np.uint32)
_CODE[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModels:
    """Trigram probabilities (a row per language) and shares of the languages."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    shares: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each trigram of letters and single gaps between words."""
    codes = np.concatenate((_CODE[data], np.full(2, 32, np.uint32)))
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    owner = np.concatenate((rows, [-1, -1]))
    fits = ((a != 32) | (b != 32)) & ((b != 32) | (c != 32)) & (owner[2:] == rows)
    mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    return rows[fits], ((mixed[fits] * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of all values of ``lang_col``, from every row with a text and a
    language.  The result holds ``BUCKETS`` numbers for each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for first, end, data, bounds in text_slices(pc.utf8_lower(batch.column(0)), BLOCK_BYTES):
                encoded = batch.column(1).slice(first, end - first).dictionary_encode()
                names = encoded.dictionary.to_pylist()
                which = encoded.indices.to_numpy()
                rows, buckets = _trigrams(data, bounds)
                found = np.bincount(which[rows] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
                for name, counts, n in zip(names, found.reshape(-1, BUCKETS), np.bincount(which, minlength=len(names))):
                    totals[name] = totals.get(name, 0) + counts
                    texts[name] = texts.get(name, 0) + int(n)
        for name, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([texts[name]], pa.int64()), pa.array([counts.tolist()], pa.list_(pa.int64()))],
                ["lang", "texts", "counts"],
            )

    labelled = docs.select(F.col(text_col), F.col(lang_col)).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    parts = labelled.mapInArrow(counted, "lang string, texts long, counts array<bigint>")
    summed = (
        parts.select("lang", F.posexplode("counts").alias("bucket", "count"), "texts")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
        .groupBy("lang")
        .agg(F.max("texts").alias("texts"), F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("counts"))
        .orderBy("lang")
        .collect()
    )
    counts = np.array([[c["count"] for c in row["counts"]] for row in summed], float).reshape(-1, BUCKETS) + 0.5
    texts = np.array([row["texts"] for row in summed], float)
    return LanguageModels(
        tuple(row["lang"] for row in summed), counts / counts.sum(axis=1, keepdims=True), texts / max(texts.sum(), 1)
    )


def mixture(counts: np.ndarray, trigrams: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and its log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(ROUNDS):
        shares = shares * ((counts / np.maximum(shares @ trigrams, 1e-30)) @ trigrams.T) / total
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-30)
    return shares, (counts * np.log(shares @ trigrams + 1e-30)).sum(axis=1)


def infer_shares(counts: np.ndarray, models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """For each text the shares of its chosen languages, others at 0, and the
    shares when all languages may take part."""
    trigrams = models.trigrams.astype(np.float32)
    counts = counts.astype(np.float32)
    alone = counts @ np.log(trigrams).T + np.log(models.shares).astype(np.float32)
    best = alone.argmax(axis=1)
    chosen = np.eye(len(models.languages), dtype=np.float32)[best]
    score = alone.max(axis=1)
    everything, likelihood = mixture(counts, trigrams, np.ones_like(chosen))
    penalty = PENALTY * np.log(counts.sum(axis=1) + 2)
    order = np.argsort(-everything, axis=1, kind="stable")
    mixed = np.flatnonzero(likelihood - penalty > score)
    for size in range(2, len(models.languages) + 1):
        if not len(mixed):
            break
        allowed = np.zeros((len(mixed), len(models.languages)), np.float32)
        np.put_along_axis(allowed, order[mixed, :size], 1, axis=1)
        shares, likelihood = mixture(counts[mixed], trigrams, allowed)
        value = likelihood - (size - 1) * penalty[mixed]
        better = value > score[mixed]
        chosen[mixed[better]], score[mixed[better]] = shares[better], value[better]
    return chosen, everything


def identify_languages(
    docs: DataFrame, models: LanguageModels, returned: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """For each row the ``returned`` columns, ``lang_pred``, ``score`` and
    ``languages``.

    ``languages`` lists the languages of the whole text with their shares,
    largest first; ``lang_pred`` is the first of them and ``score`` its share
    when every language may take part.  A text that is NULL or has no letter
    gets ``und``, score 0 and no languages, and so does every text when there
    are no models.  All rows are returned, repeated ones too; returned columns
    that are already named like a result are replaced."""
    returned = [c for c in returned if c not in ("lang_pred", "score", "languages")]
    # A text that is returned as well goes to Python only once.
    position = returned.index(text_col) if text_col in returned else len(returned)
    texts = docs.select(*returned, *([] if text_col in returned else [F.col(text_col).alias("_text")]))
    names = np.array([*models.languages, UNKNOWN], dtype=object)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.match_substring_regex(batch.column(position), r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            kept = batch.select(list(range(len(returned))))
            for first, end, data, bounds in text_slices(pc.utf8_lower(batch.column(position)), BLOCK_BYTES):
                rows, buckets = _trigrams(data, bounds)
                for a in range(first, end, BLOCK):
                    b = min(a + BLOCK, end)
                    x, y = np.searchsorted(rows, [a - first, b - first])
                    flat = (rows[x:y] - (a - first)) * BUCKETS + buckets[x:y]
                    counts = np.bincount(flat, minlength=(b - a) * BUCKETS).reshape(-1, BUCKETS)
                    yield _answer(kept.slice(a, b - a), lettered[a:b], counts)

    def _answer(rows: pa.RecordBatch, lettered: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        if models.languages:
            chosen, everything = infer_shares(counts, models)
            top = np.where(lettered, chosen.argmax(axis=1), len(models.languages))
            score = np.where(lettered, np.take_along_axis(everything, chosen.argmax(axis=1)[:, None], 1)[:, 0], 0.0)
        else:
            chosen, top, score = np.zeros((len(rows), 0)), np.zeros(len(rows), int), np.zeros(len(rows))
        found = [
            [{"lang": names[k], "share": float(row[k])} for k in np.argsort(-row, kind="stable") if row[k] > 0] if ok else []
            for row, ok in zip(chosen, lettered)
        ]
        return pa.RecordBatch.from_arrays(
            [
                *rows.columns,
                pa.array(names[top], pa.string()),
                pa.array(np.clip(score.astype(float), 0, 1)),
                pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
            ],
            [*returned, "lang_pred", "score", "languages"],
        )

    results = {"lang_pred": "string", "score": "double", "languages": "array<struct<lang:string,share:double>>"}
    empty = docs.select(*returned, *[F.lit(None).cast(kind).alias(name) for name, kind in results.items()])
    return texts.mapInArrow(identified, empty.schema)
