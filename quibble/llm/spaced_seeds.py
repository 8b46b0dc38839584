"""Benchmark texts inside documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words: it hashes the words at its
marked positions and ignores the others, so a changed word under a gap does no
harm.  Three masks together find a copied passage of 14 words with two changed
words wherever these are.  The hashes of the documents are joined with those of
the benchmark.  Around each hit the words of both texts are then compared one
by one, and the overlap counts when enough of them agree, in a wide window or in a
short stretch with few changes.  Texts too short for a seed are looked for as
whole word sequences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quibble.operators.joins import size_checked_broadcast
from quibble.operators.staging import Staging

MASKS = ("11100100111", "11001010111", "1011101011")
SPAN = max(map(len, MASKS))
WINDOW = 24  # words compared around a hit
SHARE = 0.75  # of them that must agree
STRETCH = 14  # words around a hit that are enough
CHANGES = 2  # with at most so many changed words


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _seeds(hashes: Column, masks: Sequence[str]) -> Column:
    """(value, at) of every mask at every position of an array of word hashes."""

    def of_mask(mask: str) -> Column:
        marked = [k for k, mark in enumerate(mask) if mark == "1"]
        last = F.size(hashes) - len(mask)
        return F.when(
            last >= 0,
            F.transform(
                F.sequence(F.lit(0), last),
                lambda at: F.xxhash64(F.lit(mask), *[F.get(hashes, at + k) for k in marked]),
            ),
        )

    return F.array(*map(of_mask, masks))


def _placed_seeds(texts: DataFrame, key: str, masks: Sequence[str] = MASKS) -> DataFrame:
    each_mask = texts.select(key, F.explode(_seeds(F.col("hashes"), masks)).alias("values"))
    return each_mask.select(key, F.posexplode("values").alias("at", "value"))


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(``row_key``, ``id_col``, ``item_col``, ``share``) for each document and
    benchmark item that overlap; ``share`` is the part of the compared words
    that agree.

    Of each text at most ``WINDOW`` words around a hit are compared, fewer
    where the item ends; ``STRETCH`` words with at most ``CHANGES`` changed ones
    are enough.  Items of fewer than ``SPAN`` words must occur as a whole and
    unchanged.  Texts and items without words overlap with nothing.  ``row_key`` is a hash of id and text (see
    ``row_key``), by which rows without an id can be told apart; repeated rows
    give one result.  Items with the same id count as one item."""
    staging = Staging(docs.sparkSession, "overlaps")
    items = staging.write(
        benchmark.select(F.col(item_col).alias("item"), _word_hashes(F.col(item_text_col)).alias("item_hashes"))
        .where(F.size("item_hashes") > 0)
        .distinct()
        .withColumn("item_key", F.xxhash64("item", "item_hashes"))
    )
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    n_words = F.size("item_hashes")
    short = sorted(r.n for r in items.where(n_words < SPAN).select(n_words.alias("n")).distinct().collect())
    seeds_of = lambda chosen, masks: _placed_seeds(
        items.where(chosen).withColumnRenamed("item_hashes", "hashes"), "item_key", masks
    ).select("item_key", F.col("at").alias("item_at"), "value")
    item_seeds = seeds_of(n_words >= SPAN, MASKS)
    for n in short:
        item_seeds = item_seeds.union(seeds_of(n_words == n, ["1" * n]))
    all_masks = [*MASKS, *("1" * n for n in short)]
    hits = staging.write(
        _placed_seeds(texts.select("row_key", _word_hashes(F.col("text")).alias("hashes")), "row_key", all_masks)
        .join(size_checked_broadcast(staging.write(item_seeds)), "value")
        .groupBy("row_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("item_at"))
    )
    found = hits.select("row_key").distinct()
    hit_texts = texts.join(size_checked_broadcast(staging.write(found)), "row_key", "left_semi").dropDuplicates(["row_key"])
    compared = (
        hits.join(hit_texts.select("row_key", "id", _word_hashes(F.col("text")).alias("hashes")), "row_key")
        .join(size_checked_broadcast(items), "item_key")
        .withColumn("share", F.array_max(F.transform("item_at", lambda at: F.greatest(_agreement(at), _near_agreement(at)))))
    )
    return (
        compared.where(F.col("share") >= SHARE)
        .groupBy("row_key", F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("share").alias("share"))
    )


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _agreement(at: Column) -> Column:
    """Share of equal words in the window around the seed at this position."""
    item, text, shift = F.col("item_hashes"), F.col("hashes"), F.col("shift")
    margin = (WINDOW - SPAN) // 2
    first = F.greatest(F.lit(0), -shift, F.least(at - margin, F.size(item) - WINDOW))
    last = F.least(F.size(item), F.size(text) - shift, first + WINDOW) - 1
    same = F.filter(F.sequence(first, last), lambda k: F.get(item, k) == F.get(text, k + shift))
    return F.size(same) / (last - first + 1)


def _near_agreement(at: Column) -> Column:
    """Share of equal words in the best stretch around the seed at this
    position, or NULL when none has few enough changes."""
    item, text, shift = F.col("item_hashes"), F.col("hashes"), F.col("shift")
    first = F.greatest(F.lit(0), -shift, at + SPAN - STRETCH)
    last = F.least(at, F.size(item) - STRETCH, F.size(text) - shift - STRETCH)
    equal = lambda start: F.size(
        F.filter(F.sequence(start, start + STRETCH - 1), lambda k: F.get(item, k) == F.get(text, k + shift))
    )
    best = F.array_max(F.filter(F.transform(F.sequence(first, last), equal), lambda n: n >= STRETCH - CHANGES))
    return F.when(first <= last, best / STRETCH)
