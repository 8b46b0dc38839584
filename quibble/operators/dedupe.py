"""Keep one row per business key.

Repeated landings put several rows under one key.  ``first_per_key`` keeps the
first row of each key under a total order.  It is a window ``row_number() = 1``
filter, which Spark plans with a partial per-key limit *before* the shuffle
(``WindowGroupLimit``), so a hot key sends at most one row per map partition
across the network and the sort after the shuffle stays small.

Rows whose key is NULL are not a group: they pass through one row each and
never go through the window, so a flood of NULL keys cannot pile up in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Binary ascending order with NULLs last, one column after another."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key: the first under ``order``.  Rows with a NULL
    in any key column are all kept unchanged."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    unkeyed = df.where(~has_key)
    # Business keys often begin alike, and Spark sorts by the first bytes of the
    # first column before it compares whole rows.  A hash in front tells rows of
    # different keys apart at once.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    winners = (
        keyed.withColumn("_position", F.row_number().over(window))
        .where(F.col("_position") == 1)
        .drop("_position")
    )
    return winners.unionByName(unkeyed)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tie_columns: Sequence[str],
    newest: str = "load_timestamp",
) -> DataFrame:
    """The newest row of each key by ``newest``; ties keep the row whose
    ``tie_columns`` are smallest, left to right, NULLs last."""
    order = [F.col(newest).desc_nulls_last(), *ascending_nulls_last(tie_columns)]
    return first_per_key(df, keys, order)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tie_columns: Sequence[str],
    oldest: str = "load_timestamp",
) -> DataFrame:
    """The oldest row of each key by ``oldest``; same tie rule."""
    order = [F.col(oldest).asc_nulls_last(), *ascending_nulls_last(tie_columns)]
    return first_per_key(df, keys, order)
