"""Bounded-error summaries that stay mergeable across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: the error stays near 1 %, for small groups as well.
SKETCH_BITS = 14
# Rank accuracy of percentile_approx: the rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` per group, within a small
    relative error, and the exact row count, in one pass over the rows."""
    sketch = F.hll_sketch_agg(column, SKETCH_BITS)
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_complaints"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float]) -> DataFrame:
    """Quantiles of ``column`` per group with rank error at most
    1/``QUANTILE_ACCURACY``; values are taken from the input."""
    timed = df.where(F.col(column).isNotNull())
    return timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.percentile_approx(column, list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` held by at least ``share`` of all rows, with their
    row counts.

    One grouped count (partially aggregated on every partition, so a value
    holding a large share of the rows is pre-counted where it lies) gives
    every value's count, NULL included; the total is the sum of those counts,
    taken as a scalar subquery over the same aggregate, so the input is read
    once.  Counts are exact, which is within any error bound."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col(column).isNotNull() & (F.col("_n") >= F.lit(share) * total)).select(
        column, F.col("_n").cast("double").alias("approx_complaints")
    )
