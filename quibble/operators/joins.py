"""Joins against dimensions.

A dimension is broadcast only after its row count has been measured and found
below a bound; otherwise the join is left to the shuffle planner, where
adaptive execution splits skewed partitions of the fact side (one customer can
hold a large share of all complaints).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension rows that may be shipped to every executor.  At about 200 bytes a
# row this keeps a broadcast under roughly 100 MB.
BROADCAST_ROW_LIMIT = 500_000


def size_checked_broadcast(
    dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, upper_bound: DataFrame | None = None
) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``
    unchanged.

    ``upper_bound`` may name a cheaper frame known to hold at least as many
    rows as ``dim`` (the landed rows a de-duplicated dimension is built
    from); counting a stored table reads only file footers, so the check
    does not run the dimension's own shuffle twice."""
    rows = (upper_bound if upper_bound is not None else dim).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def left_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Column,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    upper_bound: DataFrame | None = None,
) -> DataFrame:
    """Left outer join that keeps every fact row; the dimension side is
    broadcast when its measured size allows it."""
    return fact.join(size_checked_broadcast(dim, max_broadcast_rows, upper_bound), on, "left")
