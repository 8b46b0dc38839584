"""Positions in a global order without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quibble.operators.staging import Staging

_ROW_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    Spark sorts the frame by ranges and writes it with each row's place in its
    partition.  The rows before a partition are a running sum over one row per
    partition, so no single task sees all rows."""
    staging = Staging(df.sparkSession, "positions")
    sorted_rows = staging.write(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _ROW_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    in_part = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_before") + in_part + 1).cast("int"))
        .drop("_place", "_part", "_before")
    )
