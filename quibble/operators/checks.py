"""Declarative data-quality checks.

A check report has one row per check: ``(table_name, column_name,
check_name, failures, passed)``.

* ``not_null``: failures is the number of NULL rows;
* ``unique``: failures is the number of distinct non-NULL values that occur
  more than once.

``table_checks`` runs every check of a table in one pass with one grouped
count, partially aggregated on every partition before the shuffle, so a value
held by a large share of rows is pre-counted where it lies.  The single-check
helpers below do the same for one column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


def not_null_checks(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                    for c in columns
                ]
            )
        ).alias("check")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.col("check.column_name").alias("column_name"),
        F.lit("not_null").alias("check_name"),
        F.col("check.failures").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: how many distinct non-NULL values repeat."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("failures"))
    )
    return repeated.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        "failures",
    ).withColumn("passed", F.col("failures") == 0)


def table_checks(
    df: DataFrame, table: str, not_null: Sequence[str] = (), unique: Sequence[str] = ()
) -> list[DataFrame]:
    """All declared checks of one table in a single pass over it.

    Each row is stacked into one (column, value) cell per checked column; a
    column that is only checked for NULLs contributes just a NULL/non-NULL
    flag, so it collapses to two groups.  One grouped count (partially
    aggregated before its shuffle) then gives every column's NULL count and
    its number of repeated non-NULL values, and the table, however it was
    derived, is computed once for all its checks."""
    if not not_null and not unique:
        return []
    columns = list(dict.fromkeys([*not_null, *unique]))
    cells = []
    for c in columns:
        value = F.col(c).cast("string") if c in unique else F.when(F.col(c).isNotNull(), F.lit(""))
        cells.append(F.struct(F.lit(c).alias("column_name"), value.alias("value")))
    stacked = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated"),
    )
    declared = df.sparkSession.createDataFrame(
        [(c, "not_null") for c in not_null] + [(c, "unique") for c in unique], "column_name string, check_name string"
    )
    failures = F.when(F.col("check_name") == "not_null", F.col("nulls")).otherwise(F.col("repeated"))
    # An empty table has no counts, and passes every check.
    report = (
        declared.join(F.broadcast(per_column), "column_name", "left")
        .select(F.lit(table).alias("table_name"), "column_name", "check_name", F.coalesce(failures, F.lit(0)).alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
    return [report]


def union_reports(parts: Iterable[DataFrame]) -> DataFrame:
    """Concatenate check reports."""
    parts = list(parts)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(*REPORT_COLUMNS)


def all_passed(report: DataFrame) -> DataFrame:
    """One row, one column ``passed``: whether every check in the report
    passed (an empty report passes)."""
    return report.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"))
