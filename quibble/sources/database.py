"""Ingest the daily web-form tables of the complaint database.

Tables are discovered from the database catalog by name pattern
(``web_form_request_%``, where ``_`` matches any one character), read whole,
tagged with their table name and landed as Parquet per load date, one file
per table.  Tables are read and written in batches, one job per batch; if a
batch fails, its tables are retried one by one so that a failing table is
recorded as a reject and the others still land.

``read_table`` defaults to Spark's JDBC source; any function from a table
name to a DataFrame can stand in for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.sources.landing import discover_form_tables

WEB_FIELDS = [
    "request_id",
    "customer_id",
    "agent_id",
    "resolutionstatus",
    "complaint_category",
    "request_date",
    "resolution_date",
    "webFormGenerationDate",
]

# Tables read and written by one job: keeps each plan small while still
# reading many tables in parallel.
TABLES_PER_JOB = 64

CATALOG_QUERY = (
    "SELECT table_schema, table_name, table_type FROM information_schema.tables"
)


def jdbc_catalog(spark: SparkSession, url: str, properties: dict, query: str = CATALOG_QUERY) -> DataFrame:
    """The database catalog as a table (schema, name, type)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def jdbc_table_reader(spark: SparkSession, url: str, properties: dict, schema: str) -> Callable[[str], DataFrame]:
    def read(table: str) -> DataFrame:
        return spark.read.jdbc(url, f'{schema}."{table}"', properties=properties)

    return read


def _tagged(read_table: Callable[[str], DataFrame], table: str, run_ts: dt.datetime) -> DataFrame:
    rows = read_table(table)
    ts = F.lit(run_ts).cast("timestamp")
    return rows.select(
        *[F.col(c).cast("string").alias(c) if c in rows.columns else F.lit(None).cast("string").alias(c)
          for c in WEB_FIELDS],
        F.lit(table).alias("source_table"),
        ts.alias("ingestion_timestamp"),
        ts.alias("load_timestamp"),
        F.to_date(ts).alias("load_date"),
    )


def _union_tree(parts: list[DataFrame]) -> DataFrame:
    """Positional union of equally shaped frames, combined pairwise so each
    plan is analysed O(log n) times instead of once per added part."""
    while len(parts) > 1:
        parts = [parts[i].union(parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def _write(rows: DataFrame, path: str) -> None:
    (
        rows.repartition("load_date", "source_table")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date", "source_table")
        .parquet(path)
    )


def ingest_web_forms(
    spark: SparkSession,
    catalog: DataFrame,
    read_table: Callable[[str], DataFrame],
    landing_root: str,
    run_ts: dt.datetime,
    schema: str = "public",
    tables_per_job: int = TABLES_PER_JOB,
) -> tuple[str, DataFrame]:
    """Land every discovered web-form table, ``tables_per_job`` tables per
    Spark job; returns the landing path and the rejected tables with their
    error."""
    tables = [r.table_name for r in discover_form_tables(catalog, schema).orderBy("position").collect()]
    path = f"{landing_root.rstrip('/')}/website_complaints"
    rejects: list[tuple[str, str]] = []
    for start in range(0, len(tables), tables_per_job):
        batch = tables[start : start + tables_per_job]
        try:
            # Every part has the same columns in the same order.
            _write(_union_tree([_tagged(read_table, t, run_ts) for t in batch]), path)
        except Exception:
            for table in batch:
                try:
                    _write(_tagged(read_table, table, run_ts), path)
                except Exception as error:  # one bad table must not stop the others
                    rejects.append((table, str(error).splitlines()[0][:500]))
    return path, spark.createDataFrame(rejects, "source_table string, reason string")


def read_landed_web_forms(spark: SparkSession, path: str, run_ts: dt.datetime) -> DataFrame:
    day = F.to_date(F.lit(run_ts).cast("timestamp"))
    rows = spark.read.parquet(path).where(F.col("load_date") == day)
    return rows.select(*WEB_FIELDS, "source_table", "ingestion_timestamp", "load_timestamp", "load_date")
