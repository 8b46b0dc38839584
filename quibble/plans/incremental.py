"""Stored tables that are updated in place by later landings.

* :class:`BucketedTable` keeps a table in hash buckets of its key, as many as its
  size asks for; a merge writes the buckets that hold affected keys anew and
  publishes them at once, so a stop loses no row;
* :func:`upsert_calls` merges newly landed call-log rows into the stored
  curated call table: newest landing wins, ties by the curated rule.
* :func:`merge_customer_history` keeps a versioned (type-2) history of each
  customer's attributes, closing the replaced version.
* the daily aggregate has its own day-partitioned store
  (:mod:`quibble.plans.daily_store`).

A landing may arrive in any number of parts, and a merge may be repeated after
a stop.  Rows with a key need no care: the newest row of a key is the same
however often it is offered.  Rows without one are all kept, so each carries
the fingerprint of the batch that brought it, and a repeated batch replaces its
own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quibble.operators.dedupe import ascending_nulls_last, latest_per_key
from quibble.operators.parted import PART, PartedTable
from quibble.plans import curated

ROWS_PER_BUCKET = 1_000_000
BATCH = "_batch"


def batch_fingerprint(rows: DataFrame) -> str:
    """A name for the content of ``rows``, whatever their order."""
    total = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)"))
    return "-".join(map(str, rows.agg(F.count(F.lit(1)), total).first()))


class BucketedTable:
    """A Parquet table in buckets of its key."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        self._stored = PartedTable(spark, f"{path.rstrip('/')}/rows")
        self._sizes = f"{path.rstrip('/')}/buckets"
        self._spark = spark
        self._key = key
        self._wanted = buckets

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Rows with their bucket; NULL keys share one."""
        number = F.pmod(F.xxhash64(F.coalesce(F.col(self._key), F.lit(""))), F.lit(buckets))
        return rows.withColumn(PART, number.cast("string"))

    def _buckets(self) -> int:
        return self._spark.read.parquet(self._sizes).first()[0]

    def create(self, df: DataFrame, expected_rows: int = 0) -> None:
        """Write the whole table.  It gets buckets for ``expected_rows``, of about
        a million rows each."""
        buckets = self._wanted or expected_rows // ROWS_PER_BUCKET + 1
        self._spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(self._sizes)
        self._stored.replace(self._placed(df, buckets))

    def rows(self) -> DataFrame:
        return self._stored.read().drop(PART)

    def affected(self, incoming: DataFrame) -> tuple[list[str], DataFrame]:
        """The buckets of the incoming keys, and their stored rows."""
        found = self._placed(incoming, self._buckets()).select(PART).distinct().collect()
        parts = [row[PART] for row in found]
        return parts, self._stored.read(parts).drop(PART)

    def replace(self, rows: DataFrame, parts: list[str]) -> None:
        self._stored.replace(self._placed(rows, self._buckets()), parts)


# Curated call table ----------------------------------------------------------


def create_call_table(table: BucketedTable, landed: DataFrame) -> None:
    """Build the stored curated call table from landed rows."""
    calls = curated.curated_call_center_logs(landed).withColumn(BATCH, F.lit(batch_fingerprint(landed)))
    table.create(calls, landed.count())


def upsert_calls(table: BucketedTable, landed: DataFrame) -> None:
    """Merge newly landed call-log rows into the stored curated call table by
    call id; only buckets holding affected call ids are rewritten."""
    incoming = curated.type_call_center_logs(landed)
    buckets, stored = table.affected(incoming)
    if not buckets:
        return
    batch = batch_fingerprint(landed)
    stored = stored.where(F.col("call_id").isNotNull() | (F.col(BATCH) != batch))
    offered = stored.unionByName(incoming.select(*curated.CALL_COLUMNS).withColumn(BATCH, F.lit(batch)))
    table.replace(latest_per_key(offered, ["call_id"], curated.CALL_TIE_COLUMNS), buckets)


# Customer history --------------------------------------------------------------

TRACKED = ["name", "email", "gender", "date_of_birth", "signup_date", "address"]
HISTORY_COLUMNS = ["customer_id", "version", *TRACKED, "valid_from", "valid_to", "is_current"]


def _history_candidates(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("name"),
        F.col("email"),
        F.col("Gender").alias("gender"),
        F.col("date_of_birth"),
        F.col("signup_date"),
        F.col("address"),
        F.col("load_timestamp").alias("valid_from"),
    )


def _versions(candidates: DataFrame) -> DataFrame:
    """Collapse ordered candidate rows into versions.  A row starts a version
    when it is the customer's first or its attributes differ from the previous
    row's.  Of the customer's latest load time the other rows stay as well,
    without a version: more rows of that time may still come between them."""
    order = Window.partitionBy("customer_id").orderBy(F.col("valid_from"), *ascending_nulls_last(TRACKED))
    same_as_previous = F.row_number().over(order) > 1
    for c in TRACKED:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(order))
    latest = F.max("valid_from").over(Window.partitionBy("customer_id"))
    marked = candidates.distinct().withColumns({"_starts": ~same_as_previous, "_latest": latest})
    kept = marked.where(F.col("_starts") | (F.col("valid_from") == F.col("_latest")))
    number = F.count_if(F.col("_starts")).over(order)
    following = Window.partitionBy("customer_id", "_starts").orderBy("version")
    numbered = kept.withColumn("version", F.when(F.col("_starts"), number).cast("int"))
    valid_to = F.when(F.col("_starts"), F.lead("valid_from").over(following))
    return numbered.withColumn("valid_to", valid_to).withColumn("is_current", F.col("_starts") & F.col("valid_to").isNull())


def build_customer_history(rows: DataFrame) -> DataFrame:
    """Versioned history of every customer from all its landed rows."""
    return _versions(_history_candidates(rows)).where("_starts").select(*HISTORY_COLUMNS)


def create_customer_history(table: BucketedTable, landed: DataFrame) -> None:
    """Store the history of all landed rows."""
    table.create(_versions(_history_candidates(landed)).select(*HISTORY_COLUMNS), landed.count())


def stored_customer_history(table: BucketedTable) -> DataFrame:
    """The versions of every customer in a stored history."""
    return table.rows().where("version is not null").select(*HISTORY_COLUMNS)


def merge_customer_history(table: BucketedTable, landed: DataFrame) -> None:
    """Merge new customer landings into the stored history.

    The stored rows of an affected customer are the moments at which an
    attribute changed, and all rows of the latest load time.  Together with the
    new rows they are collapsed again, so a repeated merge finds nothing new.
    Landings are expected in load-time order; those of one load time may come in
    any order and in parts."""
    incoming = _history_candidates(landed)
    buckets, stored = table.affected(incoming)
    if not buckets:
        return
    affected = incoming.select("customer_id").distinct()
    untouched = stored.join(affected, "customer_id", "left_anti").select(*HISTORY_COLUMNS)
    known = stored.join(affected, "customer_id", "left_semi").select(*incoming.columns)
    table.replace(untouched.unionByName(_versions(known.unionByName(incoming)).select(*HISTORY_COLUMNS)), buckets)
