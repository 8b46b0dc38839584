"""Incremental maintenance of the daily complaint aggregate.

The store keeps, under one root folder on shared storage:

* ``curated/<channel>``: the curated rows of each channel (newest row per
  complaint id), partitioned by request day;
* ``daily``: the daily aggregate, partitioned by request day.

Applying a batch of newly landed rows of one channel:

1. types the incoming rows and finds the request days where stored versions
   of the incoming complaint ids live, by scanning only the key and day
   columns of the stored table;
2. reads only those days and the incoming rows' days (partition pruning),
   applies the newest-row-per-key rule, and replaces just those day
   partitions;
3. recomputes the aggregate rows of exactly those days from the day partitions
   of the channels that changed and replaces just those aggregate partitions.

Work is proportional to the days a batch touches plus one narrow key scan,
not to the whole history.  A rewrite becomes visible as a whole, so a stop
leaves the stored days as they were.

A batch can be replayed after a stop at any point, and a landing can arrive in
several batches.  The newest row of a key is the same however often it is
offered; rows without a key carry the name of their batch and replace their own.
A stream names its batches; others are named by their content.  The touched
days, among them those that a complaint has left, are written down before the
store changes, so a replay refreshes them as well.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.functions import day_start, hours_crossed
from quibble.operators.dedupe import latest_per_key
from quibble.operators.parted import NO_VALUE, PART, PartedTable
from quibble.plans import curated, gold
from quibble.plans.incremental import BATCH, batch_fingerprint
from quibble.sources.tables import read_if_written


CHANNELS = {
    "call_center": {
        "key": "call_id",
        "request": "call_start_time",
        "resolution": "call_end_time",
        "type": curated.type_call_center_logs,
        "ties": curated.CALL_TIE_COLUMNS,
        "columns": curated.CALL_COLUMNS,
    },
    "social_media": {
        "key": "complaint_id",
        "request": "request_date",
        "resolution": "resolution_date",
        "type": curated.type_social_media,
        "ties": curated.SOCIAL_TIE_COLUMNS,
        "columns": curated.SOCIAL_COLUMNS,
    },
    "website": {
        "key": "request_id",
        "request": "request_date",
        "resolution": "resolution_date",
        "type": curated.type_website_forms,
        "ties": curated.WEB_TIE_COLUMNS,
        "columns": curated.WEB_COLUMNS,
    },
}


def _day_of(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NO_VALUE))


class DailyAggregateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # storage ---------------------------------------------------------------

    def _channel(self, channel: str) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/curated/{channel}")

    @property
    def _daily(self) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/daily")

    def channel_rows(self, channel: str, days: Iterable[str] | None = None) -> DataFrame | None:
        return self._channel(channel).read(days)

    # building ----------------------------------------------------------------

    def _stored_shape(self, channel: str, typed: DataFrame) -> DataFrame:
        spec = CHANNELS[channel]
        return typed.select(*spec["columns"]).withColumn(PART, _day_of(F.col(spec["request"])))

    def apply(self, channel: str, landed: DataFrame, batch: str | None = None) -> list[str]:
        """Merge one channel's newly landed rows; returns the touched days.
        ``batch`` names them: the same name again means a replay."""
        spec = CHANNELS[channel]
        key = spec["key"]
        batch = batch or batch_fingerprint(landed)
        incoming = self._stored_shape(channel, spec["type"](landed)).withColumn(BATCH, F.lit(batch))
        stored = self.channel_rows(channel)
        touched = incoming.select(PART)
        if stored is not None:
            keys = incoming.where(F.col(key).isNotNull()).select(key).distinct()
            touched = touched.unionByName(stored.select(key, PART).join(keys, key, "left_semi").select(PART))
        # The touched days are calendar days: a bounded list, safe to collect.
        days = {r[PART] for r in touched.distinct().collect()}
        if not days:
            return []
        days = self._note_touched(channel, batch, days)
        offered = incoming
        if stored is not None:
            others = F.col(key).isNotNull() | (F.col(BATCH) != batch)
            offered = self.channel_rows(channel, days).where(others).unionByName(incoming)
        self._channel(channel).replace(latest_per_key(offered, [key], spec["ties"]).select(*incoming.columns), days)
        return days

    def _note_touched(self, channel: str, batch: str, days: set[str]) -> list[str]:
        """Write down the touched days of a batch, with those that an earlier,
        stopped run of it noted."""
        path = f"{self.root}/touched/{channel}/{batch}"
        noted = read_if_written(self.spark, path)
        if noted is not None:
            days = days | {r[PART] for r in noted.collect()}
        found = self.spark.createDataFrame([(d,) for d in sorted(days)], f"{PART} string")
        found.coalesce(1).write.mode("overwrite").parquet(path)
        return sorted(days)

    def refresh_days(self, days: Iterable[str], channels: Iterable[str] = tuple(CHANNELS)) -> None:
        """Recompute the aggregate for ``days`` from the stored rows of
        ``channels``; that of other channels stays."""
        days, channels = list(days), list(channels)
        if not days:
            return
        parts = []
        for channel in channels:
            spec = CHANNELS[channel]
            rows = self.channel_rows(channel, days)
            if rows is None:
                continue
            parts.append(
                rows.select(
                    F.lit(channel).alias("channel"),
                    day_start(F.col(spec["request"])).alias("request_day"),
                    F.col(spec["resolution"]).isNotNull().alias("resolved_flag"),
                    hours_crossed(F.col(spec["request"]), F.col(spec["resolution"])).alias("resolution_hours"),
                )
            )
        facts = parts[0]
        for part in parts[1:]:
            facts = facts.unionByName(part)
        daily = gold.agg_daily_complaints(facts)
        stored = self._daily.read(days) if len(channels) < len(CHANNELS) else None
        if stored is not None:
            daily = daily.unionByName(stored.where(~F.col("channel").isin(channels)).select(*gold.DAILY_COLUMNS))
        self._daily.replace(daily.withColumn(PART, _day_of(F.col("request_day"))), days)

    def apply_and_refresh(self, landed_by_channel: dict[str, DataFrame]) -> None:
        touched: set[str] = set()
        for channel, rows in landed_by_channel.items():
            touched.update(self.apply(channel, rows))
        self.refresh_days(sorted(touched))

    def daily(self) -> DataFrame:
        stored = self._daily.read()
        if stored is None:
            return self.spark.createDataFrame([], "request_day timestamp_ntz, channel string, total_complaints bigint, "
                                                  "total_resolved bigint, avg_resolution_hours double, "
                                                  "total_unresolved bigint")
        return stored.select(*gold.DAILY_COLUMNS)
