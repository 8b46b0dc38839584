"""Merges that are repeated, split or stopped give the full build's result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quibble import jobs
from quibble.functions import lenient_date
from quibble.operators.checks import table_checks
from quibble.operators.parted import PART, PartedTable
from quibble.plans import curated, incremental
from quibble.plans.daily_store import DailyAggregateStore
from quibble.sources.tables import DataSet
from quibble.streaming.daily import DailyComplaintStreams


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def calls(spark, data_root):
    """Calls of the odd data set, some without an id, cut into halves that
    share every landing."""
    rows = DataSet(spark, f"{data_root}/odd").call_log_rows.where("call_start_time is not null")
    half = F.pmod(F.xxhash64("call_id", "unnamed_0"), F.lit(2))
    return rows, [rows.where(half == k) for k in (0, 1)]


def test_upsert_of_a_split_and_repeated_landing(spark, calls, scratch):
    rows, halves = calls
    table = incremental.BucketedTable(spark, scratch, "call_id", buckets=4)
    incremental.create_call_table(table, rows.limit(0))
    for part in (*halves, halves[0], halves[1]):
        incremental.upsert_calls(table, part)
    assert same(table.rows().select(*curated.CALL_COLUMNS), curated.curated_call_center_logs(rows))


def test_daily_store_stopped_between_store_and_aggregate(spark, calls, scratch):
    rows, halves = calls
    store = DailyAggregateStore(spark, scratch)
    store.apply_and_refresh({"call_center": halves[0]})
    # One complaint lands again on another day; the run stops before the
    # aggregate is refreshed and is started again.
    moved = rows.where("call_id is not null").orderBy("call_id").limit(1).withColumns(
        {"call_start_time": F.lit("2024-01-01 00:00:00"), "load_timestamp": F.lit(dt.datetime(2025, 1, 1))}
    )
    last = halves[1].unionByName(moved)
    store.apply("call_center", last)
    store.refresh_days(store.apply("call_center", last))
    whole = DailyAggregateStore(spark, f"{scratch}-whole")
    whole.apply_and_refresh({"call_center": rows.unionByName(moved)})
    assert same(store.daily(), whole.daily())


def test_history_of_a_repeated_merge_and_any_cutoff(spark, small, scratch):
    rows = DataSet(spark, small).customer_rows
    full = incremental.build_customer_history(rows)
    for cutoff in (dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)):
        assert same(jobs.customer_history_scd2(spark, small, cutoff=cutoff), full)
    table = incremental.BucketedTable(spark, scratch, "customer_id", buckets=4)
    incremental.create_customer_history(table, rows)
    newest = rows.where(F.col("load_timestamp") == rows.agg(F.max("load_timestamp")).first()[0])
    incremental.merge_customer_history(table, newest)
    assert same(incremental.stored_customer_history(table), full)


def test_history_of_one_load_time_in_parts(spark, small, scratch):
    template = DataSet(spark, small).customer_rows.limit(1)
    row = lambda name, day: template.withColumns(
        {"customer_id": F.lit("C1"), "name": F.lit(name), "load_timestamp": F.lit(dt.datetime(2024, 1, day))}
    )
    whole = row("B", 1).unionByName(row("A", 2)).unionByName(row("B", 2))
    for number, parts in enumerate([(row("B", 2), row("A", 2)), (row("A", 2), row("B", 2)), (row("B", 2), row("A", 2), row("B", 2))]):
        table = incremental.BucketedTable(spark, f"{scratch}/{number}", "customer_id")
        incremental.create_customer_history(table, row("B", 1))
        for part in parts:
            incremental.merge_customer_history(table, part)
        found = incremental.stored_customer_history(table)
        assert found.count() == 3 and same(found, incremental.build_customer_history(whole))


def test_a_write_that_stops_changes_nothing_and_leaves_other_parts_alone(spark, scratch):
    rows = lambda *pairs: spark.createDataFrame(pairs, f"value int, {PART} string")
    seen = lambda table: sorted((r.value, r[PART]) for r in table.read().collect())
    files = lambda table, part: {r.file for r in table.read([part]).select(F.input_file_name().alias("file")).collect()}
    table = PartedTable(spark, scratch)
    assert table.read() is None
    table.replace(rows((1, "a"), (2, "b")))
    untouched = files(table, "b")
    # As a stop leaves it: the parts are written, the list is not.
    rows((9, "a")).write.partitionBy(PART).parquet(f"{scratch}/data/write=2")
    assert seen(table) == [(1, "a"), (2, "b")]
    table.replace(rows((3, "a"), (4, "c")), ["a", "c"])
    assert seen(table) == [(2, "b"), (3, "a"), (4, "c")] and files(table, "b") == untouched
    table.replace(rows(), ["a", "b"])
    assert seen(table) == [(4, "c")] and table.read(["a"]).collect() == []


def test_equal_rows_without_a_key_from_two_stream_batches_all_count(spark, calls, scratch):
    row = calls[0].where("call_id is null").limit(1)
    store = DailyAggregateStore(spark, scratch)
    for batch in ("1", "2", "2"):
        store.refresh_days(store.apply("call_center", row, batch))
    assert store.daily().first().total_complaints == 2


def test_checks_of_hand_worked_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, None), (2, "b")], "id int, name string")
    seen = lambda df: {
        (r.column_name, r.check_name): r.failures for r in table_checks(df, "t", ["id", "name"], ["id"])[0].collect()
    }
    assert seen(rows) == {("id", "not_null"): 1, ("name", "not_null"): 2, ("id", "unique"): 1}
    assert seen(rows.limit(0)) == dict.fromkeys(seen(rows), 0)


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "raw string")
    assert [r.day is None for r in rows.select(lenient_date(F.col("raw")).alias("day")).collect()] == [False, True]


def test_a_stream_batch_reads_the_complaints_of_its_channel_alone(spark, small, scratch, monkeypatch):
    data = DataSet(spark, small)
    landed = {"call_center": data.call_log_rows, "website": data.web_form_rows}
    streams = DailyComplaintStreams(spark, scratch, {name: rows.schema for name, rows in landed.items()})
    read, rows_of = [], DailyAggregateStore.channel_rows
    monkeypatch.setattr(DailyAggregateStore, "channel_rows", lambda store, name, *days: read.append(name) or rows_of(store, name, *days))
    for name, rows in landed.items():
        read.clear()
        streams.apply_batch(name, rows, 0)
        assert set(read) == {name}
    whole = jobs.agg_daily_complaints(spark, small).where("channel != 'social_media'")
    assert same(streams.result(), whole)
