"""Jobs over whole data sets: the small scale and the odd set (NULL keys,
repeated rows and repeated keys)."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from quibble import jobs
from quibble.operators.dedupe import earliest_per_key
from quibble.plans import curated, gold, incremental
from quibble.plans.curated import RAW_CALL_TIE_COLUMNS
from quibble.sources import raw
from quibble.sources.tables import DataSet
from quibble.streaming import landing as streams


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_curated_keys_are_unique(spark, folder):
    for fn, key in [(jobs.curated_call_center_logs, "call_id"), (jobs.curated_social_media, "complaint_id"),
                    (jobs.curated_website_forms, "request_id"), (jobs.curated_customers, "customer_id"),
                    (jobs.curated_agents, "id")]:
        df = fn(spark, folder)
        assert df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").count() == 0


def test_null_call_ids_pass_through(spark, folder):
    rows = DataSet(spark, folder).call_log_rows
    nulls = rows.where("call_id is null").count()
    assert jobs.latest_landed_calls(spark, folder).where("call_id is null").count() == nulls


def test_fact_and_aggregate_laws(spark, folder):
    layers = jobs.Layers(spark, folder)
    fact = layers.fact()
    channel_rows = layers.calls().count() + layers.social().count() + layers.web().count()
    assert fact.count() == channel_rows
    daily = gold.agg_daily_complaints(fact)
    bad = daily.where("total_resolved + total_unresolved != total_complaints").count()
    assert bad == 0
    totals = daily.agg(F.sum("total_complaints")).first()[0]
    per_agent = gold.agg_agent_performance(fact).agg(F.sum("total_complaints")).first()[0]
    assert totals == per_agent == channel_rows


def test_check_reports_have_every_check(spark, small):
    curated_report = jobs.check_curated_layer(spark, small)
    gold_report = jobs.check_gold_layer(spark, small)
    assert curated_report.count() == 29
    assert gold_report.count() == 8
    assert curated_report.where("failures < 0").count() == 0


def test_incremental_jobs_equal_full_builds(spark, folder):
    assert_same(jobs.upsert_curated_complaints(spark, folder), jobs.curated_call_center_logs(spark, folder))
    assert_same(jobs.incremental_daily_refresh(spark, folder), jobs.agg_daily_complaints(spark, folder))
    full = incremental.build_customer_history(DataSet(spark, folder).customer_rows)
    assert_same(jobs.customer_history_scd2(spark, folder), full)


def test_upsert_rerun_changes_nothing(spark, small, scratch):
    rows = DataSet(spark, small).call_log_rows
    cutoff = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    table = incremental.BucketedTable(spark, scratch, "call_id", buckets=4)
    incremental.create_call_table(table, rows.where(F.col("load_timestamp") < cutoff))
    later = rows.where(F.col("load_timestamp") >= cutoff)
    incremental.upsert_calls(table, later)
    once = table.rows().collect()
    incremental.upsert_calls(table, later)
    assert sorted(map(tuple, table.rows().collect()), key=str) == sorted(map(tuple, once), key=str)


def assert_same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_streams_match_batch(spark, small, scratch):
    rows = DataSet(spark, small).call_log_rows
    cut = rows.select(F.percentile_approx(F.unix_micros("load_timestamp"), 0.5)).first()[0]
    early = rows.where(F.unix_micros("load_timestamp") < cut)
    late = rows.where(F.unix_micros("load_timestamp") >= cut)
    for wave in (early, late):
        wave.write.mode("append").parquet(f"{scratch}/landing")
        streams.load_files_continuously(spark, f"{scratch}/landing", rows.schema, f"{scratch}/raw", f"{scratch}/cp1")
        streams.pass_first_landing(spark, f"{scratch}/landing", rows.schema, f"{scratch}/first", f"{scratch}/cp2")
    assert_same(spark.read.parquet(f"{scratch}/raw").select(*rows.columns), rows)
    expected = earliest_per_key(rows, ["call_id"], RAW_CALL_TIE_COLUMNS)
    assert_same(spark.read.parquet(f"{scratch}/first").select(*rows.columns), expected)


def test_first_landings_pass_without_a_python_call_per_call_id(spark, scratch):
    # 150,000 made-up calls: a Python function for each of them takes minutes.
    schema = ("unnamed_0 long, call_id string, customer_id string, agent_id string, complaint_category string, "
              "resolutionstatus string, call_start_time string, call_end_time string, callLogsGenerationDate string, "
              "source_file string, ingestion_timestamp timestamp, load_timestamp timestamp")
    columns = [c.split()[0] for c in schema.split(", ")]

    def land(first, end, hour, file):
        at = F.lit(f"2024-01-01 {hour}:00:00").cast("timestamp")
        known = {"unnamed_0": F.col("id"), "call_id": F.when(F.col("id") % 1000 > 0, F.concat(F.lit("c"), F.col("id"))),
                 "source_file": F.lit(file), "ingestion_timestamp": at, "load_timestamp": at}
        rows = spark.range(first, end).select(*[known.get(c, F.lit("x")).alias(c) for c in columns])
        rows.write.mode("append").parquet(f"{scratch}/landing")

    def run():
        began = time.monotonic()
        streams.pass_first_landing(spark, f"{scratch}/landing", spark.createDataFrame([], schema).schema, f"{scratch}/out", f"{scratch}/cp")
        return time.monotonic() - began

    land(0, 100_000, "10", "b")
    land(0, 100_000, "10", "a")
    took = run()
    land(50_000, 150_000, "09", "0")
    took += run()
    passed = spark.read.parquet(f"{scratch}/out")
    counts = {r.source_file: r["count"] for r in passed.where("call_id is not null").groupBy("source_file").count().collect()}
    assert counts == {"a": 99_900, "0": 49_950}
    assert passed.where("call_id is null").count() == 300
    assert took < 60


def test_gated_refresh_reports_every_table(spark, small, scratch):
    report = jobs.run_daily_refresh(spark, small, root=scratch)
    assert report.count() == 10
    gate = jobs.publish_gold_gated(spark, small, root=scratch)
    rows = gate.collect()
    assert len(rows) == 5
    assert all(r.published == bool(r.curated_passed and r.gold_passed) for r in rows)


def test_pack_variant_round_trip(spark, small):
    rows = DataSet(spark, small).call_log_rows
    packed = curated.pack_variant(rows)
    back = packed.select(
        *[F.variant_get("data", f'$["{c}"]', t).alias(c) for c, t in
          [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]]
    )
    assert_same(back, rows)
    assert packed.select(F.variant_get("data", '$["call id"]', "string").alias("x")).where("x is not null").count() == 0


def test_pack_variant_keeps_null_under_its_key(spark):
    df = spark.createDataFrame([(1, None, "x")], "a long, b string, `c d` string")
    packed = curated.pack_variant(df)
    assert packed.select(F.to_json("data")).first()[0] == '{"a":1,"b":null,"c d":"x"}'
    assert packed.select(F.schema_of_variant("data")).first()[0] == "OBJECT<a: BIGINT, b: VOID, `c d`: STRING>"
