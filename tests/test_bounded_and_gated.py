"""Queries whose output is bounded rather than exact, identity clusters
against a brute-force union-find, and the publish gate."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from quibble import jobs
from quibble.plans import refresh, reports
from quibble.sources.tables import DataSet


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_five_percent(spark, folder):
    approx = jobs.approx_daily_distinct_customers(spark, folder)
    fact = jobs.fct_all_complaints(spark, folder)
    exact = fact.groupBy("request_day", "channel").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    joined = approx.join(exact, [approx["request_day"].eqNullSafe(exact["request_day"]),
                                 approx["channel"] == exact["channel"]])
    for r in joined.collect():
        assert r.exact_complaints == r.rows
        assert r.approx_customers >= 0
        assert (r.approx_customers == 0) == (r.exact == 0)
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark, folder):
    got = {r.channel: r for r in jobs.approx_resolution_quantiles(spark, folder).collect()}
    fact = jobs.fct_all_complaints(spark, folder).where(F.col("resolution_hours").isNotNull())
    values = {}
    for r in fact.select("channel", "resolution_hours").collect():
        values.setdefault(r.channel, []).append(r.resolution_hours)
    assert set(got) == set(values)
    for channel, vals in values.items():
        n = len(vals)
        assert got[channel].n_timed == n
        for q, v in [(0.5, got[channel].p50), (0.9, got[channel].p90), (0.99, got[channel].p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_heavy_customers_reported(spark, folder):
    fact = jobs.fct_all_complaints(spark, folder)
    total = fact.count()
    counts = {r.customer_id: r["count"] for r in fact.where("customer_id is not null").groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.approx_complaints for r in jobs.approx_top_customers(spark, folder).collect()}
    for customer, n in counts.items():
        if n >= 0.01 * total:
            assert customer in got
        if n < 0.009 * total:
            assert customer not in got
    for customer, approx in got.items():
        assert abs(approx - counts[customer]) <= 0.001 * total


def test_sample_size_bound_and_rows(spark, folder):
    sample = jobs.sample_complaints_by_channel(spark, folder)
    again = jobs.sample_complaints_by_channel(spark, folder)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    fact = jobs.fct_all_complaints(spark, folder).select(*sample.columns)
    assert sample.exceptAll(fact).count() == 0
    per_channel = {r.channel: r["count"] for r in fact.groupBy("channel").count().collect()}
    kept = {r.channel: r["count"] for r in sample.groupBy("channel").count().collect()}
    for channel, n in per_channel.items():
        assert abs(kept.get(channel, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_identity_clusters_match_union_find(spark, folder):
    rows = DataSet(spark, folder).customer_rows.select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for r in rows:
        if r.customer_id is None:
            continue
        parent.setdefault(r.customer_id, r.customer_id)
        email = (r.email or "").strip().lower()
        if email:
            by_email.setdefault(email, []).append(r.customer_id)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in parent:
        members.setdefault(find(c), set()).add(c)
    expected = {c: (min(members[find(c)]), len(members[find(c)])) for c in parent}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == expected


def _clean_tables(spark, root):
    """Made-up landed rows that pass every check."""
    ts = dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [("C1", "ann lee", "ann@x.test", "F", "1990-01-01", "2020-01-01", "1 Road", "customers/a.csv", 1, ts),
         ("C2", "bo kim", "bo@x.test", "M", None, "2021-05-05", "2 Road", "customers/a.csv", 1, ts)],
        "customer_id string, name string, email string, Gender string, date_of_birth string, signup_date string, "
        "address string, source_file string, ingestion_timestamp long, load_timestamp timestamp",
    ).write.parquet(f"{root}/customer_rows.parquet")
    spark.createDataFrame([(7, "ADA OBI", "Senior", "Lagos", ts, ts)],
                          "iD long, NamE string, experience string, state string, ingestion_timestamp timestamp, "
                          "load_timestamp timestamp").write.parquet(f"{root}/agent_roster.parquet")
    spark.createDataFrame(
        [(0, "K1", "C1", "7", "Billing", "Resolved", "2024-01-01 10:00:00", "2024-01-01 12:30:00", "2024-01-01",
          "calls.csv", ts, ts)],
        "unnamed_0 long, call_id string, customer_id string, agent_id string, complaint_category string, "
        "resolutionstatus string, call_start_time string, call_end_time string, callLogsGenerationDate string, "
        "source_file string, ingestion_timestamp timestamp, load_timestamp timestamp",
    ).write.parquet(f"{root}/call_log_rows.parquet")
    spark.createDataFrame(
        [("S1", "C2", "7", "Twitter", "Open", "poor signal", "2024-01-01T09:00:00", "", "2024-01-01", "s.json",
          "1704160800", ts)],
        "complaint_id string, customer_id string, agent_id string, media_channel string, resolutionstatus string, "
        "complaint_category string, request_date string, resolution_date string, MediaComplaintGenerationDate string, "
        "source_file string, ingestion_timestamp string, load_timestamp timestamp",
    ).write.parquet(f"{root}/social_posts.parquet")
    spark.createDataFrame(
        [("W1", "C1", "7", "Resolved", "billing", "2024-01-01 08:00:00", "2024-01-02 08:00:00", "2024-01-01",
          "web_form_request_2024_01_01", "1704160800", ts)],
        "request_id string, customer_id string, agent_id string, resolutionstatus string, complaint_category string, "
        "request_date string, resolution_date string, webFormGenerationDate string, source_table string, "
        "ingestion_timestamp string, load_timestamp timestamp",
    ).write.parquet(f"{root}/web_form_rows.parquet")
    spark.createDataFrame([("raw/customers/2024-01-02/dc001/a.parquet", 10, ts)],
                          "path string, size long, modification_time timestamp").write.parquet(f"{root}/landed_files.parquet")
    spark.createDataFrame([], "path string, size long, modification_time timestamp, loaded_at timestamp").write.parquet(
        f"{root}/load_ledger.parquet")


def test_clean_run_publishes_and_failed_run_keeps_previous_gold(spark, scratch):
    tables = f"{scratch}/tables"
    os.makedirs(tables.replace("file:", ""), exist_ok=True)
    _clean_tables(spark, tables)
    root = f"{scratch}/refresh"
    first = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
    report = {(r.layer, r.table_name): r for r in jobs.run_daily_refresh(spark, tables, run_ts=first, root=root).collect()}
    assert all(r.published for r in report.values())
    assert report[("gold", "fct_all_complaints")].rows_written == 3
    published = refresh.read_published(spark, root, "fct_all_complaints")
    assert published.count() == 3

    # A second run whose customers repeat an email fails a curated check.
    bad = f"{scratch}/bad"
    os.makedirs(bad.replace("file:", ""), exist_ok=True)
    _clean_tables(spark, bad)
    spark.read.parquet(f"{bad}/customer_rows.parquet").withColumn("email", F.lit("same@x.test")).write.mode(
        "overwrite").parquet(f"{bad}/customer_rows_dup.parquet")
    spark.read.parquet(f"{bad}/customer_rows_dup.parquet").write.mode("overwrite").parquet(f"{bad}/customer_rows.parquet")
    second = dt.datetime(2024, 7, 2, 6, 0, tzinfo=dt.timezone.utc)
    gate = jobs.publish_gold_gated(spark, bad, run_ts=second, root=root).collect()
    assert all(r.curated_passed is False and r.gold_passed is None and r.published is False for r in gate)
    assert refresh.read_published(spark, root, "fct_all_complaints").count() == 3


def test_resume_equals_uninterrupted(spark, small, scratch):
    whole = jobs.run_daily_refresh(spark, small, root=f"{scratch}/a")
    for stop in ["load", "curated", "gold"]:
        resumed = jobs.resume_daily_refresh(spark, small, root=f"{scratch}/b-{stop}", stopped_after=stop)
        assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_repeat_contact_rate_matches_brute_force(spark, folder):
    fact = jobs.fct_all_complaints(spark, folder).select(
        "channel", "complaint_id", "customer_id", "request_date", "resolution_date"
    ).collect()
    by_customer = {}
    for r in fact:
        if r.customer_id is not None and r.request_date is not None:
            by_customer.setdefault(r.customer_id, []).append(r)
    expected = {}
    for rows in by_customer.values():
        for r in rows:
            if r.resolution_date is None:
                continue
            closed = max(r.request_date, r.resolution_date)
            again = any(o is not r and closed < o.request_date <= closed + dt.timedelta(days=7) for o in rows)
            total, hits = expected.get(r.channel, (0, 0))
            expected[r.channel] = (total + 1, hits + int(again))
    got = {r.channel: (r.resolved, r.repeated) for r in jobs.repeat_contact_rate(spark, folder).collect()}
    assert got == expected


def test_repeat_contacts_read_each_complaint_twice_at_most(spark, scratch, capsys):
    """Once for the moments of each day, once for the first request of a day."""
    made = spark.range(10).select(
        F.lit("website").alias("channel"),
        F.lit("made").alias("customer_id"),
        F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("request_date"),
        F.when(F.col("id") % 2 == 0, F.timestamp_seconds(F.col("id") * 3600 + 60).cast("timestamp_ntz")).alias("resolution_date"),
    )
    made.write.parquet(scratch)
    rate = reports.repeat_contact_rate(spark.read.parquet(scratch))
    assert [(r.resolved, r.repeated) for r in rate.collect()] == [(5, 5)]
    capsys.readouterr()
    rate.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert 1 <= final.count("FileScan parquet") <= 2
