"""Gold models on small hand-built curated rows, including boundaries and
NULLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quibble.plans import gold

AS_OF = dt.date(2024, 2, 1)
D = dt.date
T = dt.datetime


@pytest.fixture()
def customers(spark):
    rows = [
        ("C1", "mary-jane o'NEIL", "User1@Example.COM", "F", D(2000, 12, 31), D(2023, 8, 6)),
        ("C2", "b", "u2@x", "M", D(1999, 12, 31), D(2023, 8, 5)),
        ("C3", "c", "u3@x", "F", D(1980, 1, 1), D(2021, 2, 1)),
        ("C4", "d", "u4@x", "M", D(1979, 6, 1), D(2021, 1, 31)),
        ("C5", "e", "u5@x", "F", D(1960, 1, 1), D(2024, 3, 1)),
        ("C6", "f", "u6@x", "M", D(1959, 12, 31), None),
        ("C7", "g", "u7@x", "F", None, D(2024, 2, 1)),
    ]
    df = spark.createDataFrame(
        rows, "customer_id string, name string, email string, gender string, date_of_birth date, signup_date date"
    )
    return df.withColumns(
        {"address": F.lit("1 Road, X"), "source_file": F.lit("f.csv"), "ingestion_timestamp": F.lit(0).cast("bigint"),
         "load_timestamp": F.lit(T(2024, 1, 2)).cast("timestamp_ntz")}
    )


def test_dim_customers_segments(customers):
    dim = gold.dim_customers(customers, AS_OF)
    got = {r.customer_id: (r.age, r.days_since_signup, r.customer_segment) for r in dim.collect()}
    assert got == {
        "C1": (24, 179, "Youth_New"),
        "C2": (25, 180, "Adult_Regular"),
        "C3": (44, 1095, "Adult_Regular"),
        "C4": (45, 1096, "Middle-Aged_Loyal"),
        "C5": (64, -29, "Middle-Aged_New"),
        "C6": (65, None, "Senior_Loyal"),
        "C7": (None, 0, "Senior_New"),
    }
    first = dim.where("customer_id = 'C1'").first()
    assert first.customer_name == "Mary-Jane O'neil"
    assert first.email == "user1@example.com"


@pytest.fixture()
def fact(spark, customers):
    agents = spark.createDataFrame(
        [(1, "Senior", "Lagos", "Ada One"), (2, "Junior", "Oyo", "Bo Two")],
        "id long, experience string, state string, name string",
    )
    ntz = "timestamp_ntz"
    calls = spark.createDataFrame(
        [
            ("K1", "C1", 1, "x", T(2024, 1, 1, 10, 59), T(2024, 1, 1, 11, 1), "Resolved"),
            ("K2", "C2", 1, "x", T(2024, 1, 1, 10, 1), T(2024, 1, 1, 10, 59), "Resolved"),
            ("K3", "C3", 2, "x", T(2024, 1, 1, 12, 0), None, "Pending"),
        ],
        f"call_id string, customer_id string, agent_id long, complaint_category string, "
        f"call_start_time {ntz}, call_end_time {ntz}, resolution_status string",
    )
    social = spark.createDataFrame(
        [
            ("S1", "C4", 1, "x", T(2024, 1, 1, 10, 0), T(2024, 1, 2, 10, 59), "Resolved"),
            ("S2", "C9", 2, "x", T(2024, 1, 1, 10, 59), T(2024, 1, 2, 11, 0), "Resolved"),
            ("S3", "C1", 2, "x", None, T(2024, 1, 2, 9, 0), "Resolved"),
        ],
        f"complaint_id string, customer_id string, agent_id long, complaint_category string, "
        f"request_date {ntz}, resolution_date {ntz}, resolution_status string",
    )
    web = spark.createDataFrame(
        [
            ("W1", "C5", 99, "x", T(2024, 1, 2, 8, 0), None, "Open"),
            ("K1", "C7", 1, "x", T(2024, 1, 2, 11, 1), T(2024, 1, 2, 10, 59), "Resolved"),
        ],
        f"request_id string, customer_id string, agent_id long, complaint_category string, "
        f"request_date {ntz}, resolution_date {ntz}, resolution_status string",
    )
    return gold.fct_all_complaints(calls, social, web, gold.dim_customers(customers, AS_OF), agents)


def test_fact_rows(fact):
    got = {(r.channel, r.complaint_id): (r.resolved_flag, r.resolution_hours) for r in fact.collect()}
    assert got == {
        ("call_center", "K1"): (True, 1),
        ("call_center", "K2"): (True, 0),
        ("call_center", "K3"): (False, None),
        ("social_media", "S1"): (True, 24),
        ("social_media", "S2"): (True, 25),
        ("social_media", "S3"): (True, None),
        ("website", "W1"): (False, None),
        ("website", "K1"): (True, -1),
    }
    assert fact.columns == gold.FACT_COLUMNS
    unknown = fact.where("complaint_id = 'S2'").first()
    assert unknown.customer_name is None and unknown.customer_segment is None
    assert fact.where("complaint_id = 'W1'").first().agent_name is None


def test_daily_aggregate(fact):
    got = {
        (r.request_day, r.channel): (r.total_complaints, r.total_resolved, r.avg_resolution_hours, r.total_unresolved)
        for r in gold.agg_daily_complaints(fact).collect()
    }
    assert got == {
        (T(2024, 1, 1), "call_center"): (3, 2, 0.5, 1),
        (T(2024, 1, 1), "social_media"): (2, 2, 24.5, 0),
        (T(2024, 1, 2), "website"): (2, 1, -1.0, 1),
        (None, "social_media"): (1, 1, None, 0),
    }


def test_agent_aggregate(fact):
    got = {
        r.agent_id: (r.total_complaints, r.total_resolved, r.avg_resolution_hours, r.cases_resolved_within_24h)
        for r in gold.agg_agent_performance(fact).collect()
    }
    assert got == {1: (4, 4, 6.0, 4), 2: (3, 2, 25.0, 0), 99: (1, 0, None, 0)}
