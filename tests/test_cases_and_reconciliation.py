"""Cases, workload and reconciliation against plain loops over all rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quibble import jobs
from quibble.plans import reports


@pytest.fixture(scope="module")
def complaints(spark, data_root):
    stored = jobs.Layers(spark, f"{data_root}/odd").complaints().cache()
    yield stored
    stored.unpersist()


def test_cases_of_all_customers(complaints):
    grouped = defaultdict(list)
    for row in complaints.where("customer_id is not null and request_date is not null").collect():
        category = row.complaint_category
        grouped[row.customer_id, None if category is None else category.strip().lower()].append(row)
    expected = set()
    for (customer, category), rows in grouped.items():
        rows.sort(key=lambda row: row.request_date)
        cases = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row.request_date - before.request_date > dt.timedelta(days=7):
                cases.append([])
            cases[-1].append(row)
        for number, case in enumerate(cases, 1):
            open_rows = sum(not row.resolved_flag for row in case)
            channels = len({row.channel for row in case})
            expected.add(
                (customer, category, number, case[0].request_date, case[-1].request_date, len(case), channels, open_rows)
            )
    found = [tuple(row) for row in reports.complaint_cases(complaints).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_busiest_agents_of_each_day(spark, complaints):
    made = spark.range(1000).select(
        (F.col("id") % 150).alias("agent_id"), F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("request_day")
    )
    rows = complaints.select("agent_id", "request_day").unionByName(made)
    days = defaultdict(Counter)
    for row in rows.where("agent_id is not null and request_day is not null").collect():
        days[row.request_day][row.agent_id] += 1
    found = {row.request_day: tuple(row)[1:] for row in reports.agent_workload_skew(rows).collect()}
    assert found.keys() == days.keys()
    for day, agents in days.items():
        busiest = -(-len(agents) // 100)
        most = sum(sorted(agents.values())[-busiest:])
        assert found[day] == (agents.total(), len(agents), busiest, most, most / agents.total())
