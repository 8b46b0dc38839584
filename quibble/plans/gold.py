"""Gold layer: dimensions, the complaint fact and the two headline aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quibble.functions import day_start, hours_crossed, title_case
from quibble.operators.joins import left_join

DEFAULT_AS_OF = dt.date(2024, 7, 1)

FACT_COLUMNS = [
    "channel",
    "complaint_id",
    "customer_id",
    "agent_id",
    "complaint_category",
    "request_date",
    "resolution_date",
    "resolution_status",
    "customer_name",
    "customer_email",
    "customer_gender",
    "customer_address",
    "signup_date",
    "date_of_birth",
    "customer_segment",
    "agent_name",
    "agent_experience",
    "agent_state",
    "resolved_flag",
    "resolution_hours",
    "request_day",
]

DAILY_COLUMNS = [
    "request_day",
    "channel",
    "total_complaints",
    "total_resolved",
    "avg_resolution_hours",
    "total_unresolved",
]

AGENT_PERFORMANCE_COLUMNS = [
    "agent_id",
    "agent_name",
    "agent_experience",
    "agent_state",
    "total_complaints",
    "total_resolved",
    "avg_resolution_hours",
    "cases_resolved_within_24h",
]

CHANNELS = ("call_center", "social_media", "website")


def dim_agents(agents: DataFrame) -> DataFrame:
    """Curated agents with ``id`` renamed and the name title-cased again
    (title case is idempotent)."""
    return agents.select(
        F.col("id").alias("agent_id"),
        "experience",
        "state",
        title_case(F.col("name")).alias("agent_name"),
    )


def age_segment(age):
    """Under 25 Youth, 25-44 Adult, 45-64 Middle-Aged, otherwise (NULL too)
    Senior."""
    return (
        F.when(age < 25, "Youth")
        .when(age.between(25, 44), "Adult")
        .when(age.between(45, 64), "Middle-Aged")
        .otherwise("Senior")
    )


def tenure_segment(days):
    """Under 180 days New, 180-1095 Regular, otherwise (NULL too) Loyal."""
    return F.when(days < 180, "New").when(days.between(180, 1095), "Regular").otherwise("Loyal")


def dim_customers(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension: title-cased name, lower-cased email, calendar-year
    age (birthday ignored), signed days since signup and a twelve-way segment
    label ``<age segment>_<tenure segment>``."""
    as_of_col = F.lit(as_of)
    return (
        customers.select(
            "customer_id",
            title_case(F.col("name")).alias("customer_name"),
            F.lower(F.col("email")).alias("email"),
            "gender",
            "address",
            "date_of_birth",
            "signup_date",
            (F.year(as_of_col) - F.year("date_of_birth")).cast("bigint").alias("age"),
            F.datediff(as_of_col, F.col("signup_date")).cast("bigint").alias("days_since_signup"),
        )
        .withColumn("age_segment", age_segment(F.col("age")))
        .withColumn("tenure_segment", tenure_segment(F.col("days_since_signup")))
        .withColumn("customer_segment", F.concat_ws("_", "age_segment", "tenure_segment"))
    )


def conformed_complaints(calls: DataFrame, social: DataFrame, web: DataFrame) -> DataFrame:
    """The three curated channels in one shape, duplicates kept."""
    shape = ["channel", "complaint_id", "customer_id", "agent_id", "complaint_category",
             "request_date", "resolution_date", "resolution_status"]
    call_rows = calls.select(
        F.lit("call_center").alias("channel"),
        F.col("call_id").alias("complaint_id"),
        "customer_id",
        "agent_id",
        "complaint_category",
        F.col("call_start_time").alias("request_date"),
        F.col("call_end_time").alias("resolution_date"),
        "resolution_status",
    )
    social_rows = social.select(F.lit("social_media").alias("channel"), *shape[1:])
    web_rows = web.select(
        F.lit("website").alias("channel"), F.col("request_id").alias("complaint_id"), *shape[2:]
    )
    return call_rows.unionByName(social_rows).unionByName(web_rows)


def _measures() -> list[Column]:
    """What the fact derives from a complaint alone."""
    return [
        F.col("resolution_date").isNotNull().alias("resolved_flag"),
        hours_crossed(F.col("request_date"), F.col("resolution_date")).alias("resolution_hours"),
        day_start(F.col("request_date")).alias("request_day"),
    ]


def measured_complaints(calls: DataFrame, social: DataFrame, web: DataFrame) -> DataFrame:
    """The rows of the complaint fact without attributes of customers and
    agents, for reports that need no dimension."""
    return conformed_complaints(calls, social, web).select("*", *_measures())


def fct_all_complaints(
    calls: DataFrame,
    social: DataFrame,
    web: DataFrame,
    customers_dim: DataFrame,
    agents: DataFrame,
    customers_bound: DataFrame | None = None,
    agents_bound: DataFrame | None = None,
) -> DataFrame:
    """One row per complaint of every channel with customer and agent
    attributes, the resolution flag, hour-boundary resolution time and the
    request day.  Unknown customers and agents keep NULL attributes.

    ``customers_bound`` and ``agents_bound`` may give the landed rows the
    dimensions were built from, as cheap upper bounds of their sizes for the
    broadcast decision."""
    complaints = conformed_complaints(calls, social, web)
    customer_side = customers_dim.select(
        F.col("customer_id").alias("_customer_key"),
        "customer_name",
        F.col("email").alias("customer_email"),
        F.col("gender").alias("customer_gender"),
        F.col("address").alias("customer_address"),
        "signup_date",
        "date_of_birth",
        "customer_segment",
    )
    agent_side = agents.select(
        F.col("id").alias("_agent_key"),
        F.col("name").alias("agent_name"),
        F.col("experience").alias("agent_experience"),
        F.col("state").alias("agent_state"),
    )
    joined = left_join(complaints, agent_side, F.col("agent_id") == F.col("_agent_key"), upper_bound=agents_bound)
    joined = left_join(
        joined, customer_side, F.col("customer_id") == F.col("_customer_key"), upper_bound=customers_bound
    )
    return joined.select(
        *FACT_COLUMNS[:18],
        *_measures(),
    )


def _resolution_measures():
    return [
        F.count(F.lit(1)).alias("total_complaints"),
        F.count_if(F.col("resolved_flag")).cast("bigint").alias("total_resolved"),
        F.avg("resolution_hours").alias("avg_resolution_hours"),
    ]


def agg_daily_complaints(fact: DataFrame) -> DataFrame:
    """Per request day and channel: totals, resolved, unresolved and mean
    resolution hours.  A NULL request day is its own group."""
    return (
        fact.groupBy("request_day", "channel")
        .agg(*_resolution_measures(), F.count_if(~F.col("resolved_flag")).cast("bigint").alias("total_unresolved"))
        .select(*DAILY_COLUMNS)
    )


def agg_agent_performance(fact: DataFrame) -> DataFrame:
    """Per agent (id, name, experience, state; NULLs group together): totals,
    resolved, mean hours and cases within 24 hours (negatives included)."""
    return (
        fact.groupBy("agent_id", "agent_name", "agent_experience", "agent_state")
        .agg(
            *_resolution_measures(),
            F.count_if(F.col("resolution_hours") <= 24).cast("bigint").alias("cases_resolved_within_24h"),
        )
        .select(*AGENT_PERFORMANCE_COLUMNS)
    )
