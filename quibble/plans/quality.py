"""The declared checks of the curated and gold layers, and the gate between
layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quibble.operators.checks import table_checks, union_reports

# (table, not-null columns, unique columns) of the curated layer: 29 checks.
CURATED_CHECKS = [
    ("agents", ["id", "name", "ingestion_timestamp", "load_timestamp"], ["id"]),
    (
        "call_center_logs",
        ["record_id", "agent_id", "customer_id", "call_id", "ingestion_timestamp", "load_timestamp"],
        ["record_id", "call_id"],
    ),
    ("customers", ["customer_id", "name", "email", "signup_date"], ["customer_id", "email"]),
    ("social_media", ["complaint_id", "customer_id", "agent_id", "media_channel"], ["complaint_id"]),
    (
        "website_complaint_forms",
        ["request_id", "customer_id", "agent_id", "complaint_category"],
        ["request_id"],
    ),
]

# The gold layer: 8 checks.
GOLD_CHECKS = [
    ("fct_all_complaints", ["complaint_id", "channel", "customer_id", "agent_id"], []),
    ("dim_customers", ["customer_id"], ["customer_id"]),
    ("dim_agents", ["agent_id"], ["agent_id"]),
]


def run_checks(tables: dict[str, DataFrame], declared) -> DataFrame:
    """Report of the declared checks over the given tables."""
    parts = []
    for name, not_null, unique in declared:
        parts.extend(table_checks(tables[name], name, not_null, unique))
    return union_reports(parts)


def check_curated_layer(tables: dict[str, DataFrame]) -> DataFrame:
    """The 29 curated checks; ``tables`` maps agents, call_center_logs,
    customers, social_media and website_complaint_forms to their tables."""
    return run_checks(tables, CURATED_CHECKS)


def check_gold_layer(tables: dict[str, DataFrame]) -> DataFrame:
    """The 8 gold checks over fct_all_complaints, dim_customers and
    dim_agents."""
    return run_checks(tables, GOLD_CHECKS)
