"""Curated layer: typed, de-duplicated tables built from the raw landings.

Each model is one projection (field extraction and casts) followed by the
newest-row-per-key rule, because every daily landing of an unchanged source
repeats its keys.  Customers and call logs are typed strictly: a value that
does not fit its type fails the job instead of turning into NULL.  Social
media and web forms are typed leniently, since their dates come in several
layouts and junk must not stop the load.

The inputs are the landed rows with their original column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.functions import (
    blank_to_null,
    epoch_or_text_timestamp,
    lenient_date,
    lenient_timestamp,
    strict_date,
    strict_timestamp,
    strict_whole_number,
    title_case,
    utc_wall_clock,
)
from quibble.operators.dedupe import latest_per_key

AGENT_COLUMNS = ["id", "experience", "state", "ingestion_timestamp", "load_timestamp", "name"]

CUSTOMER_COLUMNS = [
    "customer_id",
    "name",
    "email",
    "gender",
    "date_of_birth",
    "signup_date",
    "address",
    "source_file",
    "ingestion_timestamp",
    "load_timestamp",
]

CALL_COLUMNS = [
    "complaint_category",
    "record_id",
    "agent_id",
    "call_id",
    "call_logs_generation_date",
    "call_end_time",
    "call_start_time",
    "customer_id",
    "resolution_status",
    "source_file",
    "ingestion_timestamp",
    "load_timestamp",
]

SOCIAL_COLUMNS = [
    "complaint_id",
    "customer_id",
    "agent_id",
    "media_channel",
    "resolution_status",
    "source_file",
    "complaint_category",
    "request_date",
    "resolution_date",
    "complaint_generation_date",
    "ingestion_timestamp",
    "load_timestamp",
]

WEB_COLUMNS = [
    "request_id",
    "customer_id",
    "agent_id",
    "resolution_status",
    "source_file",
    "complaint_category",
    "request_date",
    "resolution_date",
    "webform_generation_date",
    "ingestion_timestamp",
    "load_timestamp",
]


def _others(columns: list[str], *used: str) -> list[str]:
    return [c for c in columns if c not in used]


def type_agents(roster: DataFrame) -> DataFrame:
    """Agent roster rows typed, with title-cased names; no de-duplication."""
    return roster.select(
        F.col("iD").cast("bigint").alias("id"),
        F.col("experience").cast("string").alias("experience"),
        F.col("state").cast("string").alias("state"),
        utc_wall_clock(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"),
        title_case(F.col("NamE")).alias("name"),
    )


AGENT_TIE_COLUMNS = ["name", "experience", "state", "ingestion_timestamp"]


def curated_agents(roster: DataFrame) -> DataFrame:
    """One row per agent id from the newest roster snapshot holding it; ties
    keep the smallest name, experience and state."""
    return latest_per_key(type_agents(roster), ["id"], AGENT_TIE_COLUMNS).select(*AGENT_COLUMNS)


def curated_customers(rows: DataFrame) -> DataFrame:
    """Customer rows typed strictly, newest row per customer id; text is kept
    exactly as landed."""
    typed = rows.select(
        F.col("customer_id"),
        F.col("name"),
        F.col("email"),
        F.col("Gender").alias("gender"),
        strict_date(F.col("date_of_birth"), "customers.date_of_birth").alias("date_of_birth"),
        strict_date(F.col("signup_date"), "customers.signup_date").alias("signup_date"),
        F.col("address"),
        F.col("source_file"),
        F.col("ingestion_timestamp").cast("bigint").alias("ingestion_timestamp"),
        utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"),
    )
    ties = _others(CUSTOMER_COLUMNS, "customer_id", "load_timestamp")
    return latest_per_key(typed, ["customer_id"], ties).select(*CUSTOMER_COLUMNS)


def type_call_center_logs(rows: DataFrame) -> DataFrame:
    """Call-log rows typed strictly, without de-duplication."""
    return rows.select(
        F.col("complaint_category"),
        F.col("unnamed_0").cast("bigint").alias("record_id"),
        strict_whole_number(F.col("agent_id"), "call_center_logs.agent_id").alias("agent_id"),
        F.col("call_id"),
        strict_date(F.col("callLogsGenerationDate"), "call_center_logs.call_logs_generation_date").alias(
            "call_logs_generation_date"
        ),
        strict_timestamp(F.col("call_end_time"), "call_center_logs.call_end_time").alias("call_end_time"),
        strict_timestamp(F.col("call_start_time"), "call_center_logs.call_start_time").alias("call_start_time"),
        F.col("customer_id"),
        F.col("resolutionstatus").alias("resolution_status"),
        F.col("source_file"),
        utc_wall_clock(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"),
    )


CALL_TIE_COLUMNS = ["source_file", "record_id", *_others(CALL_COLUMNS, "call_id", "load_timestamp", "source_file", "record_id")]


def curated_call_center_logs(rows: DataFrame) -> DataFrame:
    """Call logs typed strictly, newest row per call id (category case kept)."""
    return latest_per_key(type_call_center_logs(rows), ["call_id"], CALL_TIE_COLUMNS).select(*CALL_COLUMNS)


def type_social_media(rows: DataFrame) -> DataFrame:
    """Social-media rows typed (lenient dates, strict agent id), without
    de-duplication."""
    return rows.select(
        F.col("complaint_id"),
        F.col("customer_id"),
        strict_whole_number(F.col("agent_id"), "social_media.agent_id").alias("agent_id"),
        F.col("media_channel"),
        F.col("resolutionstatus").alias("resolution_status"),
        F.col("source_file"),
        title_case(F.col("complaint_category")).alias("complaint_category"),
        lenient_timestamp(blank_to_null(F.col("request_date"))).alias("request_date"),
        lenient_timestamp(blank_to_null(F.col("resolution_date"))).alias("resolution_date"),
        lenient_date(blank_to_null(F.col("MediaComplaintGenerationDate"))).alias("complaint_generation_date"),
        epoch_or_text_timestamp(blank_to_null(F.col("ingestion_timestamp").cast("string"))).alias(
            "ingestion_timestamp"
        ),
        utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"),
    )


SOCIAL_TIE_COLUMNS = ["source_file", *_others(SOCIAL_COLUMNS, "complaint_id", "load_timestamp", "source_file")]


def curated_social_media(rows: DataFrame) -> DataFrame:
    """Social-media complaints, newest row per complaint id."""
    return latest_per_key(type_social_media(rows), ["complaint_id"], SOCIAL_TIE_COLUMNS).select(*SOCIAL_COLUMNS)


def type_website_forms(rows: DataFrame) -> DataFrame:
    """Web-form rows typed like social media; the database table they came
    from is their lineage."""
    lineage = F.col("source_file") if "source_file" in rows.columns else F.col("source_table")
    return rows.select(
        F.col("request_id"),
        F.col("customer_id"),
        strict_whole_number(F.col("agent_id"), "website_complaint_forms.agent_id").alias("agent_id"),
        F.col("resolutionstatus").alias("resolution_status"),
        lineage.alias("source_file"),
        title_case(F.col("complaint_category")).alias("complaint_category"),
        lenient_timestamp(blank_to_null(F.col("request_date"))).alias("request_date"),
        lenient_timestamp(blank_to_null(F.col("resolution_date"))).alias("resolution_date"),
        lenient_date(blank_to_null(F.col("webFormGenerationDate"))).alias("webform_generation_date"),
        epoch_or_text_timestamp(blank_to_null(F.col("ingestion_timestamp").cast("string"))).alias(
            "ingestion_timestamp"
        ),
        utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"),
    )


WEB_TIE_COLUMNS = ["source_file", *_others(WEB_COLUMNS, "request_id", "load_timestamp", "source_file")]


def curated_website_forms(rows: DataFrame) -> DataFrame:
    """Web-form complaints, newest row per request id."""
    return latest_per_key(type_website_forms(rows), ["request_id"], WEB_TIE_COLUMNS).select(*WEB_COLUMNS)


RAW_CALL_TIE_COLUMNS = [
    "source_file",
    "unnamed_0",
    "customer_id",
    "agent_id",
    "complaint_category",
    "resolutionstatus",
    "call_start_time",
    "call_end_time",
    "callLogsGenerationDate",
    "ingestion_timestamp",
]


def latest_landed_calls(rows: DataFrame) -> DataFrame:
    """The newest landed row of each call id, values untouched; rows without
    a call id are all kept."""
    return latest_per_key(rows, ["call_id"], RAW_CALL_TIE_COLUMNS).select(*rows.columns)


def pack_variant(rows: DataFrame) -> DataFrame:
    """Each row as one semi-structured object keyed by its column names, as
    the raw layer stores landings; NULL values are kept as JSON nulls under
    their key."""
    return rows.select(F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("data"))
