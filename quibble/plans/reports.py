"""Reports over the complaint fact and the dimensions.

All of them are grouped aggregates (hash aggregation with map-side partial
aggregation, so a customer or agent holding a large share of rows is
pre-combined on every partition) or windows over already-aggregated rows,
whose partitions are small by construction.  Where a window must run over
complaint rows of one customer, the rows are first split by day so that a hot
customer is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quibble.functions import normalized_label
from quibble.operators.joins import size_checked_broadcast

CHANNEL_ORDER = ("call_center", "social_media", "website")


def _resolution_measures(count_name: str = "complaints"):
    return [
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col("resolved_flag")).cast("bigint").alias("resolved"),
        F.avg("resolution_hours").alias("avg_resolution_hours"),
    ]


def complaints_by_segment(fact: DataFrame) -> DataFrame:
    """Volume, resolved count and mean hours per customer segment and channel;
    unknown customers fall in the NULL segment."""
    return fact.groupBy("customer_segment", "channel").agg(*_resolution_measures())


def segment_population(customers_dim: DataFrame) -> DataFrame:
    """Customers, customers with a birth date and their mean age per
    segment."""
    return customers_dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("age").alias("with_birth_date"),
        F.avg("age").alias("avg_age"),
    )


def category_resolution_summary(fact: DataFrame) -> DataFrame:
    """Per channel and normalised category: volume, resolved, mean hours."""
    return (
        fact.withColumn("category", normalized_label(F.col("complaint_category")))
        .groupBy("channel", "category")
        .agg(*_resolution_measures())
    )


def monthly_channel_trend(fact: DataFrame) -> DataFrame:
    """Per month of the request day and channel: complaints, resolved and
    distinct customers."""
    return (
        fact.withColumn("month", F.trunc(F.to_date("request_day"), "month"))
        .groupBy("month", "channel")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.count_if(F.col("resolved_flag")).cast("bigint").alias("resolved"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def hourly_request_profile(fact: DataFrame) -> DataFrame:
    """Complaints per channel, ISO weekday (1 = Monday) and hour of request."""
    return (
        fact.where(F.col("request_date").isNotNull())
        .select(
            "channel",
            (F.weekday("request_date") + 1).cast("int").alias("weekday"),
            F.hour("request_date").cast("int").alias("hour"),
        )
        .groupBy("channel", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def agent_state_summary(fact: DataFrame) -> DataFrame:
    """Workload and speed per agent state and experience level."""
    return fact.groupBy("agent_state", "agent_experience").agg(
        F.count_distinct("agent_id").alias("agents"),
        *_resolution_measures(),
        F.count_if(F.col("resolution_hours") <= 24).cast("bigint").alias("within_24h"),
    ).select("agent_state", "agent_experience", "agents", "complaints", "resolved",
             "avg_resolution_hours", "within_24h")


def sla_breach_daily(fact: DataFrame) -> DataFrame:
    """Per request day and channel: timed complaints and those over 24 h."""
    return (
        fact.where(F.col("resolution_hours").isNotNull())
        .groupBy("request_day", "channel")
        .agg(
            F.count(F.lit(1)).alias("timed"),
            F.count_if(F.col("resolution_hours") > 24).cast("bigint").alias("breached"),
        )
        .withColumn("breach_share", F.col("breached") / F.col("timed"))
    )


def unknown_references(
    fact: DataFrame,
    customers_dim: DataFrame,
    agents: DataFrame,
    customers_bound: DataFrame | None = None,
    agents_bound: DataFrame | None = None,
) -> DataFrame:
    """Per channel: complaints with a missing or unknown customer or agent.

    The dimensions are joined as de-duplicated key sets, each broadcast when
    its size (or the given upper bound) allows it."""
    customer_keys = customers_dim.select(F.col("customer_id").alias("_known_customer")).where(
        F.col("_known_customer").isNotNull()
    ).distinct()
    agent_keys = agents.select(F.col("id").alias("_known_agent")).where(F.col("_known_agent").isNotNull()).distinct()
    flagged = (
        fact.select("channel", "customer_id", "agent_id")
        .join(
            size_checked_broadcast(customer_keys, upper_bound=customers_bound),
            F.col("customer_id") == F.col("_known_customer"),
            "left",
        )
        .join(
            size_checked_broadcast(agent_keys, upper_bound=agents_bound),
            F.col("agent_id") == F.col("_known_agent"),
            "left",
        )
    )
    return flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known_customer").isNull()).cast("bigint").alias(
            "unknown_customer"
        ),
        F.count_if(F.col("agent_id").isNull()).cast("bigint").alias("null_agent"),
        F.count_if(F.col("agent_id").isNotNull() & F.col("_known_agent").isNull()).cast("bigint").alias(
            "unknown_agent"
        ),
    )


def customer_complaint_summary(fact: DataFrame) -> DataFrame:
    """Per customer id: complaints in total and per channel, resolved, first
    and last request time."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            *[F.count_if(F.col("channel") == c).cast("bigint").alias(c) for c in CHANNEL_ORDER],
            F.count_if(F.col("resolved_flag")).cast("bigint").alias("resolved"),
            F.min("request_date").alias("first_request"),
            F.max("request_date").alias("last_request"),
        )
    )


def cross_channel_customers(fact: DataFrame) -> DataFrame:
    """Customers with complaints in all three channels, counts per channel."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*[F.count_if(F.col("channel") == c).cast("bigint").alias(c) for c in CHANNEL_ORDER])
    )
    return per_customer.where((F.col("call_center") > 0) & (F.col("social_media") > 0) & (F.col("website") > 0))


def first_contact_channel(fact: DataFrame) -> DataFrame:
    """Each customer's earliest complaint (request time, then channel, then
    complaint id).  A grouped minimum, so partial aggregation absorbs hot
    customers."""
    first = (
        fact.where(F.col("customer_id").isNotNull() & F.col("request_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("request_date", "channel", "complaint_id")).alias("first"))
    )
    return first.select(
        "customer_id",
        F.col("first.channel").alias("first_channel"),
        F.col("first.complaint_id").alias("first_complaint_id"),
        F.col("first.request_date").alias("first_request"),
    )


def customer_complaint_gaps(fact: DataFrame) -> DataFrame:
    """For each complaint, the previous complaint time of the same customer
    on any channel (order: request time, channel, complaint id).

    The ordering window runs per (customer, request day), so one customer's
    rows are spread over as many tasks as it has active days.  The first row
    of each day then takes its predecessor from the last row of the
    customer's previous active day, found from a per-day aggregate."""
    rows = fact.where(F.col("customer_id").isNotNull() & F.col("request_date").isNotNull()).select(
        "channel", "complaint_id", "customer_id", "request_date", F.to_date("request_date").alias("_day")
    )
    order = [F.col("request_date"), F.col("channel").asc_nulls_first(), F.col("complaint_id").asc_nulls_first()]
    in_day = Window.partitionBy("customer_id", "_day").orderBy(*order)
    ranked = rows.withColumn("_prev_in_day", F.lag("request_date").over(in_day))
    last_of_day = rows.groupBy("customer_id", "_day").agg(F.max("request_date").alias("_day_last"))
    prev_day_last = last_of_day.withColumn(
        "_prev_day_last",
        F.lag("_day_last").over(Window.partitionBy("customer_id").orderBy("_day")),
    ).select("customer_id", "_day", "_prev_day_last")
    joined = ranked.join(prev_day_last, ["customer_id", "_day"], "left")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    return joined.select(
        "channel",
        "complaint_id",
        "customer_id",
        "request_date",
        prev.alias("prev_request_date"),
        F.timestamp_diff("SECOND", prev, F.col("request_date")).alias("gap_seconds"),
    )


def agent_daily_workload(fact: DataFrame) -> DataFrame:
    """Complaints, resolutions and distinct customers per agent and day."""
    return (
        fact.where(F.col("agent_id").isNotNull() & F.col("request_day").isNotNull())
        .groupBy("agent_id", "request_day")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.count_if(F.col("resolved_flag")).cast("bigint").alias("resolved"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def top_agents_per_state(performance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` agents with most resolved complaints in each state (ties to
    the smaller agent id)."""
    ranked = performance.where(F.col("agent_id").isNotNull() & F.col("agent_state").isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("agent_state").orderBy(F.col("total_resolved").desc(), F.col("agent_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "agent_state", F.col("rank").cast("int"), "agent_id", "agent_name", "total_resolved"
    )


def top_categories_per_channel(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent normalised categories of each channel."""
    counts = (
        fact.withColumn("category", normalized_label(F.col("complaint_category")))
        .where(F.col("category").isNotNull())
        .groupBy("channel", "category")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("channel").orderBy(F.col("complaints").desc(), F.col("category"))),
    )
    return ranked.where(F.col("rank") <= k).select("channel", F.col("rank").cast("int"), "category", "complaints")


def rolling_7day_volume(fact: DataFrame) -> DataFrame:
    """Daily complaints per channel with the trailing seven-day total, over
    every day between the first and last request day (gaps filled with 0)."""
    daily = (
        fact.where(F.col("request_day").isNotNull())
        .groupBy("channel", F.to_date("request_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    # One row per channel; the overall span is a window over those few rows.
    everywhere = Window.partitionBy()
    spans = daily.groupBy("channel").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    grid = (
        spans.withColumn("first_day", F.min("first_day").over(everywhere))
        .withColumn("last_day", F.max("last_day").over(everywhere))
        .select("channel", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    )
    filled = grid.join(daily, ["channel", "day"], "left").fillna(0, ["complaints"])
    trailing = Window.partitionBy("channel").orderBy("day").rowsBetween(-6, 0)
    return filled.select("channel", "day", "complaints", F.sum("complaints").over(trailing).alias("trailing_7d"))


BACKLOG_FIRST_DAY = dt.date(2024, 1, 1)
BACKLOG_LAST_DAY = dt.date(2024, 6, 30)


def daily_open_backlog(
    fact: DataFrame, first_day: dt.date = BACKLOG_FIRST_DAY, last_day: dt.date = BACKLOG_LAST_DAY
) -> DataFrame:
    """Complaints still open at the end of each day, per channel.

    Each complaint contributes +1 on the day it was requested and -1 on the
    day it was resolved (only when that is a later day), both from one pass.  A
    channel's changes are at most one a day, so they fit in one row, from which
    its calendar is filled."""
    start, end = F.lit(first_day), F.lit(last_day)
    rows = fact.where(F.col("request_date").isNotNull()).select(
        "channel", F.to_date("request_date").alias("opened"), F.to_date("resolution_date").alias("closed")
    )
    later = F.coalesce(F.col("closed") > F.col("opened"), F.lit(False))
    opens = F.when((F.col("closed").isNull() | later) & (F.col("opened") <= end), 1).otherwise(0)
    closes = F.when(later & (F.col("closed") <= end), -1).otherwise(0)
    changes = F.array(
        F.struct(F.greatest(F.least("opened", end), start).alias("day"), opens.alias("delta")),
        F.struct(F.greatest(F.least(F.coalesce("closed", end), end), start).alias("day"), closes.alias("delta")),
    )
    deltas = rows.select("channel", F.inline(changes)).groupBy("channel", "day").agg(F.sum("delta").alias("delta"))
    by_day = deltas.groupBy("channel").agg(F.map_from_entries(F.collect_list(F.struct("day", "delta"))).alias("deltas"))
    filled = by_day.select("channel", "deltas", F.explode(F.sequence(start, end)).alias("day")).select(
        "channel", "day", F.coalesce(F.try_element_at("deltas", F.col("day")), F.lit(0)).alias("delta")
    )
    running = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("channel", "day", F.sum("delta").over(running).cast("bigint").alias("open_complaints"))


def resolution_hours_distribution(fact: DataFrame) -> DataFrame:
    """Complaints per channel and whole resolution hours, with the running
    share of timed complaints up to each value."""
    counts = fact.groupBy("channel", "resolution_hours").agg(F.count(F.lit(1)).alias("complaints"))
    timed = counts.where(F.col("resolution_hours").isNotNull())
    upto = Window.partitionBy("channel").orderBy("resolution_hours").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("channel")
    shares = timed.withColumn(
        "cumulative_share", F.sum("complaints").over(upto) / F.sum("complaints").over(total)
    )
    untimed = counts.where(F.col("resolution_hours").isNull()).withColumn(
        "cumulative_share", F.lit(None).cast("double")
    )
    return shares.unionByName(untimed)


def status_vs_resolution(fact: DataFrame) -> DataFrame:
    """Normalised stated status against the derived resolved flag."""
    return (
        fact.withColumn("status", normalized_label(F.col("resolution_status")))
        .groupBy("channel", "status", "resolved_flag")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def email_collisions(customers_dim: DataFrame) -> DataFrame:
    """Lower-cased emails held by two or more customer ids, with the sorted
    id list.  Pairs are de-duplicated before grouping, so each group holds
    exactly the ids that end up in its output list."""
    pairs = customers_dim.where(F.col("email").isNotNull() & F.col("customer_id").isNotNull()).select(
        "email", "customer_id"
    ).distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("n_customers") >= 2)
    )


def preview_complaints(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows by channel then complaint id (NULLs first);
    Spark plans this as a per-partition top-n followed by a merge."""
    return fact.orderBy(F.col("channel").asc_nulls_first(), F.col("complaint_id").asc_nulls_first()).limit(n)


REPEAT_WINDOW_DAYS = 7


def repeat_contact_rate(fact: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per channel: resolved complaints, and how many of them were followed by
    another complaint of the same customer (any channel) within ``days``
    days after the case closed, a first-contact-resolution measure.

    A case closes at the later of its request and resolution times.  The next
    request after that moment is found without pairing complaints: within the
    closing day, a window over that customer's requests and closings of the
    day; otherwise the first request of the customer's next active day, from
    a per-(customer, day) aggregate.  One customer's rows are therefore
    spread over as many tasks as it has active days."""
    known = fact.where(F.col("customer_id").isNotNull() & F.col("request_date").isNotNull())
    # Both moments of a complaint come from one pass over the fact.
    request = F.struct(F.col("request_date").alias("_at"), F.lit(0).alias("_kind"))
    closing = F.struct(F.greatest("request_date", "resolution_date").alias("_at"), F.lit(1).alias("_kind"))
    moments = F.when(F.col("resolution_date").isNull(), F.array(request)).otherwise(F.array(request, closing))
    events = known.select("customer_id", "channel", F.inline(moments)).withColumn("_day", F.to_date("_at"))
    # Requests at the very moment of a closing sort before it, so only later
    # requests follow it.  The windows run backwards in time: a frame that only
    # grows costs one step per row.
    within_day = Window.partitionBy("customer_id", "_day").orderBy(F.desc("_at"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_request = F.when(F.col("_kind") == 0, F.col("_at"))
    marked = events.withColumn("_next_same_day", F.min(later_request).over(within_day))
    # Every day with an event, and the first request of that day (NULL when
    # the day only has closings).
    per_day = events.groupBy("customer_id", "_day").agg(F.min(later_request).alias("_first"))
    later_days = Window.partitionBy("customer_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    next_day_first = per_day.withColumn("_next_later_day", F.min("_first").over(later_days)).select(
        "customer_id", "_day", "_next_later_day"
    )
    closed = marked.where(F.col("_kind") == 1).join(next_day_first, ["customer_id", "_day"], "left")
    resolved = closed.withColumn("_nxt", F.coalesce(F.col("_next_same_day"), F.col("_next_later_day")))
    repeated = F.col("_nxt").isNotNull() & (F.col("_nxt") <= F.col("_at") + F.expr(f"INTERVAL {int(days)} DAYS"))
    return resolved.groupBy("channel").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.count_if(repeated).cast("bigint").alias("repeated"),
    ).withColumn("repeat_share", F.col("repeated") / F.col("resolved"))


def complaint_cases(complaints: DataFrame, gap_days: int = 7) -> DataFrame:
    """Repeated complaints of a customer about one category, on any channel,
    joined into cases.  A case goes on while at most ``gap_days`` times 24 hours
    (one day at least) lie between one complaint and the next.

    Complaints of one day are always in one case, so days are added up first.
    The window then sees a row for each day on which a customer complained, and
    no task holds all complaints of a busy one."""
    if gap_days < 1:
        raise ValueError("gap_days must be 1 or more")
    owner = ["customer_id", "category"]
    days = (
        complaints.where(F.col("customer_id").isNotNull() & F.col("request_date").isNotNull())
        .withColumn("category", F.lower(F.regexp_replace("complaint_category", r"(?U)^\s+|\s+$", "")))
        .groupBy(*owner, F.to_date("request_date").alias("day"))
        .agg(
            F.min("request_date").alias("first_request"),
            F.max("request_date").alias("last_request"),
            F.count(F.lit(1)).alias("complaints"),
            F.collect_set("channel").alias("channels"),
            F.count_if(~F.col("resolved_flag")).alias("unresolved"),
        )
    )
    order = Window.partitionBy(*owner).orderBy("day")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_request").over(order), F.col("first_request"))
    starts = F.coalesce(gap > gap_days * 86_400_000_000, F.lit(True)).cast("int")
    return (
        days.withColumn("starts", starts)
        .withColumn("case_no", F.sum("starts").over(order).cast("bigint"))
        .groupBy(*owner, "case_no")
        .agg(
            F.min("first_request").alias("first_request"),
            F.max("last_request").alias("last_request"),
            F.sum("complaints").alias("complaints"),
            F.size(F.array_distinct(F.flatten(F.collect_set("channels")))).cast("bigint").alias("channels"),
            F.sum("unresolved").cast("bigint").alias("unresolved"),
        )
    )


def agent_workload_skew(complaints: DataFrame) -> DataFrame:
    """Per request day, the share of complaints that the busiest 1 % of agents
    (rounded up) handled.

    Agents are counted by their number of complaints, and the busiest are read
    off that histogram.  It has few rows a day, so no day's agents are sorted,
    and agents with equal numbers need no order."""
    agents = (
        complaints.where(F.col("agent_id").isNotNull() & F.col("request_day").isNotNull())
        .groupBy("request_day", "agent_id")
        .agg(F.count(F.lit(1)).alias("handled"))
    )
    histogram = agents.groupBy("request_day", "handled").agg(F.count(F.lit(1)).alias("alike"))
    day = Window.partitionBy("request_day")
    busier = day.orderBy(F.col("handled").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = histogram.withColumns(
        {"agents": F.sum("alike").over(day), "before": F.coalesce(F.sum("alike").over(busier), F.lit(0))}
    ).withColumn("busiest", F.expr("(agents + 99) div 100"))
    counted = F.greatest(F.least(F.col("alike"), F.col("busiest") - F.col("before")), F.lit(0))
    return (
        ranked.groupBy("request_day")
        .agg(
            F.sum(F.col("handled") * F.col("alike")).alias("complaints"),
            F.max("agents").alias("agents"),
            F.max("busiest").alias("busiest_agents"),
            F.sum(F.col("handled") * counted).alias("busiest_complaints"),
        )
        .withColumn("busiest_share", F.col("busiest_complaints") / F.col("complaints"))
    )
