"""Ready-to-run jobs: each takes a session and the folder of a data set and
returns the resulting DataFrame.

The folder holds the landed rows of the five sources (``customer_rows``,
``agent_roster``, ``call_log_rows``, ``social_posts``, ``web_form_rows``) and
the landing listing, load ledger and web-form catalog (see
:mod:`quibble.sources.tables`).  Jobs that must keep state between runs
(publishing, merges, streams) write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.operators import approx, sampling
from quibble.plans import audit, curated, daily_store, gold, identity, incremental, quality, refresh, reports
from quibble.session import new_run_dir, prepare, shared_dir
from quibble.sources import landing
from quibble.sources.tables import CONTROL_TABLES, LANDED_TABLES, DataSet


class Layers:
    """The curated and gold tables of one data set, built lazily from its
    landed rows."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date = gold.DEFAULT_AS_OF):
        prepare(spark)
        self.spark = spark
        self.data = DataSet(spark, folder)
        self.as_of = as_of

    def agents(self) -> DataFrame:
        return curated.curated_agents(self.data.agent_roster)

    def customers(self) -> DataFrame:
        return curated.curated_customers(self.data.customer_rows)

    def calls(self) -> DataFrame:
        return curated.curated_call_center_logs(self.data.call_log_rows)

    def social(self) -> DataFrame:
        return curated.curated_social_media(self.data.social_posts)

    def web(self) -> DataFrame:
        return curated.curated_website_forms(self.data.web_form_rows)

    def curated_tables(self) -> dict[str, DataFrame]:
        return {
            "agents": self.agents(),
            "call_center_logs": self.calls(),
            "customers": self.customers(),
            "social_media": self.social(),
            "website_complaint_forms": self.web(),
        }

    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers(), self.as_of)

    def dim_agents(self) -> DataFrame:
        return gold.dim_agents(self.agents())

    def complaints(self) -> DataFrame:
        """The fact without attributes of customers and agents."""
        return gold.measured_complaints(self.calls(), self.social(), self.web())

    def fact(self) -> DataFrame:
        return gold.fct_all_complaints(
            self.calls(),
            self.social(),
            self.web(),
            self.dim_customers(),
            self.agents(),
            customers_bound=self.data.customer_rows,
            agents_bound=self.data.agent_roster,
        )


# Curated layer -------------------------------------------------------------


def curated_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed agents, title-cased names, newest roster row per agent id."""
    return Layers(spark, folder).agents()


def curated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers (strict dates), newest row per customer id."""
    return Layers(spark, folder).customers()


def curated_call_center_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call logs (strict casts), newest row per call id."""
    return Layers(spark, folder).calls()


def curated_social_media(spark: SparkSession, folder: str) -> DataFrame:
    """Typed social-media complaints (lenient dates), newest per complaint id."""
    return Layers(spark, folder).social()


def curated_website_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Typed web-form complaints (lenient dates), newest per request id."""
    return Layers(spark, folder).web()


def latest_landed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Landed call-log rows with repeated landings of a call collapsed to the
    newest one."""
    prepare(spark)
    return curated.latest_landed_calls(DataSet(spark, folder).call_log_rows)


def pack_call_logs_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Landed call-log rows as raw-layer objects (one variant per row)."""
    prepare(spark)
    return curated.pack_variant(DataSet(spark, folder).call_log_rows)


def check_curated_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The 29 curated-layer checks."""
    return quality.check_curated_layer(Layers(spark, folder).curated_tables())


# Gold layer ------------------------------------------------------------------


def dim_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agent dimension."""
    return Layers(spark, folder).dim_agents()


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with segments as of 2024-07-01."""
    return Layers(spark, folder).dim_customers()


def fct_all_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The complaint fact over all three channels."""
    return Layers(spark, folder).fact()


def agg_daily_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Daily complaint metrics per channel."""
    return gold.agg_daily_complaints(Layers(spark, folder).complaints())


def agg_agent_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent complaint metrics."""
    return gold.agg_agent_performance(Layers(spark, folder).fact())


def check_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 gold-layer checks."""
    layers = Layers(spark, folder)
    return quality.check_gold_layer(
        {
            "fct_all_complaints": layers.fact(),
            "dim_customers": layers.dim_customers(),
            "dim_agents": layers.dim_agents(),
        }
    )


# Reports -------------------------------------------------------------------


def complaints_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complaints_by_segment(Layers(spark, folder).fact())


def segment_population(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_population(Layers(spark, folder).dim_customers())


def category_resolution_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_resolution_summary(Layers(spark, folder).complaints())


def monthly_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_channel_trend(Layers(spark, folder).complaints())


def hourly_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_request_profile(Layers(spark, folder).complaints())


def agent_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_state_summary(Layers(spark, folder).fact())


def sla_breach_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_breach_daily(Layers(spark, folder).complaints())


def unknown_references(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.unknown_references(
        layers.fact(),
        layers.dim_customers(),
        layers.agents(),
        customers_bound=layers.data.customer_rows,
        agents_bound=layers.data.agent_roster,
    )


def customer_complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_complaint_summary(Layers(spark, folder).complaints())


def customer_complaint_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_complaint_gaps(Layers(spark, folder).complaints())


def agent_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_daily_workload(Layers(spark, folder).complaints())


def top_agents_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_agents_per_state(gold.agg_agent_performance(Layers(spark, folder).fact()))


def top_categories_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_per_channel(Layers(spark, folder).complaints())


def rolling_7day_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_7day_volume(Layers(spark, folder).complaints())


def daily_open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_open_backlog(Layers(spark, folder).complaints())


def resolution_hours_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_hours_distribution(Layers(spark, folder).complaints())


def first_contact_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_contact_channel(Layers(spark, folder).complaints())


def cross_channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_channel_customers(Layers(spark, folder).complaints())


def repeat_contact_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved complaints per channel followed by another complaint of the
    same customer within seven days."""
    return reports.repeat_contact_rate(Layers(spark, folder).complaints())


def status_vs_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_vs_resolution(Layers(spark, folder).complaints())


def complaint_cases(spark: SparkSession, folder: str, gap_days: int = 7) -> DataFrame:
    """Repeated complaints about the same matter joined into cases."""
    return reports.complaint_cases(Layers(spark, folder).complaints(), gap_days)


def agent_workload_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's complaints handled by the busiest 1 % of agents."""
    return reports.agent_workload_skew(Layers(spark, folder).complaints())


def email_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.email_collisions(Layers(spark, folder).dim_customers())


def preview_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_complaints(Layers(spark, folder).fact())


# Landing area and audits ---------------------------------------------------

DEFAULT_MANIFEST_SOURCE = "call_center_logs"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return DataSet(spark, folder).landed_files


def file_manifest(spark: SparkSession, folder: str, source: str = DEFAULT_MANIFEST_SOURCE) -> DataFrame:
    """Manifest of one source's landed files (folder markers left out)."""
    return landing.file_manifest(_listing(spark, folder), source)


def scan_landing_source(spark: SparkSession, folder: str, source: str = DEFAULT_MANIFEST_SOURCE) -> DataFrame:
    """One source's landed Parquet objects over all load dates."""
    return landing.scan_landing_source(_listing(spark, folder), source)


def reject_bad_inputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed objects split into loadable files and rejects with a reason;
    both lists are written as tables and read back together."""
    classified = landing.classify_landed_objects(_listing(spark, folder))
    out = out or new_run_dir(spark, "landing-rejects")
    paths = landing.write_accepted_and_rejected(classified, out)
    return spark.read.parquet(paths["accepted"]).unionByName(spark.read.parquet(paths["rejected"]))


def discover_form_tables(spark: SparkSession, folder: str, schema: str = "public") -> DataFrame:
    """Web-form tables to ingest from the database catalog, numbered by name."""
    prepare(spark)
    return landing.discover_form_tables(DataSet(spark, folder).form_tables, schema)


def due_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed Parquet files whose current version is not in the load ledger."""
    data = DataSet(prepare(spark), folder)
    return landing.due_files(data.landed_files, data.load_ledger)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the landed tables and the control tables."""
    data = DataSet(prepare(spark), folder)
    names = [*LANDED_TABLES, *CONTROL_TABLES]
    return audit.layer_row_counts({name: getattr(data, name) for name in names})


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns landed per source file and load time."""
    data = DataSet(prepare(spark), folder)
    return audit.load_audit(
        {
            "call_center_logs": data.call_log_rows,
            "social_media": data.social_posts,
            "website_complaints": data.web_form_rows,
            "customers": data.customer_rows,
        }
    )


def reconcile_landing_to_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What became of every landed complaint row.  Keys on which the fact and the
    landings disagree are written to ``<root>/unreconciled``."""
    layers = Layers(spark, folder)
    data = layers.data
    landings = {"call_center": data.call_log_rows, "social_media": data.social_posts, "website": data.web_form_rows}
    root = root or new_run_dir(spark, "reconciliation")
    audit.unreconciled_keys(landings, layers.fact()).write.mode("overwrite").parquet(f"{root}/unreconciled")
    return audit.reconcile_landings(landings)


def duplicate_landing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys landed more than once per source."""
    data = DataSet(prepare(spark), folder)
    return audit.duplicate_landing_keys(
        {
            "customers": (data.customer_rows, "customer_id"),
            "agents": (data.agent_roster, "iD"),
            "call_center_logs": (data.call_log_rows, "call_id"),
            "social_media": (data.social_posts, "complaint_id"),
            "website_complaints": (data.web_form_rows, "request_id"),
        }
    )


def unparsed_date_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Date texts lost to the lenient parse, written as a report table."""
    data = DataSet(prepare(spark), folder)
    report = audit.unparsed_date_values(data.social_posts, data.web_form_rows)
    out = out or new_run_dir(spark, "unparsed-date-values")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def web_form_table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows and request span per discoverable web-form table."""
    data = DataSet(prepare(spark), folder)
    tables = landing.discover_form_tables(data.form_tables, "public")
    return audit.web_form_table_coverage(tables, data.web_form_rows)


def agent_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """State or experience changes between roster snapshots."""
    return audit.agent_roster_changes(DataSet(prepare(spark), folder).agent_roster)


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from request to landing per channel."""
    layers = Layers(spark, folder)
    return audit.arrival_lag_profile(layers.calls(), layers.social(), layers.web())


# Approximate summaries, sampling and identity ------------------------------


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per request day and channel."""
    fact = Layers(spark, folder).fact()
    return approx.approx_distinct_per_group(fact, ["request_day", "channel"], "customer_id")


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile resolution hours per channel."""
    fact = Layers(spark, folder).fact()
    q = approx.approx_quantiles(fact, ["channel"], "resolution_hours", [0.5, 0.9, 0.99])
    return q.select(
        "channel",
        "n_timed",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers behind at least one percent of all complaints."""
    return approx.heavy_hitters(Layers(spark, folder).fact(), "customer_id", 0.01)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240701


def sample_complaints_by_channel(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Reproducible one-percent sample of the fact, drawn per row."""
    fact = Layers(spark, folder).fact().select(*SAMPLE_COLUMNS)
    return sampling.bernoulli_sample(fact, fraction, seed)


SAMPLE_COLUMNS = [
    "channel",
    "complaint_id",
    "customer_id",
    "agent_id",
    "complaint_category",
    "request_date",
    "resolution_date",
    "resolution_status",
    "resolved_flag",
    "resolution_hours",
    "request_day",
]


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked directly or transitively by a shared email."""
    rows = DataSet(prepare(spark), folder).customer_rows
    shared_dir(spark)
    return identity.customer_identity_clusters(rows)


# Incremental and gated jobs -------------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_TS = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)


def _before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("load_timestamp") < F.lit(cutoff))


def _from(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("load_timestamp") >= F.lit(cutoff))


def upsert_curated_complaints(
    spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Stored curated call table built from landings before ``cutoff``, then
    merged with the later landings by call id."""
    rows = DataSet(prepare(spark), folder).call_log_rows
    table = incremental.BucketedTable(spark, root or new_run_dir(spark, "curated-calls"), "call_id")
    incremental.create_call_table(table, _before(rows, cutoff))
    incremental.upsert_calls(table, _from(rows, cutoff))
    return table.rows().select(*curated.CALL_COLUMNS)


def customer_history_scd2(
    spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Versioned customer history: stored from the landings before
    ``cutoff``, then merged with the later landings."""
    rows = DataSet(prepare(spark), folder).customer_rows
    table = incremental.BucketedTable(spark, root or new_run_dir(spark, "customer-history"), "customer_id")
    incremental.create_customer_history(table, _before(rows, cutoff))
    incremental.merge_customer_history(table, _from(rows, cutoff))
    return incremental.stored_customer_history(table)


def incremental_daily_refresh(
    spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Daily aggregate stored from landings before ``cutoff``; the later
    landings then replace only the days they touch."""
    data = DataSet(prepare(spark), folder)
    store = daily_store.DailyAggregateStore(spark, root or new_run_dir(spark, "daily-refresh"))
    channels = {"call_center": data.call_log_rows, "social_media": data.social_posts, "website": data.web_form_rows}
    store.apply_and_refresh({c: _before(rows, cutoff) for c, rows in channels.items()})
    store.apply_and_refresh({c: _from(rows, cutoff) for c, rows in channels.items()})
    return store.daily()


def _refresh(
    spark: SparkSession,
    folder: str,
    root: str | None,
    run_ts: dt.datetime,
    as_of: dt.date = gold.DEFAULT_AS_OF,
    landing_root: str | None = None,
    listing: DataFrame | None = None,
) -> refresh.Refresh:
    data = DataSet(prepare(spark), folder)
    return refresh.Refresh(
        spark,
        root or new_run_dir(spark, "daily-refresh"),
        {name: getattr(data, name) for name in LANDED_TABLES},
        data.landed_files if listing is None else listing,
        data.load_ledger,
        run_ts,
        as_of,
        landing_root,
    )


def run_daily_refresh(
    spark: SparkSession,
    folder: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    root: str | None = None,
    as_of: dt.date = gold.DEFAULT_AS_OF,
    landing_root: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """The whole daily job; returns its run report.

    ``landing_root`` is the folder that the paths of the listing are relative
    to; its due files are copied into the raw tables first.  ``listing`` takes
    the place of the stored one."""
    return _refresh(spark, folder, root, run_ts, as_of, landing_root, listing).run()


def resume_daily_refresh(
    spark: SparkSession,
    folder: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    root: str | None = None,
    stopped_after: str = "curated_checks",
    landing_root: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """A daily run stopped after ``stopped_after`` and started again with the
    same run time; finished steps are skipped."""
    root = root or new_run_dir(spark, "daily-refresh")
    start = lambda: _refresh(spark, folder, root, run_ts, landing_root=landing_root, listing=listing)
    start().run(stop_after=stopped_after)
    return start().run()


def publish_gold_gated(
    spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Gold is published only when every curated and gold check passed."""
    run = _refresh(spark, folder, root, run_ts)
    run.run()
    return run.gate_report()
