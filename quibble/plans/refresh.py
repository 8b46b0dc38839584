"""The daily refresh: load once, build and check curated, build and check
gold, publish atomically, report.

Layout under a refresh root (a folder on shared storage)::

    <root>/raw/                          raw tables and their load ledger
    <root>/runs/<run id>/curated/<table>
    <root>/runs/<run id>/checks/{curated,gold}
    <root>/runs/<run id>/gold/<table>     staged gold of the run
    <root>/runs/<run id>/steps/<step>     marks a finished step
    <root>/runs/<run id>/report
    <root>/published/<run id>             one entry per published run

A run id is derived from the run time, so a restarted run finds the folder of
the stopped one.  Each step writes its outputs with ``overwrite`` and then
its step mark, so a restart skips finished steps and redoes an interrupted
one from its start.  Gold is staged inside the run folder and becomes
visible only when the run's entry is added under ``published`` — a single
small write after every check passed — so readers see the complete new gold
or the previous one, never a mix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quibble.operators.checks import all_passed
from quibble.plans import curated, gold, quality
from quibble.sources.raw import RawStore
from quibble.sources.tables import read_if_written

CURATED_TABLES = ["agents", "customers", "call_center_logs", "social_media", "website_complaint_forms"]
GOLD_TABLES = ["dim_agents", "dim_customers", "fct_all_complaints", "agg_daily_complaints", "agg_agent_performance"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("checks_failed", T.LongType()),
        T.StructField("published", T.BooleanType()),
    ]
)

STEPS = ["load", "curated", "curated_checks", "gold", "gold_checks", "publish", "report"]


def run_id_for(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


class Refresh:
    """One daily run over landed tables, resumable by run time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landed: dict[str, DataFrame],
        listing: DataFrame,
        ledger: DataFrame,
        run_ts: dt.datetime,
        as_of: dt.date = gold.DEFAULT_AS_OF,
        landing_root: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed = landed
        self.listing = listing
        self.ledger = ledger
        self.run_ts = run_ts
        self.as_of = as_of
        self.landing_root = landing_root
        self.run_id = run_id_for(run_ts)
        self.run_dir = f"{self.root}/runs/{self.run_id}"

    # storage helpers ---------------------------------------------------------

    def _exists(self, path: str) -> bool:
        return read_if_written(self.spark, path) is not None

    def _write(self, df: DataFrame, path: str) -> int:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).count()

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def step_done(self, step: str) -> bool:
        return self._exists(f"{self.run_dir}/steps/{step}")

    def _mark(self, step: str) -> None:
        self.spark.createDataFrame([(step, self.run_ts)], "step string, run_ts timestamp").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.run_dir}/steps/{step}")

    # steps -------------------------------------------------------------------

    def load(self) -> None:
        """Copy the due landed files into the raw tables.  Without a landing
        folder another job copies them, and this one has nothing to load."""
        if self.landing_root is not None:
            RawStore(self.spark, f"{self.root}/raw").load(self.listing, self.landing_root, self.run_ts, known=self.ledger)

    def build_curated(self) -> None:
        tables = {
            "agents": curated.curated_agents(self.landed["agent_roster"]),
            "customers": curated.curated_customers(self.landed["customer_rows"]),
            "call_center_logs": curated.curated_call_center_logs(self.landed["call_log_rows"]),
            "social_media": curated.curated_social_media(self.landed["social_posts"]),
            "website_complaint_forms": curated.curated_website_forms(self.landed["web_form_rows"]),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.run_dir}/curated/{name}")

    def curated(self, name: str) -> DataFrame:
        return self._read(f"{self.run_dir}/curated/{name}")

    def check_curated(self) -> None:
        report = quality.check_curated_layer({n: self.curated(n) for n in CURATED_TABLES})
        report.write.mode("overwrite").parquet(f"{self.run_dir}/checks/curated")

    def curated_passed(self) -> bool:
        return bool(all_passed(self._read(f"{self.run_dir}/checks/curated")).first()["passed"])

    def build_gold(self) -> None:
        gold_dir = f"{self.run_dir}/gold"
        agents = self.curated("agents")
        gold.dim_agents(agents).write.mode("overwrite").parquet(f"{gold_dir}/dim_agents")
        gold.dim_customers(self.curated("customers"), self.as_of).write.mode("overwrite").parquet(
            f"{gold_dir}/dim_customers"
        )
        fact = gold.fct_all_complaints(
            self.curated("call_center_logs"),
            self.curated("social_media"),
            self.curated("website_complaint_forms"),
            self._read(f"{gold_dir}/dim_customers"),
            agents,
        )
        fact.write.mode("overwrite").parquet(f"{gold_dir}/fct_all_complaints")
        stored_fact = self._read(f"{gold_dir}/fct_all_complaints")
        gold.agg_daily_complaints(stored_fact).write.mode("overwrite").parquet(f"{gold_dir}/agg_daily_complaints")
        gold.agg_agent_performance(stored_fact).write.mode("overwrite").parquet(f"{gold_dir}/agg_agent_performance")

    def check_gold(self) -> None:
        gold_dir = f"{self.run_dir}/gold"
        report = quality.check_gold_layer(
            {n: self._read(f"{gold_dir}/{n}") for n in ["fct_all_complaints", "dim_customers", "dim_agents"]}
        )
        report.write.mode("overwrite").parquet(f"{self.run_dir}/checks/gold")

    def gold_passed(self) -> bool | None:
        path = f"{self.run_dir}/checks/gold"
        if not self._exists(path):
            return None
        return bool(all_passed(self._read(path)).first()["passed"])

    def publish(self) -> None:
        entry = self.spark.createDataFrame(
            [(self.run_id, f"{self.run_dir}/gold", self.run_ts)], "run_id string, gold_dir string, published_at timestamp"
        )
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/published/{self.run_id}")

    def write_report(self) -> None:
        curated_failed = self._failed_per_table(f"{self.run_dir}/checks/curated")
        gold_failed = self._failed_per_table(f"{self.run_dir}/checks/gold")
        gold_built = self.step_done("gold")
        published = self.step_done("publish")
        rows = []
        for name in CURATED_TABLES:
            count = self.curated(name).count()
            rows.append(("curated", name, count, curated_failed.get(name, 0), True))
        for name in GOLD_TABLES:
            if gold_built:
                count = self._read(f"{self.run_dir}/gold/{name}").count()
                rows.append(("gold", name, count, gold_failed.get(name, 0), published))
            else:
                rows.append(("gold", name, None, None, False))
        report = self.spark.createDataFrame(rows, REPORT_SCHEMA)
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.run_dir}/report")

    def _failed_per_table(self, path: str) -> dict[str, int]:
        if not self._exists(path):
            return {}
        counts = self._read(path).groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed"))
        return {r.table_name: int(r.failed) for r in counts.collect()}

    # running -----------------------------------------------------------------

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) every step in order; ``stop_after`` ends the run
        after that step, as a stopped job would."""
        plan: list[tuple[str, Callable[[], None], Callable[[], bool]]] = [
            ("load", self.load, lambda: True),
            ("curated", self.build_curated, lambda: True),
            ("curated_checks", self.check_curated, lambda: True),
            ("gold", self.build_gold, self.curated_passed),
            ("gold_checks", self.check_gold, self.curated_passed),
            ("publish", self.publish, lambda: bool(self.curated_passed() and self.gold_passed())),
            ("report", self.write_report, lambda: True),
        ]
        for step, action, allowed in plan:
            if not self.step_done(step) and allowed():
                action()
                self._mark(step)
            if step == stop_after:
                return self.report()
        return self.report()

    def report(self) -> DataFrame:
        path = f"{self.run_dir}/report"
        if self._exists(path) and self.step_done("report"):
            return self._read(path)
        return self.spark.createDataFrame([], REPORT_SCHEMA)

    def gate_report(self) -> DataFrame:
        """Per gold table: whether curated and gold checks passed and whether
        the run's gold was published."""
        curated_ok = self.curated_passed()
        gold_ok = self.gold_passed()
        published = self.step_done("publish")
        rows = [(name, curated_ok, gold_ok, published) for name in GOLD_TABLES]
        return self.spark.createDataFrame(
            rows, "table_name string, curated_passed boolean, gold_passed boolean, published boolean"
        )


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The most recently published version of a gold table."""
    entries = spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/published")
    latest = entries.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{latest['gold_dir']}/{table}")
