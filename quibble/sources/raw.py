"""Copy landed Parquet files into the raw tables exactly once.

The raw table of a source stores each landed row as one semi-structured object
(``data variant``) keyed by the column names of its own file, with the values'
own types.  Files of one source may differ in columns and types.

A load has two phases.  First it probes the due files and writes down what it
intends to copy; then it copies the rows, one group of equal files after the
other, and writes its ledger entries last.  Readers see the rows of the loads
that are in the ledger.  A load that was stopped is started again under the same
time: it keeps its plan and writes the same folders again.  One that is never
started again leaves rows that nobody sees, and its files stay due.  Loads must
not run side by side.

Layout under the root of a store::

    loads/<load>/plan, rejects     files to copy, and files that can't be read
    tables/<source>/load=<load>/part=<group>
    ledger/load=<load>             one file, so a load counts as a whole
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.operators.joins import size_checked_broadcast
from quibble.sources.landing import due_files
from quibble.sources.tables import read_if_written

LEDGER = "path string, source string, size bigint, modification_time timestamp, loaded_at timestamp"
RAW = "data variant, path string"
REJECTS = "path string, source string, reason string"

# The probe reads a file as one value to get at its end.  Larger files are
# taken by their schema alone, one at a time.
LARGEST_PROBED = 512 << 20

# Spark shares files out among tasks as if each were this much longer, by default
# 4 MB.  Landed files are far smaller, so tasks got 32 files each, large or small,
# and every task writes a file of its own.
OPENING_COST = ("spark.sql.files.openCostInBytes", "256k")

# Messages of Spark that blame a file and not the cluster.
_FILE_ERRORS = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


def _plain(location: Column) -> Column:
    """A location as the user writes it, without the scheme of local files."""
    return F.regexp_replace(location, "^file:/+", "/")


def _decoded_file_path() -> Column:
    return _plain(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def _footer() -> Column:
    """The end of a Parquet file that describes it; its length stands before
    the last four bytes, lowest byte first."""
    digits = F.concat(*[F.hex(F.substring("content", at, 1)) for at in (-5, -6, -7, -8)])
    length = F.least(F.conv(digits, 16, 10).cast("bigint") + 8, F.col("length")).cast("int")
    return F.when(F.col("length") > 12, F.substring("content", -length, length))


def _schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = []
        for footer in batch.column("footer"):
            try:
                fields = pq.read_schema(pa.BufferReader(footer.as_buffer()))
                kinds.append(", ".join(f"{field.name} {field.type}" for field in fields))
            except (pa.ArrowException, AttributeError, OSError):  # no footer, or a broken one
                kinds.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("location"), pa.array(kinds, pa.string())], ["location", "kind"])


def probe_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    """(``location``, ``kind``) of Parquet files: their columns and types as one
    text, NULL for a file without a readable description.  The files are opened
    by the executors."""
    if not locations:
        return spark.createDataFrame([], "location string, kind string")
    files = spark.read.format("binaryFile").load(locations)
    small = files.where(F.col("length") <= LARGEST_PROBED).select(_plain(F.col("path")).alias("location"), _footer().alias("footer"))
    large = files.where(F.col("length") > LARGEST_PROBED).select(_plain(F.col("path")).alias("location"))
    kinds = []
    for row in large.collect():
        try:
            kinds.append((row.location, spark.read.parquet(row.location).schema.simpleString()))
        except PySparkException:
            kinds.append((row.location, None))
    probed = small.mapInArrow(_schemas, "location string, kind string")
    return probed.union(spark.createDataFrame(kinds, "location string, kind string"))


class RawStore:
    """The raw tables and the ledger of what was copied into them."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def _stored(self, folder: str, schema: str) -> DataFrame:
        stored = read_if_written(self._spark, f"{self._root}/{folder}")
        return self._spark.createDataFrame([], schema) if stored is None else stored

    def ledger(self) -> DataFrame:
        """Files copied by all loads."""
        return self._stored("ledger", f"{LEDGER}, load string")

    def rejects(self, load: str) -> DataFrame:
        """Files that a load could not read, with the reason.  They stay due."""
        return self._stored(f"loads/{load}/rejects", REJECTS)

    def read(self, source: str) -> DataFrame:
        """The raw table of a source: ``data`` and the landed file's ``path``."""
        rows = self._stored(f"tables/{source}", f"{RAW}, load string")
        counted = self.ledger().select("load").distinct()  # a row for each load
        return rows.join(F.broadcast(counted), "load", "left_semi").select("data", "path")

    def load(
        self,
        listing: DataFrame,
        landing_root: str,
        loaded_at: dt.datetime,
        known: DataFrame | None = None,
        stop_before_ledger: bool = False,
    ) -> DataFrame:
        """Copy every due file of ``listing`` and return the ledger entries.

        Paths are relative to ``landing_root``; a column ``location`` may say
        where a file really is.  ``known`` may hold a ledger of files copied
        before this store.  Only the names of due files reach the driver.
        ``stop_before_ledger`` leaves the load as a stopped one would."""
        load = loaded_at.strftime("%Y%m%dT%H%M%S%f")
        mine = self.ledger().where(F.col("load") == load)
        if not mine.isEmpty():
            return mine.drop("load")
        folder = f"{self._root}/loads/{load}"
        if read_if_written(self._spark, f"{folder}/plan/files") is None:
            self._plan(listing, landing_root, known, folder)
        plan = self._spark.read.parquet(f"{folder}/plan/files")
        rejects = [(r.path, r.source, "unreadable") for r in plan.where("kind is null").collect()]
        groups: dict[tuple[str, str], list[str]] = {}
        for row in plan.where("kind is not null").orderBy("path").collect():
            groups.setdefault((row.source, row.kind), []).append(row.location)
        for number, ((source, _), locations) in enumerate(sorted(groups.items())):
            rejects += self._copy(plan, source, locations, f"{self._root}/tables/{source}/load={load}/part={number}")
        rejected = self._spark.createDataFrame(rejects, REJECTS)
        rejected.coalesce(1).write.mode("overwrite").parquet(f"{folder}/rejects")
        entries = plan.join(size_checked_broadcast(self.rejects(load).select("path")), "path", "left_anti").select(
            "path", "source", "size", "modification_time", F.lit(loaded_at).cast("timestamp").alias("loaded_at")
        )
        if not stop_before_ledger:
            entries.coalesce(1).write.mode("overwrite").parquet(f"{self._root}/ledger/load={load}")
        return entries

    def _plan(self, listing: DataFrame, landing_root: str, known: DataFrame | None, folder: str) -> None:
        columns = ["path", "size", "modification_time"]
        copied = self.ledger().select(columns)
        if known is not None:
            copied = copied.unionByName(known.select(columns))
        own = F.concat(F.lit(landing_root.rstrip("/") + "/"), "path")
        location = F.coalesce("location", own) if "location" in listing.columns else own
        due = due_files(listing.withColumn("location", location), copied, "location").withColumn("location", _plain(F.col("location")))
        due.write.mode("overwrite").parquet(f"{folder}/plan/due")
        due = self._spark.read.parquet(f"{folder}/plan/due")
        probed = probe_files(self._spark, [r.location for r in due.select("location").distinct().collect()])
        # One file, so that the plan is there as a whole or not at all.
        due.join(probed, "location", "left").coalesce(1).write.mode("overwrite").parquet(f"{folder}/plan/files")

    def _copy(self, plan: DataFrame, source: str, locations: list[str], folder: str) -> list[tuple[str, str, str]]:
        """Copy files of equal columns into one folder.  When one of them can't
        be read to its end, they are copied in halves until it stands alone."""
        paths = plan.where(F.col("source") == source).select("location", "path")
        rows = self._spark.read.parquet(*locations)
        packed = rows.select(
            F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("data"),
            _decoded_file_path().alias("location"),
        )
        named = packed.join(size_checked_broadcast(paths), "location").select("data", "path")
        usual = self._spark.conf.get(OPENING_COST[0])
        self._spark.conf.set(*OPENING_COST)
        try:
            named.write.mode("overwrite").parquet(folder)
        except (PySparkException, Py4JJavaError) as error:
            if not any(name in str(error) for name in _FILE_ERRORS):
                raise
            named.limit(0).write.mode("overwrite").parquet(folder)
            if len(locations) == 1:
                broken = paths.where(F.col("location") == locations[0]).collect()
                return [(row.path, source, "unreadable rows") for row in broken]
            half = len(locations) // 2
            return [
                reject
                for side, some in (("0", locations[:half]), ("1", locations[half:]))
                for reject in self._copy(plan, source, some, f"{folder}{side}")
            ]
        finally:
            self._spark.conf.set(OPENING_COST[0], usual)
        return []
