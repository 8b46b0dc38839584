"""Stored tables whose parts are replaced together.

A write puts its parts into a folder of its own and then publishes one small
file that names the folder of every current part.  Readers see the parts of the
newest list, so a stop in mid-write leaves the table as it was, and parts that
a write doesn't touch keep their files.  Earlier versions stay on disk until
their owner deletes them.  Writes must not run side by side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.sources.tables import read_if_written

PART = "_part"
NO_VALUE = "none"  # the part of NULL


class PartedTable:
    """A table whose rows have a text column ``_part``.  The names of the parts
    reach the driver, so there should be thousands of them, not millions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def _newest(self) -> int:
        lists = read_if_written(self._spark, f"{self._path}/lists")
        return 0 if lists is None else lists.agg(F.max("write")).first()[0]

    def _parts(self, write: int) -> dict[str, int]:
        if write == 0:
            return {}
        listed = self._spark.read.parquet(f"{self._path}/lists/write={write}").where("part is not null")
        return {row.part: row.held_by for row in listed.collect()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of all parts or of some, None before the first write."""
        write = self._newest()
        if write == 0:
            return None
        current = self._parts(write)
        wanted = current.keys() if parts is None else current.keys() & set(parts)
        schema = self._spark.read.parquet(f"{self._path}/schema").schema
        if not wanted:
            return self._spark.createDataFrame([], schema)
        folders = [f"{self._path}/data/write={current[part]}/{PART}={part}" for part in sorted(wanted)]
        stored = self._spark.read.schema(schema).option("basePath", f"{self._path}/data").parquet(*folders)
        return stored.select(*schema.names)

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Put ``rows`` in the place of some parts, or of all.  A part that gets
        no row is empty from then on."""
        newest = self._newest()
        write = newest + 1
        if newest == 0:
            rows.limit(0).write.mode("overwrite").parquet(f"{self._path}/schema")
        folder = f"{self._path}/data/write={write}"
        # Rebalancing gives each part few files and splits very large ones.
        rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(folder)
        written = self._spark.read.schema(rows.schema).parquet(folder).select(PART).distinct().collect()
        kept = {} if parts is None else {p: w for p, w in self._parts(newest).items() if p not in set(parts)}
        # The row without a part shows that the list exists, even when it is empty.
        listed = [(None, write), *kept.items(), *((row[PART], write) for row in written)]
        names = self._spark.createDataFrame(listed, "part string, held_by int")
        names.coalesce(1).write.mode("overwrite").parquet(f"{self._path}/lists/write={write}")
