"""Intermediate results written to the cluster's shared folder.

``Staging`` cuts a long job into steps.  A step is written once as Parquet, so
a lost executor costs one task of it and not its whole lineage, and the
planner knows its size when it is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quibble.session import new_run_dir


class Staging:
    """Numbered tables under a folder of their own in the shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = new_run_dir(spark, name)
        self._tables: list[tuple[DataFrame, str]] = []
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` as a stored table."""
        self._count += 1
        path = f"{self._root}/{self._count:04d}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables of this object that nothing reads any more."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for made, name in [x for x in self._tables if any(x[0] is t for t in tables)]:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
            self._tables.remove((made, name))
