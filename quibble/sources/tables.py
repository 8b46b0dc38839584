"""Reading the landed tables of one data set.

A data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``): the landed rows of each source plus the
landing listing, the load ledger and the web-form database catalog.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("customer_rows", "agent_roster", "call_log_rows", "social_posts", "web_form_rows")
CONTROL_TABLES = ("landed_files", "load_ledger", "form_tables")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the data set."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class DataSet:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
