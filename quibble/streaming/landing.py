"""Continuous loading of landed call-log files.

* :func:`load_files_continuously` copies every landed Parquet file into the
  raw table exactly once.  The file source remembers which files it has
  offered and the file sink commits each micro-batch atomically in its own
  log, so a stopped stream restarted on the same checkpoint neither skips
  nor repeats a file.
* :func:`pass_first_landing` lets each call through once, at its first
  landing: what it passed before tells which calls are known, so later
  re-landings and copies are dropped however late they arrive.  Within one
  micro-batch, the earliest landing wins by the tie rule (load time, source
  file, row number, then the other columns in binary order, NULLs last).  Rows
  without a call id all pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quibble.operators.dedupe import earliest_per_key

CALL_TIE_ORDER = [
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


def read_landed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None = None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run_until_caught_up(writer, target: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(target)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_files_continuously(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Append every landed file's rows to ``table_dir`` exactly once; runs
    until all files present now are loaded, and resumes from
    ``checkpoint_dir`` on the next call."""
    stream = read_landed_stream(spark, landing_dir, schema, files_per_batch)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    _run_until_caught_up(writer, table_dir)


def pass_first_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Emit each call id once, at its first landing, into ``out_dir``.

    Each micro-batch writes a folder of its own there, and a replayed one writes
    its folder again."""

    def pass_new_calls(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(batch.where("call_id is not null"), ["call_id"], CALL_TIE_ORDER)
        if batch_id > 0:
            passed = batch.sparkSession.read.schema("call_id string, batch bigint").parquet(out_dir)
            first = first.join(passed.where(F.col("batch") < batch_id), "call_id", "left_anti").select(*batch.columns)
        new = first.unionByName(batch.where("call_id is null"))
        new.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    stream = read_landed_stream(spark, landing_dir, schema, files_per_batch)
    _run_until_caught_up(stream.writeStream.foreachBatch(pass_new_calls).option("checkpointLocation", checkpoint_dir))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
