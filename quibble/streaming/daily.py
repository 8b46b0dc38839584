"""The daily complaint aggregate kept current from the three channel streams.

Each channel's landed rows arrive as a file stream.  Every micro-batch is
merged into the day-partitioned store of :mod:`quibble.plans.daily_store`:
the complaints it brings replace their earlier versions (newest landing
wins, late rows count), and only the request days it touches are recomputed
and replaced in the stored aggregate.  Replaying a batch after a restart
drops the rows of its own landings before re-applying them, so the result
after all input equals the batch aggregate over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quibble.plans.daily_store import DailyAggregateStore

CHANNEL_TABLES = {"call_center": "call_log_rows", "social_media": "social_posts", "website": "web_form_rows"}


class DailyComplaintStreams:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        """``schemas`` gives the landed-row schema of each channel."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.store = DailyAggregateStore(spark, f"{self.root}/store")

    def apply_batch(self, channel: str, batch: DataFrame, batch_id: int) -> None:
        self.store.refresh_days(self.store.apply(channel, batch, f"stream-{batch_id}"), [channel])

    def run(self, channel: str, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Consume the channel's landed files available now; resumes from the
        channel's checkpoint on the next call."""
        stream = self.spark.readStream.schema(self.schemas[channel])
        if files_per_batch:
            stream = stream.option("maxFilesPerTrigger", files_per_batch)
        query = (
            stream.parquet(landing_dir)
            .writeStream.foreachBatch(lambda df, batch_id: self.apply_batch(channel, df, batch_id))
            .option("checkpointLocation", f"{self.root}/checkpoints/{channel}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def result(self) -> DataFrame:
        return self.store.daily()
