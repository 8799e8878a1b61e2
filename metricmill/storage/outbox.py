"""Outbox for messages awaiting delivery by a chat bot or mailer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.times import utc_date
from metricmill.storage import files

MESSAGE_SCHEMA = "message_id string, text string"


@dataclass(frozen=True)
class Outbox:
    """An append-only table with one row per ``message_id``, partitioned by posting date.

    Messages are never updated because they may already have been delivered. Jobs derive a
    deterministic id from the message's subject, so posting is safe to retry once the first
    attempt has ended.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA

    def read(self) -> DataFrame:
        """Return all messages posted so far."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(f"{self.schema}, posted_on date").parquet(
            self.path
        )

    def post(self, messages: DataFrame) -> None:
        """Append messages whose ``message_id`` is not already in the outbox."""
        existing_df = self.read()
        new_df = messages.join(existing_df, "message_id", "left_anti")
        dated_df = new_df.withColumn("posted_on", utc_date(F.current_timestamp()))
        dated_df.select(existing_df.columns).write.parquet(
            self.path, "append", partitionBy="posted_on"
        )
