"""Incremental updates to the daily mart, including late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG, count_likes, count_views
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import utc_date
from metricmill.plans.mart.build import (
    DIMENSIONS,
    PAIR_KEY,
    build_mart_from_totals,
    merge_message_pairs,
)
from metricmill.plans.mart.jobs import get_or_create_mart
from metricmill.storage.tables import MergedTable
from metricmill.streaming.job import StreamingJob

PARTIALS_KEY = ("log", *PAIR_KEY, *DIMENSIONS)
PARTIALS_SCHEMA = (
    "log string, event_date date, user_id bigint, receiver_id bigint, gender int, age int, "
    "os string, views bigint, likes bigint, messages bigint"
)


class MartStream(StreamingJob):
    """Rebuilds and overwrites the mart's date partitions affected by each batch.

    Mart rows are not additive: one late message can make a user two-way or change the dimensions
    that all their messages are attributed to. The job keeps partial aggregates instead, per
    combination of dimensions for the feed and per sender and receiver for the messenger.
    """

    columns = ("user_id", "receiver_id", "time", "action", *DIMENSIONS)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.partials = MergedTable(
            spark, f"{output}/partials", PARTIALS_SCHEMA, _sum_partials
        )
        self.mart = get_or_create_mart(spark, f"{output}/mart")

    def transform(self, events: DataFrame) -> DataFrame:
        # Feed aggregates do not need user_id; nulling it reduces them to a few rows per date.
        sender_id = F.when(F.col("log") == MESSAGE_LOG, F.col("user_id"))
        return events.withColumns(
            {"user_id": sender_id, "event_date": utc_date()}
        ).drop("time")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_message = F.col("log") == MESSAGE_LOG
        partials = batch.groupBy(*PARTIALS_KEY).agg(
            count_views(), count_likes(), F.count_if(is_message).alias("messages")
        )
        totals = self.partials.merge(partials, batch_id)
        feed_totals = totals.filter(F.col("log") == FEED_LOG)
        self.mart.replace(
            build_mart_from_totals(
                feed_totals, merge_message_pairs(totals.filter(is_message))
            )
        )

    def result(self) -> DataFrame:
        return self.mart.read()


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*PARTIALS_KEY).agg(
        *sum_aggregates("views", "likes", "messages")
    )
