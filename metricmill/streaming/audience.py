"""Audience tables maintained by stateful streaming aggregations.

Neither job uses a watermark, because rows must be counted however late they arrive. Each job's
state is the same size as its result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.sketches import estimate_union_cardinality, build_sketch
from metricmill.functions.times import utc_date
from metricmill.plans.audience.lifecycle import first_visit
from metricmill.storage.tables import UpsertTable
from metricmill.streaming.job import StreamingJob

WHOLE_APP = "app"


class ActiveUsersStream(StreamingJob):
    """Tracks daily action counts and approximate distinct users, per service and app-wide.

    The state holds one sketch per date and log. The app-wide estimate unions both logs' sketches.
    """

    columns = ("user_id", "time")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "date date, log string, num_actions bigint, users binary"
        self.sketches = UpsertTable(
            spark, f"{output}/sketches", schema, ["date", "log"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        by_date_and_log = events.groupBy(utc_date().alias("date"), "log")
        return by_date_and_log.agg(
            F.count("*").alias("num_actions"), build_sketch("user_id").alias("users")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.sketches.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return (
            self.sketches.read()
            .withColumn("service", F.explode(F.array("log", F.lit(WHOLE_APP))))
            .groupBy("date", "service")
            .agg(
                *sum_aggregates("num_actions"),
                estimate_union_cardinality("users").alias("active_users"),
            )
        )


class UserLifespanStream(StreamingJob):
    """Tracks each user's first and last activity, first source and row counts across both logs."""

    columns = ("user_id", "time", "source")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "user_id bigint, first_time timestamp, last_time timestamp, first_source string, "
            "feed_rows bigint, message_rows bigint"
        )
        self.users = UpsertTable(spark, f"{output}/users", schema, ["user_id"])

    def transform(self, events: DataFrame) -> DataFrame:
        return events.groupBy("user_id").agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            first_visit("time")["source"].alias("first_source"),
            F.count_if(F.col("log") == FEED_LOG).alias("feed_rows"),
            F.count_if(F.col("log") == MESSAGE_LOG).alias("message_rows"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.users.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.users.read()
