"""Publish both logs as warehouse tables bucketed by user, and summarize each user's activity."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import DAY, QUARTER_HOUR, slot_number
from metricmill.operators.reshape import create_literal_df, union_with_label
from metricmill.sources.schemas import LOG_TABLES
from metricmill.storage.user_tables import BucketedUserTable, estimate_num_buckets


def get_log_tables(
    spark: SparkSession, feed_table: str, message_table: str
) -> dict[str, BucketedUserTable]:
    """Map each log name to its table in the session catalog."""
    table_names = dict(zip(LOG_TABLES, (feed_table, message_table)))
    return {
        log: BucketedUserTable(spark, table_names[log], table)
        for log, table in LOG_TABLES.items()
    }


def publish_logs(
    feed: DataFrame,
    messages: DataFrame,
    feed_table: str,
    message_table: str,
    location: str,
    num_buckets: int | None = None,
) -> dict[str, BucketedUserTable]:
    """Write both logs in full to the named tables, overwriting any existing data.

    Both tables use the same bucket count, so they can be joined by user without a shuffle.
    """
    if feed_table.lower() == message_table.lower():
        raise ValueError(f"both logs cannot be published as {feed_table}")
    spark, logs = feed.sparkSession, (feed, messages)
    num_buckets = num_buckets or estimate_num_buckets(
        spark, max(run_concurrently(spark, (log.count for log in logs)))
    )
    tables = get_log_tables(spark, feed_table, message_table)
    table_logs = zip(tables.values(), logs)
    run_concurrently(
        spark,
        (
            partial(table.publish, log, location, num_buckets)
            for table, log in table_logs
        ),
    )
    return tables


def sync_log_tables(
    feed: DataFrame, messages: DataFrame, tables: Mapping[str, BucketedUserTable]
) -> DataFrame:
    """Incrementally update both published tables and return ``added_rows`` for each ``log``."""
    spark = feed.sparkSession
    table_logs = zip(tables.values(), (feed, messages))
    added_counts = run_concurrently(
        spark, (partial(table.catch_up, log) for table, log in table_logs)
    )
    return create_literal_df(
        spark, zip(tables, added_counts), "log string, added_rows bigint"
    )


def user_activity_patterns(tables: Mapping[str, BucketedUserTable]) -> DataFrame:
    """Apply ``activity_rhythm`` to each table and union the results, labeled by ``log``."""
    activity_by_log = {
        log: table.per_user(activity_rhythm) for log, table in tables.items()
    }
    return union_with_label("log", activity_by_log)


def activity_rhythm(log: DataFrame) -> DataFrame:
    """Compute each user's row count, active days and longest inactivity gap in whole seconds.

    Gaps are measured between distinct timestamps, so a user with only one gets null. They are
    computed within each 15-minute slot and then between slots, so that no single task has to
    process all of a user's rows.
    """
    slot_window = Window.partitionBy("user_id", "slot").orderBy("instant")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    day = F.floor(F.col("slot") / (DAY // QUARTER_HOUR))
    return (
        log.groupBy(
            "user_id",
            slot_number().alias("slot"),
            F.unix_micros("time").alias("instant"),
        )
        .agg(F.count("*").alias("num_rows"))
        .withColumn("pause", F.col("instant") - F.lag("instant").over(slot_window))
        .groupBy("user_id", "slot")
        .agg(
            *sum_aggregates("num_rows"),
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.max("pause").alias("pause"),
        )
        .select(
            "user_id",
            "num_rows",
            (~day.eqNullSafe(F.lag(day).over(user_window))).alias("opens_day"),
            F.greatest("pause", F.col("first") - F.lag("last").over(user_window)).alias(
                "pause"
            ),
        )
        .groupBy("user_id")
        .agg(
            *sum_aggregates("num_rows"),
            F.count_if("opens_day").cast("int").alias("active_days"),
            F.expr("max(pause) DIV 1000000").alias("longest_pause_seconds"),
        )
    )
