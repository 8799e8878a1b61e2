"""Predefined mart queries. Queries that write a mart create a new one in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.plans import defaults
from metricmill.plans.mart import build, jobs
from metricmill.sources.tables import read_feed, read_logs, read_messages
from metricmill.storage.workspace import new_scratch_dir


def daily_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly load and return the previous day's activity by gender, age and OS."""
    mart = jobs.get_or_create_mart(spark, new_scratch_dir(spark, "mart"))
    return jobs.load_previous_day(*read_logs(spark, data_dir), mart, defaults.RUN_DATE)


def daily_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart from the full log history and return its contents."""
    mart = jobs.get_or_create_mart(spark, new_scratch_dir(spark, "mart"))
    jobs.backfill(*read_logs(spark, data_dir), mart)
    return mart.read()


def daily_mart_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows changed by upserting late-arriving data."""
    logs = read_logs(spark, data_dir)
    mart = jobs.get_or_create_mart(spark, new_scratch_dir(spark, "mart"))
    mart.replace(
        build.build_mart_rows(*(log.filter(~jobs.is_late_arrival()) for log in logs))
    )
    return jobs.upsert_late_rows(*logs, mart)


def feed_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's feed metrics: views and likes per user, day and reported attributes."""
    return build.aggregate_feed_totals(read_feed(spark, data_dir), "user_id")


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and contacts per user and day, including send-only and receive-only users."""
    users = build.aggregate_user_messages(
        build.aggregate_message_pairs(read_messages(spark, data_dir))
    )
    return users.drop("is_sender", "is_two_way")


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined feed and messenger metrics per user and day."""
    return build.build_daily_user_metrics(*read_logs(spark, data_dir))


def mart_message_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the message log the mart excludes by counting only two-way users."""
    return build.message_coverage(read_messages(spark, data_dir))
