"""Predefined report queries. Charts and messages are written to a new shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.plans import defaults
from metricmill.plans.reports.app_report import send_app_report
from metricmill.plans.reports.feed_report import archive_digests, send_feed_report
from metricmill.plans.reports.kpis import (
    compute_daily_kpis,
    compute_segment_kpi_changes,
)
from metricmill.sources.tables import read_feed, read_logs
from metricmill.storage.workspace import new_scratch_dir


def feed_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight daily feed KPIs over the full history."""
    return compute_daily_kpis(read_feed(spark, data_dir))


def country_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes in DAU, views and likes per country."""
    return compute_segment_kpi_changes(read_feed(spark, data_dir), "country")


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily feed report: a week of KPIs, with yesterday's day-over-day change."""
    output = new_scratch_dir(spark, "feed-report")
    return send_feed_report(read_feed(spark, data_dir), defaults.RUN_DATE, output)


def app_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily app report: a week of activity and CTR, plus new, retained and churned users."""
    output = new_scratch_dir(spark, "app-report")
    return send_app_report(*read_logs(spark, data_dir), defaults.RUN_DATE, output)


def report_digest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed digest for every historical date and return the digest lines."""
    return archive_digests(
        read_feed(spark, data_dir), new_scratch_dir(spark, "digests")
    )
