"""Predefined audience queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from metricmill.periods import Period
from metricmill.plans import defaults
from metricmill.plans.audience import (
    active_users,
    activity,
    funnel,
    lifecycle,
    segments,
)
from metricmill.plans.audience.contacts import contact_groups
from metricmill.plans.audience.sessions import sessionize
from metricmill.plans.audience.survival import (
    cohort_lifetimes,
    run_survival_analysis,
    fit_churn_hazard_ratios,
)
from metricmill.sources.tables import read_feed, read_logs, read_messages
from metricmill.storage.workspace import new_scratch_dir


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.app_activity(*read_logs(spark, data_dir))


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active feed users, with views, likes and CTR."""
    return active_users.users_by_period(read_feed(spark, data_dir))


def active_users_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country and period from compact, persisted daily summaries."""
    path = new_scratch_dir(spark, "daily-summaries")
    summaries = active_users.store_daily_summaries(read_feed(spark, data_dir), path)
    return active_users.roll_up_summaries(summaries.read())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app-wide DAU with rolling 7-day and 30-day active user counts."""
    return active_users.trailing_active_users(_read_activity(spark, data_dir))


def intraday_comparison(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Compare today's 15-minute feed metrics with the same intervals yesterday and a week ago."""
    return active_users.intraday_metrics(read_feed(spark, data_dir), now)


def app_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and message logs and add the day's DAU to each row."""
    return activity.with_dau(_read_activity(spark, data_dir))


def app_activity_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily user and action counts by action, by OS and by source, for all dates."""
    return activity.activity_slices(_read_activity(spark, data_dir))


def activity_slices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily actions by action, by OS and by source, with approximate user counts."""
    return activity.estimated_activity_slices(_read_activity(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users and actions for every combination of action, OS and source."""
    return activity.build_activity_cube(_read_activity(spark, data_dir))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users per day and log, to detect bots and shared accounts."""
    return activity.get_most_active_users(_read_activity(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed users, views and likes by gender, age, OS, source and country."""
    return segments.segment_breakdown(read_feed(spark, data_dir))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users of both services, the feed only and the messenger only, by OS and source."""
    return segments.compute_service_overlap(_read_activity(spark, data_dir))


def audience_drop_segments(
    spark: SparkSession, data_dir: str, day: date = defaults.AUDIENCE_DROP_DATE
) -> DataFrame:
    """Rank OS and country segments by their drop in active users on ``day``."""
    return segments.rank_segments_by_user_drop(read_feed(spark, data_dir), day)


def user_activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate weekly percentiles of per-user views, likes and CTR."""
    return segments.usage_percentiles(read_feed(spark, data_dir))


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new feed users per day and source, with a running total."""
    return lifecycle.new_users(read_feed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for cohorts defined by first visit date."""
    return lifecycle.retention_curves(read_feed(spark, data_dir))


def cohort_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention curves per acquisition source, to compare paid and organic users."""
    return lifecycle.retention_curves(read_feed(spark, data_dir), by_source=True)


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users acquired through ads each day and those retained a month later."""
    return lifecycle.acquisition_retention(read_feed(spark, data_dir))


def weekly_lifecycle(
    spark: SparkSession, data_dir: str, period: Period = defaults.FULL_WEEKS
) -> DataFrame:
    """Count new, retained and churned feed users for each full week."""
    return lifecycle.weekly_lifecycle_counts(read_feed(spark, data_dir), period)


def user_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's active weeks, reactivation count and longest streak."""
    return lifecycle.summarize_active_weeks(read_feed(spark, data_dir))


def messenger_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messenger users into connected components of the mutual contact graph."""
    return contact_groups(read_messages(spark, data_dir))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's app activity with a 30-minute inactivity timeout."""
    return sessionize(*read_logs(spark, data_dir))


def service_adoption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and time to convert for the first view, like, message and reply funnel."""
    return funnel.weekly_funnel(
        funnel.compute_funnel_steps(*read_logs(spark, data_dir))
    )


def user_survival_analysis(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.SURVIVAL_CUTOFF
) -> DataFrame:
    """Return survival curves for paid and organic users, with a log-rank test between them."""
    output_dir = new_scratch_dir(spark, "survival")
    return run_survival_analysis(read_feed(spark, data_dir), cutoff, output_dir)


def campaign_lifetimes(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.SURVIVAL_CUTOFF
) -> DataFrame:
    """Summarize paid and organic user lifetimes per weekly cohort and test whether they differ."""
    return cohort_lifetimes(read_feed(spark, data_dir), cutoff)


def user_hazard_ratios(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.SURVIVAL_CUTOFF
) -> DataFrame:
    """Estimate churn hazard ratios for source, OS, gender and age."""
    return fit_churn_hazard_ratios(read_feed(spark, data_dir), cutoff)
