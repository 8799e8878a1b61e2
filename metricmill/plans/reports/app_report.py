"""Daily app report: activity by dimension, daily CTR and weekly user lifecycle."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.actions import LIKE, MESSAGE, VIEW
from metricmill.functions.numeric import round_half_even, total
from metricmill.operators.reshape import create_literal_df, union_by_name
from metricmill.periods import Period, within
from metricmill.plans.audience.activity import (
    ACTIVITY_DIMENSIONS,
    activity_slices,
    app_activity,
    estimated_activity_slices,
)
from metricmill.plans.audience.lifecycle import weekly_lifecycle_counts
from metricmill.plans.reports import REPORT_DAYS
from metricmill.storage.outbox import MESSAGE_SCHEMA, Outbox
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize_all

# Bounds, in days before the run date, on the week starts (Mondays) shown in the lifecycle chart.
LIFECYCLE_OLDEST = 60
LIFECYCLE_NEWEST = 5

REPORT_COLUMNS = (
    "section",
    "date",
    "label",
    "num_users",
    "num_actions",
    "dau",
    "ratio",
)


def daily_ctr(slices: DataFrame) -> DataFrame:
    """Compute likes, views and CTR (three decimals) for each date with a non-message action."""
    action = F.col("dimension_value")
    return (
        slices.filter((F.col("dimension") == "action") & (action != MESSAGE))
        .groupBy("date")
        .agg(
            total("num_actions", action == LIKE).alias("likes"),
            total("num_actions", action == VIEW).alias("views"),
        )
        .withColumn("ctr", round_half_even(F.try_divide("likes", "views"), 3))
    )


def send_app_report(
    feed: DataFrame,
    messages: DataFrame,
    run_date: date,
    output: str,
    estimate_users: bool = False,
) -> DataFrame:
    """Publish the five chart tables, post a notification idempotently and return the combined data.

    ``estimate_users`` approximates distinct users per slice with sketches to avoid shuffling ids.
    """
    aggregate_slices = estimated_activity_slices if estimate_users else activity_slices
    week = Period.days_before(run_date, REPORT_DAYS)
    lifecycle_period = Period(
        run_date - timedelta(LIFECYCLE_OLDEST), run_date - timedelta(LIFECYCLE_NEWEST)
    )
    slices, lifecycle = materialize_all(
        aggregate_slices(app_activity(within(feed, week), within(messages, week))),
        weekly_lifecycle_counts(feed, lifecycle_period),
    )
    ctr = daily_ctr(slices)
    by_dimension = {
        f"activity_by_{name}": slices.filter(F.col("dimension") == name)
        for name in ACTIVITY_DIMENSIONS
    }
    publish(
        output, run_date, {**by_dimension, "daily_ctr": ctr, "lifecycle": lifecycle}
    )

    spark = feed.sparkSession
    message = (
        f"app-report/{run_date}",
        f"App report for {run_date:%d-%m-%Y}: feed and messenger",
    )
    Outbox(spark, f"{output}/outbox").post(
        create_literal_df(spark, [message], MESSAGE_SCHEMA)
    )

    return union_by_name(
        slices.withColumnsRenamed(
            {"dimension": "section", "dimension_value": "label", "per_user": "ratio"}
        ),
        ctr.selectExpr("'ctr' AS section", "date", "'ctr' AS label", "ctr AS ratio"),
        lifecycle.selectExpr(
            "'lifecycle' AS section",
            "this_week AS date",
            "status AS label",
            "num_users",
        ),
    ).select(*REPORT_COLUMNS)
