"""User segmentation: demographics, service overlap and attribution of drops in active users.

Segments use each row's raw dimension values, so a user can be counted in several segments and
null forms its own segment.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG, count_likes, count_views
from metricmill.functions.numeric import total
from metricmill.functions.times import utc_date, week_start
from metricmill.operators.cubes import (
    count_distinct_by_dimension,
    count_distinct_by_grouping_sets,
)
from metricmill.operators.reshape import SLICE_COLUMNS, TOTAL_LABEL, unpivot_metrics
from metricmill.periods import Period, within
from metricmill.storage.workspace import materialize

SEGMENT_DIMENSIONS = ("gender", "age", "os", "source", "country")

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def segment_breakdown(
    feed: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Return user count, share of all users, views and likes for each value of each dimension."""
    user_metrics = feed.groupBy("user_id", *dimensions).agg(
        count_views(), count_likes()
    )
    counts = materialize(
        count_distinct_by_dimension(
            user_metrics, [], "user_id", dimensions, ["views", "likes"]
        )
    )
    is_total = F.col("dimension") == TOTAL_LABEL
    share = F.col("units") / counts.filter(is_total).select("units").scalar()
    return counts.filter(~is_total).select(
        *SLICE_COLUMNS,
        F.col("units").alias("num_users"),
        share.alias("user_share"),
        "views",
        "likes",
    )


def compute_service_overlap(
    activity: DataFrame, dimensions: Sequence[str] = ("os", "source")
) -> DataFrame:
    """Count users and events by services used (feed, messenger, both), overall and by dimension."""
    user_metrics = activity.groupBy("user_id", *dimensions).agg(
        F.count_if(F.col("log") == FEED_LOG).alias("feed_rows"),
        F.count_if(F.col("log") == MESSAGE_LOG).alias("message_rows"),
    )
    user_window = Window.partitionBy("user_id")
    segment = (
        F.when(F.sum("message_rows").over(user_window) == 0, "feed_only")
        .when(F.sum("feed_rows").over(user_window) == 0, "messenger_only")
        .otherwise("both")
    )
    counts = count_distinct_by_dimension(
        user_metrics.withColumn("segment", segment),
        ["segment"],
        "user_id",
        dimensions,
        ["feed_rows", "message_rows"],
    )
    return counts.withColumnRenamed("units", "num_users")


def rank_segments_by_user_drop(
    feed: DataFrame,
    day: date,
    dimensions: Sequence[str] = ("os", "country"),
    baseline_days: int = 7,
) -> DataFrame:
    """Rank segments by their drop in users on ``day`` from the prior ``baseline_days`` average.

    Each dimension, and the combination of all dimensions, is ranked as a separate ``level``.
    """
    grouping_sets = {name: [name] for name in dimensions} | {
        "_".join(dimensions): dimensions
    }
    user_days = (
        within(feed, Period(day - timedelta(baseline_days), day))
        .select(utc_date().alias("date"), "user_id", *dimensions)
        .distinct()
    )
    daily_counts = count_distinct_by_grouping_sets(
        user_days, ["date"], "user_id", grouping_sets
    )
    is_drop_day = F.col("date") == day
    segments = daily_counts.groupBy(F.col("sliced_by").alias("level"), *dimensions).agg(
        total("units", is_drop_day).alias("day_users"),
        total("units", ~is_drop_day).alias("before"),
    )
    # Rank on integers so that floating-point rounding cannot break ties between equal drops.
    scaled_drop = F.col("before") - F.col("day_users") * baseline_days
    return segments.select(
        "level",
        *dimensions,
        "day_users",
        (F.col("before") / baseline_days).alias("baseline_users"),
        (scaled_drop / baseline_days).alias("lost_users"),
        F.rank()
        .over(Window.partitionBy("level").orderBy(scaled_drop.desc()))
        .alias("loss_rank"),
    )


def usage_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate weekly percentiles of per-user views, likes and CTR without sorting."""
    user_metrics = (
        feed.groupBy(week_start().alias("week_start"), "user_id")
        .agg(count_views(), count_likes())
        .withColumn("ctr", F.try_divide("likes", "views"))
    )
    metric_values = unpivot_metrics(
        user_metrics, ["week_start"], ["views", "likes", "ctr"]
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        metric_values.filter("value IS NOT NULL")
        .groupBy("week_start", "metric")
        .agg(F.count("*").alias("num_users"), estimates.alias("estimates"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr(
            "week_start",
            "metric",
            "pct",
            "num_users",
            "estimates[position] AS estimate",
        )
    )
