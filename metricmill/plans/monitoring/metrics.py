"""The six monitored metrics, aggregated per 15-minute interval.

They are built in three stages so that streaming jobs can persist the first: per-user counts can be
updated incrementally, whereas distinct user counts are not additive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG, count_likes, count_views
from metricmill.functions.numeric import round_half_even, sum_aggregates, total
from metricmill.functions.times import (
    clock_label,
    quarter_start,
    slot_number,
    slot_start,
    utc_date,
)
from metricmill.operators.reshape import (
    create_literal_df,
    explode_variants,
    union_by_name,
)
from metricmill.operators.series import fill_gaps
from metricmill.plans.events import union_logs

METRIC_LABELS = {
    "users_feed": "Feed users",
    "views": "Post views",
    "likes": "Post likes",
    "ctr": "CTR (likes per view)",
    "num_users": "Messenger users",
    "num_messages": "Messages sent",
}

QUARTER_KEY = ("log", "ts")
COUNTERS = ("views", "likes", "messages")


def aggregate_user_quarters(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the counters and any ``extra_aggs`` per log, 15-minute interval ``ts`` and user."""
    grouped = events.groupBy("log", quarter_start().alias("ts"), "user_id")
    return grouped.agg(
        count_views(),
        count_likes(),
        F.count("receiver_id").alias("messages"),
        *extra_aggs
    )


def aggregate_quarter_totals(user_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up ``aggregate_user_quarters`` to totals and exact user counts per log and interval."""
    grouped = user_counts.groupBy(*QUARTER_KEY)
    return grouped.agg(
        F.count("*").alias("users"), *sum_aggregates(*COUNTERS), *extra_aggs
    )


def build_metric_series(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot totals to one ``value`` per ``metric`` and interval in which its log has rows."""
    candidates = explode_variants(
        *(
            {"metric": F.lit(name), "value": value.cast("double"), "of_log": F.lit(log)}
            for name, (log, value) in _metric_definitions().items()
        )
    )
    values = totals.select("*", candidates).filter("log = of_log")
    return values.select("metric", "ts", "value", *extra_cols)


def build_log_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the metric series from the raw feed and message logs."""
    return build_metric_series(_aggregate_log_totals(feed, messages))


def build_zero_filled_series(
    feed: DataFrame, messages: DataFrame, slots: range
) -> DataFrame:
    """Build the metric series for every 15-minute slot in ``slots``, zero-filling missing counts."""
    count_cols = ("users", *COUNTERS)
    seed_rows = [(log, slots.start) for log in (FEED_LOG, MESSAGE_LOG)]
    totals = union_by_name(
        _aggregate_log_totals(feed, messages).withColumn("slot", slot_number("ts")),
        create_literal_df(feed.sparkSession, seed_rows, "log string, slot bigint"),
    )
    merged = totals.groupBy("log", "slot").agg(
        *(total(name).alias(name) for name in count_cols)
    )
    filled = fill_gaps(merged, ["log"], "slot", count_cols, slots)
    return build_metric_series(filled.withColumn("ts", slot_start("slot")))


def build_metrics_dashboard(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Pivot to one row per interval and one column per metric, null where its log has no rows."""
    metric_cols = (
        F.max(F.when(F.col("log") == log, value)).alias(name)
        for name, (log, value) in _metric_definitions().items()
    )
    pivoted = _aggregate_log_totals(feed, messages).groupBy("ts").agg(*metric_cols)
    return pivoted.select(
        "ts",
        utc_date("ts").alias("date"),
        clock_label("ts").alias("hm"),
        *METRIC_LABELS
    )


def _aggregate_log_totals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate both logs into totals per log and 15-minute interval.

    Grouping each log separately makes ``log`` a constant, which avoids hashing a string per row.
    """
    events = union_logs(feed, messages)
    user_counts = (
        aggregate_user_quarters(events.filter(F.col("log") == log))
        for log in (FEED_LOG, MESSAGE_LOG)
    )
    return aggregate_quarter_totals(union_by_name(*user_counts))


def _metric_definitions() -> dict[str, tuple[str, Column]]:
    return {
        "users_feed": (FEED_LOG, F.col("users")),
        "views": (FEED_LOG, F.col("views")),
        "likes": (FEED_LOG, F.col("likes")),
        "ctr": (FEED_LOG, round_half_even(F.try_divide("likes", "views"), 4)),
        "num_users": (MESSAGE_LOG, F.col("users")),
        "num_messages": (MESSAGE_LOG, F.col("messages")),
    }
