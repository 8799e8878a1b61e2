"""Transformations of the raw event logs shared across subject areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.actions import (
    AUDIENCES,
    FEED_LOG,
    MESSAGE_LOG,
    count_likes,
    count_views,
)
from metricmill.functions.numeric import sum_aggregates
from metricmill.operators.reshape import union_with_label


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the batch or streaming feed and message logs, labeling each row's origin in ``log``."""
    return union_with_label("log", {FEED_LOG: feed, MESSAGE_LOG: messages})


def feed_usage(feed: DataFrame, **keys: Column) -> DataFrame:
    """Return exact counts of ``users``, likes, views and users per audience, grouped by ``keys``.

    Five distinct counts in one aggregation would shuffle every row five times. Pre-aggregating to
    per-user flags takes one shuffle, after which plain counts are enough.
    """
    audience_flags = (
        F.bool_or(F.col(column) == value).alias(audience)
        for audience, (column, value) in AUDIENCES.items()
    )
    grouped_by_user = feed.withColumns(keys).groupBy(*keys, "user_id")
    return (
        grouped_by_user.agg(count_likes(), count_views(), *audience_flags)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("users"),
            *sum_aggregates("likes", "views"),
            *(F.count_if(audience).alias(audience) for audience in AUDIENCES),
        )
    )
