"""Sessionization of user activity across the feed and the messenger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG, count_likes, count_views
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import HOUR, seconds_between, slot_number
from metricmill.operators.reshape import union_with_label

SESSION_TIMEOUT_SECONDS = HOUR // 2


def sessionize(
    feed: DataFrame, messages: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per user session, with its start time, end time and event counts.

    ``session_no`` numbers each user's sessions chronologically from 1. A session ends after more
    than ``timeout_seconds`` without an event in either log. Messages are attributed to the sender.

    A user's events within one timeout-sized time bucket always share a session, so each bucket is
    pre-aggregated to one row before the shuffle. The number of rows sorted per user is therefore
    bounded by the time range, even for the most active user.
    """
    if timeout_seconds < 1:
        raise ValueError("the longest pause must be at least one second")
    logs = {
        FEED_LOG: feed.select("user_id", "time", "action"),
        MESSAGE_LOG: messages.select("user_id", "time"),
    }
    time_buckets = (
        union_with_label("log", logs)
        .groupBy("user_id", slot_number("time", timeout_seconds).alias("slot"))
        .agg(
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
            F.count_if(F.col("log") == FEED_LOG).alias("feed_rows"),
            F.count_if(F.col("log") == MESSAGE_LOG).alias("message_rows"),
            count_views(),
            count_likes(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = seconds_between(F.lag("latest").over(user_window), "earliest")
    num_prior_sessions = F.count_if(F.col("pause") > timeout_seconds).over(user_window)
    return (
        time_buckets.withColumn("pause", gap_seconds)
        .withColumn("session_no", (num_prior_sessions + 1).cast("int"))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("earliest").alias("session_start"),
            F.max("latest").alias("session_end"),
            *sum_aggregates("feed_rows", "message_rows", "views", "likes"),
        )
    )
