"""Build the daily mart and its underlying per-user aggregates.

Sender and receiver totals, and feed and messenger totals, are combined by union and aggregation
rather than by joins. Null keys then match without special handling, and hot keys are partially
aggregated within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.actions import count_likes, count_views
from metricmill.functions.numeric import sum_aggregates, total
from metricmill.functions.times import utc_date
from metricmill.operators.reshape import (
    SLICE_COLUMNS,
    explode_variants,
    unpivot_dimensions,
    union_by_name,
)

DIMENSIONS = ("gender", "age", "os")
MESSAGE_METRICS = ("messages_received", "messages_sent", "users_received", "users_sent")
METRICS = ("views", "likes", *MESSAGE_METRICS)
MART_KEY = ("event_date", *SLICE_COLUMNS)

PAIR_KEY = ("user_id", "receiver_id", "event_date")


def aggregate_feed_totals(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Count views and likes per date, dimension combination and any ``extra_keys``."""
    grouped = feed.groupBy(utc_date().alias("event_date"), *extra_keys, *DIMENSIONS)
    return grouped.agg(count_views(), count_likes())


def aggregate_message_pairs(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per date, sender and receiver, keeping the sender's dimension values.

    Spark uses sort aggregation for ``max`` on strings, so messages are first counted with a hash
    aggregation.
    """
    grouped = messages.withColumn("event_date", utc_date()).groupBy(
        *PAIR_KEY, *DIMENSIONS
    )
    return merge_message_pairs(grouped.agg(F.count("*").alias("messages")))


def merge_message_pairs(pairs: DataFrame) -> DataFrame:
    """Merge ``aggregate_message_pairs`` results that cover disjoint rows of the same dates."""
    return pairs.groupBy(*PAIR_KEY).agg(
        *sum_aggregates("messages"), *_max_dimension_aggs()
    )


def aggregate_user_messages(pairs: DataFrame) -> DataFrame:
    """Count messages and distinct contacts in each direction, per date and user.

    Includes every sender and receiver, flagged with ``is_sender`` and ``is_two_way``. Each
    dimension takes its maximum over the user's sent rows, so it is null for receive-only users.
    """
    participants = explode_variants(
        {"user_id": "user_id", "is_sender": F.lit(True)},
        {"user_id": "receiver_id", "is_sender": F.lit(False)},
    )
    is_sender = F.col("is_sender")
    is_sent = is_sender & F.col("receiver_id").isNotNull()
    return (
        pairs.select("event_date", "receiver_id", "messages", *DIMENSIONS, participants)
        .filter(F.col("user_id").isNotNull())
        .withColumns({name: F.when(is_sender, F.col(name)) for name in DIMENSIONS})
        .groupBy("event_date", "user_id")
        .agg(
            *_max_dimension_aggs(),
            total("messages", is_sent).alias("messages_sent"),
            F.count_if(is_sent).alias("users_sent"),
            total("messages", ~is_sender).alias("messages_received"),
            F.count_if(~is_sender).alias("users_received"),
            F.bool_or(is_sender).alias("is_sender"),
        )
        .withColumn("is_two_way", is_sender & (F.col("users_received") > 0))
    )


def build_daily_user_metrics(
    feed: DataFrame, messages: DataFrame, two_way_only: bool = True
) -> DataFrame:
    """Compute all six metrics per date, user and dimension combination."""
    activity = union_by_name(
        aggregate_feed_totals(feed, "user_id"),
        _filter_counted_users(aggregate_message_pairs(messages), two_way_only),
    )
    return activity.groupBy("event_date", "user_id", *DIMENSIONS).agg(
        *_metric_sum_aggs()
    )


def build_mart_rows(
    feed: DataFrame, messages: DataFrame, two_way_only: bool = True
) -> DataFrame:
    """Compute the six metrics per date, dimension and dimension value, for all dates in the logs.

    By default, message metrics include only users who both sent and received on that date. The
    sums of ``users_sent`` and ``users_received`` count sender-receiver pairs, not distinct users.
    """
    return build_mart_from_totals(
        aggregate_feed_totals(feed), aggregate_message_pairs(messages), two_way_only
    )


def build_mart_from_totals(
    feed_totals: DataFrame, pairs: DataFrame, two_way_only: bool = True
) -> DataFrame:
    """Build mart rows from ``aggregate_feed_totals`` and ``aggregate_message_pairs`` results."""
    activity = union_by_name(feed_totals, _filter_counted_users(pairs, two_way_only))
    unpivoted = unpivot_dimensions(activity, ["event_date", *METRICS], DIMENSIONS)
    return unpivoted.groupBy(*MART_KEY).agg(*_metric_sum_aggs())


def message_coverage(messages: DataFrame) -> DataFrame:
    """Count the users and messages that the mart's two-way filter includes or excludes per date."""
    is_sender = F.col("is_sender")
    is_two_way = F.col("is_two_way")
    return (
        aggregate_user_messages(aggregate_message_pairs(messages))
        .groupBy("event_date")
        .agg(
            F.count_if(is_two_way).alias("two_way_users"),
            F.count_if(is_sender & ~is_two_way).alias("send_only_users"),
            F.count_if(~is_sender).alias("receive_only_users"),
            total("messages_sent").alias("log_messages"),
            total("messages_sent", is_two_way).alias("mart_sent"),
            total("messages_received", is_two_way).alias("mart_received"),
        )
        .withColumn("sent_coverage", F.try_divide("mart_sent", "log_messages"))
    )


def _filter_counted_users(pairs: DataFrame, two_way_only: bool) -> DataFrame:
    users = aggregate_user_messages(pairs)
    return users.filter("is_two_way") if two_way_only else users


def _max_dimension_aggs() -> list[Column]:
    return [F.max(name).alias(name) for name in DIMENSIONS]


def _metric_sum_aggs() -> list[Column]:
    return [total(name).alias(name) for name in METRICS]
