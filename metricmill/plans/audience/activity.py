"""Combined feed and message activity, with daily slices by action, OS and traffic source."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import message_action
from metricmill.functions.numeric import round_half_even, sum_aggregates
from metricmill.functions.sketches import estimate_union_cardinality, build_sketch
from metricmill.functions.times import utc_date
from metricmill.operators.cubes import (
    count_distinct_by_dimension,
    count_distinct_by_grouping_sets,
)
from metricmill.operators.ranking import top_k
from metricmill.operators.reshape import SLICE_COLUMNS, TOTAL_LABEL, unpivot_dimensions
from metricmill.plans.events import union_logs

ACTIVITY_DIMENSIONS = ("action", "os", "source")


def app_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, batch or streaming. Messages count as sender actions."""
    events = union_logs(feed, messages.withColumn("action", message_action()))
    return events.select(
        "log", "user_id", utc_date().alias("date"), *ACTIVITY_DIMENSIONS
    )


def with_dau(activity: DataFrame) -> DataFrame:
    """Add the exact ``dau`` for each row's date without shuffling the activity rows."""
    daily_users = activity.groupBy("date").agg(F.count_distinct("user_id").alias("dau"))
    # Safe to broadcast: one small row per date, regardless of log size.
    return activity.join(F.broadcast(daily_users), "date").select(
        *activity.columns, "dau"
    )


def activity_slices(activity: DataFrame) -> DataFrame:
    """Return exact user and action counts per date and individual dimension value."""
    counts = count_distinct_by_dimension(
        _count_user_actions(activity),
        ["date"],
        "user_id",
        ACTIVITY_DIMENSIONS,
        ["num_actions"],
    )
    return _normalize_by_app_dau(counts, "dimension").filter(
        F.col("dimension") != TOTAL_LABEL
    )


def estimated_activity_slices(activity: DataFrame) -> DataFrame:
    """Approximate the user counts of ``activity_slices``, shuffling sketches instead of user IDs."""
    sketches = activity.groupBy("date", *ACTIVITY_DIMENSIONS).agg(
        F.count("*").alias("num_actions"), build_sketch("user_id").alias("users")
    )
    counts = (
        unpivot_dimensions(
            sketches, ["date", "num_actions", "users"], ACTIVITY_DIMENSIONS, True
        )
        .groupBy("date", *SLICE_COLUMNS)
        .agg(
            *sum_aggregates("num_actions"),
            estimate_union_cardinality("users").alias("units")
        )
    )
    return _normalize_by_app_dau(counts, "dimension").filter(
        F.col("dimension") != TOTAL_LABEL
    )


def build_activity_cube(activity: DataFrame) -> DataFrame:
    """Count users and actions per date for every dimension subset, named in ``sliced_by``."""
    grouping_sets = {
        "+".join(subset) or TOTAL_LABEL: subset
        for size in range(len(ACTIVITY_DIMENSIONS) + 1)
        for subset in itertools.combinations(ACTIVITY_DIMENSIONS, size)
    }
    cube = count_distinct_by_grouping_sets(
        _count_user_actions(activity),
        ["date"],
        "user_id",
        grouping_sets,
        ["num_actions"],
    )
    return _normalize_by_app_dau(cube, "sliced_by").drop("dau")


def get_most_active_users(activity: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users by action count per log and date, with their share of actions."""
    keys = ["log", "date"]
    user_counts = activity.groupBy(*keys, "user_id").agg(
        F.count("*").alias("num_actions")
    )
    totals = user_counts.groupBy(*keys).agg(F.sum("num_actions").alias("all_actions"))
    share = (F.col("num_actions") / F.col("all_actions")).alias("action_share")
    top_users = top_k(user_counts, keys, [F.desc("num_actions"), "user_id"], k)
    return top_users.join(totals, keys).select(
        *keys, "place", "user_id", "num_actions", share
    )


def _count_user_actions(activity: DataFrame) -> DataFrame:
    grouped = activity.groupBy("date", "user_id", *ACTIVITY_DIMENSIONS)
    return grouped.agg(F.count("*").alias("num_actions"))


def _normalize_by_app_dau(counts: DataFrame, slice_col: str) -> DataFrame:
    """Add app-wide ``dau`` and ``per_user``, which divides actions by DAU, not the slice's users."""
    total_users = F.when(F.col(slice_col) == TOTAL_LABEL, F.col("units"))
    return (
        counts.withColumn("dau", F.max(total_users).over(Window.partitionBy("date")))
        .withColumn("per_user", round_half_even(F.try_divide("num_actions", "dau"), 2))
        .withColumnRenamed("units", "num_users")
    )
