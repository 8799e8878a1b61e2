"""Feed-to-messenger conversion funnel: view, like, message and reply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import LIKE, VIEW
from metricmill.functions.times import seconds_between, week_start
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import interpolated_quantile, rank_distinct_values
from metricmill.operators.reshape import union_by_name, union_with_label

VIEWED, LIKED, WROTE, ANSWERED = STEPS = (1, 2, 3, 4)


def compute_funnel_steps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a row per user and ``step`` reached, with ``reached_at`` and step 1's ``started_at``.

    Step 1 is the user's first view. Each later step is the earliest matching event at or after the
    previous step: a like, a message to another user, and a reply from anyone the user has messaged
    since the like. Messages without a valid receiver are ignored.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    valid_messages = messages.filter((receiver > 0) & (receiver != sender))
    sent = valid_messages.select(sender, receiver.alias("contact"), "time")
    received = valid_messages.select(
        receiver.alias("user_id"), sender.alias("contact"), "time"
    )
    views, likes = (
        feed.filter(F.col("action") == action).select("user_id", "time")
        for action in (VIEW, LIKE)
    )

    first_views = views.groupBy("user_id").agg(F.min("time").alias("started_at"))
    viewed = Lookup(
        first_views.withColumn("reached_at", F.col("started_at")), ["user_id"]
    )
    liked = Lookup(_find_next_event(viewed, likes), ["user_id"])
    contacted = Lookup(_find_next_event(liked, sent, "contact"), ["user_id", "contact"])
    by_sender = contacted.table.groupBy("user_id", "started_at")
    steps = {
        VIEWED: viewed.table,
        LIKED: liked.table,
        WROTE: by_sender.agg(F.min("reached_at").alias("reached_at")),
        ANSWERED: _find_next_event(contacted, received),
    }
    return union_with_label("step", steps)


def _find_next_event(
    previous_step: Lookup, events: DataFrame, *extra_keys: str
) -> DataFrame:
    """Find the first event at or after the previous step, whose unique keys avoid join fan-out."""
    eligible_events = previous_step.attach_to(events).filter(
        F.col("time") >= F.col("reached_at")
    )
    grouped = eligible_events.groupBy("user_id", "started_at", *extra_keys)
    return grouped.agg(F.min("time").alias("reached_at"))


def weekly_funnel(user_steps: DataFrame) -> DataFrame:
    """Compute users, conversion rate and exact median time to convert per first-view week and step.

    Every week includes all four steps. The median is null for steps that no user reached.
    """
    keys = ["cohort_week", "step"]
    durations = user_steps.select(
        week_start("started_at").alias("cohort_week"),
        "step",
        seconds_between("started_at", "reached_at").alias("seconds"),
    )
    weeks = durations.filter(F.col("step") == VIEWED).select("cohort_week").distinct()
    step_spine = weeks.withColumn("step", F.explode(F.lit(list(STEPS))))
    step_metrics = (
        rank_distinct_values(union_by_name(durations, step_spine), keys, "seconds")
        .groupBy(keys)
        .agg(
            F.sum("ties").alias("num_users"),
            interpolated_quantile("seconds", 0.5).alias("median_seconds"),
        )
    )
    cohort_size = F.max("num_users").over(Window.partitionBy("cohort_week"))
    conversion = (F.col("num_users") / cohort_size).alias("conversion")
    return step_metrics.select(*keys, "num_users", conversion, "median_seconds")
