"""Active users over calendar periods and trailing windows, exact or from stored sketches."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import AUDIENCES, count_likes, count_views
from metricmill.functions.numeric import sum_aggregates, total
from metricmill.functions.sketches import estimate_union_cardinality, build_sketch
from metricmill.functions.times import (
    QUARTER_HOUR,
    clock_label,
    quarter_start,
    slot_start,
    utc_date,
)
from metricmill.operators.reshape import (
    TOTAL_LABEL,
    create_literal_df,
    unpivot_metrics,
    explode_variants,
    union_by_name,
)
from metricmill.periods import Period, as_utc, filter_on_dates
from metricmill.plans.events import feed_usage
from metricmill.storage.tables import DailyTable

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# Days compared on the live dashboard, as offsets back from today.
COMPARISON_DAY_OFFSETS = {"today": 0, "yesterday": 1, "week_ago": 7}
INTRADAY_COUNTS = ("users", "views", "likes", "new_users", *AUDIENCES)

SUMMARY_SCHEMA = "event_date date, country string, num_actions bigint, users binary"


def users_by_period(feed: DataFrame) -> DataFrame:
    """Compute exact active users, views, likes and CTR per calendar day, week and month.

    A user is counted once per period, on the active day whose previous visit precedes that period.
    All three grains can therefore be derived from a small aggregate by date and previous visit.
    """
    previous_visit = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    is_first_in_period = F.isnull("previous_visit") | (
        F.col("previous_visit") < F.col("period_start")
    )
    return (
        feed.groupBy("user_id", utc_date().alias("date"))
        .agg(count_views(), count_likes())
        .withColumn("previous_visit", previous_visit)
        .groupBy("date", "previous_visit")
        .agg(F.count("*").alias("users"), *sum_aggregates("views", "likes"))
        .select("*", _explode_periods(F.col("date")))
        .groupBy("grain", "period_start")
        .agg(
            total("users", is_first_in_period).alias("active_users"),
            *sum_aggregates("views", "likes")
        )
        .withColumn("ctr", F.try_divide("likes", "views"))
    )


def trailing_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact trailing 1-, 7- and 30-day active users and stickiness for each active date.

    On any date, a user is attributed only to their most recent active day. Aggregating by active
    day and gap to the next visit therefore gives a small table from which all windows are derived,
    without exploding each user's row across thirty dates.
    """
    max_window_days = max(TRAILING_DAYS.values())
    next_visit = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    gap_counts = (
        activity.select("user_id", "date")
        .distinct()
        .withColumn(
            "pause", F.least(F.datediff(next_visit, "date"), F.lit(max_window_days))
        )
        .groupBy("date", "pause")
        .count()
    )
    idle_days = F.col("idle_days")
    return (
        gap_counts.withColumn(
            "idle_days", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy(F.date_add("date", idle_days).alias("date"))
        .agg(
            *(
                total("count", idle_days < days).alias(name)
                for name, days in TRAILING_DAYS.items()
            )
        )
        .filter("dau > 0")
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def get_first_visits(events: DataFrame) -> DataFrame:
    """Return each user's earliest ``time``. Accepts stored results unioned with newer events."""
    return events.groupBy("user_id").agg(F.min("time").alias("time"))


def intraday_metrics(
    feed: DataFrame, now: datetime, known_visits: DataFrame | None = None
) -> DataFrame:
    """Compare metrics for today's completed 15-minute slots with yesterday and a week ago.

    Identifying new users requires a full scan, unless ``known_visits`` holds ``get_first_visits``
    output up to at least the start of yesterday. A refresh then reads only the three days shown.
    """
    now = as_utc(now)
    days = {
        name: now.date() - timedelta(offset)
        for name, offset in COMPARISON_DAY_OFFSETS.items()
    }
    visits = (
        feed
        if known_visits is None
        else union_by_name(known_visits, filter_on_dates(feed, days.values()))
    )
    slot_metrics = _count_by_quarter_hour(
        feed, get_first_visits(visits), days.values()
    ).withColumns({"hm": clock_label("ts"), "ctr": F.try_divide("likes", "views")})
    completed_slots = slot_metrics.filter(
        F.col("hm") < clock_label(quarter_start(F.lit(now)))
    )
    comparison_cols = (
        F.max(F.when(utc_date("ts") == day, F.col("value"))).alias(name)
        for name, day in days.items()
    )
    metric_values = unpivot_metrics(
        completed_slots, ["ts", "hm"], [*INTRADAY_COUNTS, "ctr"]
    )
    return metric_values.groupBy("hm", "metric").agg(*comparison_cols)


def _count_by_quarter_hour(
    feed: DataFrame, first_visits: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return counts for every 15-minute slot of the given days, including empty slots."""
    usage = feed_usage(filter_on_dates(feed, days), ts=quarter_start())
    new_users = filter_on_dates(first_visits, days).select(
        quarter_start().alias("ts"), F.lit(1).alias("new_users")
    )
    slots = ([slot] for day in days for slot in Period(day, day).slots(QUARTER_HOUR))
    time_spine = create_literal_df(feed.sparkSession, slots, "slot bigint")
    counts = union_by_name(
        usage, new_users, time_spine.select(slot_start("slot").alias("ts"))
    )
    return counts.groupBy("ts").agg(
        *(total(name).alias(name) for name in INTRADAY_COUNTS)
    )


def store_daily_summaries(feed: DataFrame, path: str) -> DailyTable:
    """Store a row count and a sketch of the users for each date and country in ``feed``."""
    summaries = DailyTable(feed.sparkSession, path, SUMMARY_SCHEMA)
    by_date_and_country = feed.groupBy(utc_date().alias("event_date"), "country")
    summaries.replace(
        by_date_and_country.agg(
            F.count("*").alias("num_actions"), build_sketch("user_id").alias("users")
        )
    )
    return summaries


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up actions and estimated users per country by day, week, month and all time."""
    first_date = summaries.agg(F.min("event_date")).scalar()
    periods = _explode_periods(
        F.col("event_date"), **{TOTAL_LABEL: F.col("first_date")}
    )
    return (
        summaries.withColumn("first_date", first_date)
        .select("country", "num_actions", "users", periods)
        .groupBy("grain", "period_start", "country")
        .agg(
            *sum_aggregates("num_actions"),
            estimate_union_cardinality("users").alias("active_users")
        )
    )


def _explode_periods(day: Column, **extra_grains: Column) -> Column:
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    return explode_variants(
        *(
            {"grain": F.lit(grain), "period_start": start}
            for grain, start in (period_starts | extra_grains).items()
        )
    )
