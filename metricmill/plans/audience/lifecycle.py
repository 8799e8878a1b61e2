"""User lifecycle metrics: acquisition, retention and weekly churn.

Per-user windows and arrays are built from distinct days or weeks, so their size is bounded by the
date range even when the log is heavily skewed towards one account.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.times import utc_date, week_start
from metricmill.operators.reshape import explode_variants
from metricmill.periods import Period, within
from metricmill.storage.workspace import materialize


def weekly_lifecycle_counts(feed: DataFrame, period: Period) -> DataFrame:
    """Count ``new``, ``retained`` and ``gone`` users for each week whose Monday is in the period.

    ``new`` means active this week but not the previous one, so it includes reactivated users.
    ``gone`` is negative, for stacked charts. Only these weeks and the preceding one are read.
    """
    scan_period = Period(period.first - timedelta(7), period.last + timedelta(6))
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy(week)
    adjacent_week_flags = {
        "follows_on": F.lag(week).over(user_window).eqNullSafe(F.date_sub(week, 7)),
        "stays": F.lead(week).over(user_window).eqNullSafe(F.date_add(week, 7)),
    }
    statuses = explode_variants(
        {
            "this_week": week,
            "status": F.when(F.col("follows_on"), "retained").otherwise("new"),
        },
        {"this_week": F.date_add(week, 7), "status": F.when(~F.col("stays"), "gone")},
    )
    return (
        _active_weeks(within(feed, scan_period))
        .withColumns(adjacent_week_flags)
        .select(statuses)
        .filter(
            F.isnotnull("status")
            & F.col("this_week").between(period.first, period.last)
        )
        .groupBy("this_week", "status")
        .agg(
            F.sum(F.when(F.col("status") == "gone", -1).otherwise(1)).alias("num_users")
        )
    )


def summarize_active_weeks(feed: DataFrame) -> DataFrame:
    """Summarize each user's active weeks, retained weeks, reactivations and longest streak."""
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy(week)
    is_consecutive = F.lag(week).over(user_window).eqNullSafe(F.date_sub(week, 7))
    streak_start = F.max(F.when(~F.col("follows_on"), week)).over(user_window)
    return (
        _active_weeks(feed)
        .withColumn("follows_on", is_consecutive)
        .withColumn("streak", F.datediff(week, streak_start) / 7 + 1)
        .groupBy("user_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(week.cast("string"))), ",").alias(
                "weeks"
            ),
            F.count("*").cast("int").alias("num_weeks"),
            F.count_if("follows_on").cast("int").alias("retained_weeks"),
            (F.count_if(~F.col("follows_on")) - 1).cast("int").alias("comebacks"),
            F.max("streak").cast("int").alias("longest_streak"),
        )
    )


def first_visit(time_col: str) -> Column:
    """Aggregate to a struct of the earliest ``time`` and its smallest non-null ``source``."""
    return F.min(F.struct(F.col(time_col).alias("time"), F.isnull("source"), "source"))


def user_lifespans(log: DataFrame) -> DataFrame:
    """Return each user's ``first_date``, ``last_date`` and acquisition ``source``.

    Aggregating strings forces a sort aggregate, so the log is first reduced with a hash aggregate.
    """
    visits = log.groupBy("user_id", "source").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return visits.groupBy("user_id").agg(
        utc_date(F.min("first_time")).alias("first_date"),
        utc_date(F.max("last_time")).alias("last_date"),
        first_visit("first_time")["source"].alias("source"),
    )


def new_users(feed: DataFrame) -> DataFrame:
    """Count first-time users per date and source, with a running total per source."""
    daily_counts = (
        user_lifespans(feed)
        .groupBy("first_date", "source")
        .agg(F.count("*").alias("new_users"))
    )
    cumulative_window = Window.partitionBy("source").orderBy("first_date")
    return daily_counts.withColumn(
        "total_users", F.sum("new_users").over(cumulative_window)
    )


def retention_curves(feed: DataFrame, by_source: bool = False) -> DataFrame:
    """Compute the share of each first-day cohort that is active exactly ``day_n`` days later.

    ``by_source`` splits each cohort by acquisition source.
    """
    date = utc_date().alias("date")
    user_window = Window.partitionBy("user_id")
    cohort_keys = ["cohort_date", "source"] if by_source else ["cohort_date"]
    if by_source:
        visits = feed.groupBy("user_id", date, "source").agg(
            F.min("time").alias("first_time")
        )
        source = first_visit("first_time").over(user_window)["source"]
        user_days = visits.select("user_id", "date", source.alias("source"))
    else:
        user_days = feed.select("user_id", date)
    counts = (
        user_days.distinct()
        .withColumn("cohort_date", F.min("date").over(user_window))
        .groupBy(*cohort_keys, F.datediff("date", "cohort_date").alias("day_n"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(*cohort_keys))
    curves = counts.select(
        *cohort_keys, "day_n", cohort_size.alias("cohort_users"), "active_users"
    )
    return curves.withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def acquisition_retention(
    feed: DataFrame, source: str = "ads", horizon: int = 30
) -> DataFrame:
    """Count users acquired via ``source`` per date, and those seen ``horizon`` or more days later.

    A cohort has ``matured`` once the log extends at least ``horizon`` days past its date.
    """
    is_from_source = F.col("source") == source
    is_retained = F.datediff("last_date", "first_date") >= horizon
    cohorts = materialize(
        user_lifespans(feed)
        .groupBy("first_date")
        .agg(
            F.count_if(is_from_source).alias("acquired"),
            F.count_if(is_from_source & is_retained).alias("retained"),
            F.max("last_date").alias("last_date"),
        )
    )
    log_end = cohorts.agg(F.max("last_date")).scalar()
    return cohorts.filter("acquired > 0").select(
        "first_date",
        "acquired",
        "retained",
        (F.col("retained") / F.col("acquired")).alias("retention"),
        (F.datediff(log_end, "first_date") >= horizon).alias("matured"),
    )


def _active_weeks(feed: DataFrame) -> DataFrame:
    return feed.select("user_id", week_start().alias("week")).distinct()
