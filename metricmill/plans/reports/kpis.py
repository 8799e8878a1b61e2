"""Daily feed KPIs and their period-over-period changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import change_pct, round_half_even
from metricmill.functions.times import utc_date
from metricmill.operators.reshape import unpivot_metrics
from metricmill.operators.series import lag_by_days
from metricmill.plans.events import feed_usage

# Display labels for the eight daily KPIs, in digest order.
KPI_LABELS = {
    "dau": "DAU",
    "likes": "Likes",
    "views": "Views",
    "ctr_pct": "CTR",
    "ads_traffic": "Ads traffic",
    "organic_traffic": "Organic traffic",
    "ios_users": "iOS users",
    "android_users": "Android users",
}


def compute_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute the eight KPIs per date; CTR is a percentage rounded to three decimals."""
    renames = {
        "users": "dau",
        "ads_users": "ads_traffic",
        "organic_users": "organic_traffic",
    }
    ctr_pct = round_half_even(F.try_divide("likes", "views") * 100, 3)
    daily_usage = feed_usage(feed, date=utc_date()).withColumnsRenamed(renames)
    return daily_usage.withColumn("ctr_pct", ctr_pct).select("date", *KPI_LABELS)


def compute_kpi_changes(kpis: DataFrame) -> DataFrame:
    """Unpivot to one row per date and KPI, with ``change_pct`` from the previous calendar day."""
    series = unpivot_metrics(kpis, ["date"], list(KPI_LABELS))
    previous = lag_by_days("value", 1, ["metric"])
    return series.withColumn("change_pct", change_pct("value", previous))


def compute_segment_kpi_changes(feed: DataFrame, segment_col: str) -> DataFrame:
    """Compute DAU, views and likes per date and segment, with daily and weekly percent changes."""
    daily_usage = feed_usage(feed, date=utc_date(), **{segment_col: F.col(segment_col)})
    series = unpivot_metrics(
        daily_usage.withColumnRenamed("users", "dau"),
        ["date", segment_col],
        ["dau", "views", "likes"],
        value_type="bigint",
    )
    return series.withColumns(
        {
            name: change_pct(
                "value", lag_by_days("value", lag, [segment_col, "metric"])
            )
            for name, lag in (("day_change_pct", 1), ("week_change_pct", 7))
        }
    )
