"""Gap-filled hourly time series of taxi orders per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.times import HOUR, slot_number, slot_start, utc_date
from metricmill.operators.seasonal import decompose
from metricmill.operators.series import fill_gaps
from metricmill.periods import Period

LAG_HOURS = (1, 24, 168)
ROLLING_MEAN_HOURS = 24


def count_hourly_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Count distinct ``orders`` per zone for every ``hour`` slot in the period.

    Orders outside the period are not counted, but their zones still appear in the output.
    """
    hours = period.slots(HOUR)
    in_period = F.col("hour").between(hours.start, hours.stop - 1)
    counts = (
        orders.filter("zone_id IS NOT NULL")
        .select("order_id", "zone_id", slot_number("ordered_at", HOUR).alias("hour"))
        .distinct()
        .groupBy(
            "zone_id",
            F.when(in_period, F.col("hour")).otherwise(hours.start).alias("hour"),
        )
        .agg(F.count_if(in_period).alias("orders"))
    )
    return fill_gaps(counts, ["zone_id"], "hour", ["orders"], hours)


def build_hourly_features(series: DataFrame) -> DataFrame:
    """Build calendar, lag and rolling features, using only earlier orders to avoid leakage."""
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    hour_start = slot_start("hour", HOUR)
    # Subtracting two running totals keeps the cost independent of the window size.
    rolling_sum = F.lag("so_far").over(zone_window) - F.lag(
        F.col("so_far") - F.col("orders"), ROLLING_MEAN_HOURS
    ).over(zone_window)
    return series.withColumn("so_far", F.sum("orders").over(zone_window)).select(
        "zone_id",
        hour_start.alias("hour_start"),
        "orders",
        F.pmod("hour", 24).cast("int").alias("hour_of_day"),
        (F.weekday(utc_date(hour_start)) + 1).alias("day_of_week"),
        *(
            F.lag("orders", lag).over(zone_window).alias(f"lag_{lag}")
            for lag in LAG_HOURS
        ),
        (rolling_sum / ROLLING_MEAN_HOURS).alias(f"mean_{ROLLING_MEAN_HOURS}"),
    )


def decompose_demand(series: DataFrame) -> DataFrame:
    """Decompose each zone's hourly orders into trend, weekly seasonality and residual."""
    hour_start = slot_start("hour", HOUR).alias("hour_start")
    components = decompose(series, ["zone_id"], "orders")
    return components.select(
        "zone_id", hour_start, "orders", "trend", "seasonal", "residual"
    )
