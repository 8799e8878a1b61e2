"""Prediction intervals for taxi demand, calibrated on the errors of previous nightly forecasts.

The intervals are conformal: their bounds are order statistics of past errors, so they are
distribution-free. Errors are pooled across zones and stratified by forecast magnitude, which gives
low-volume zones enough calibration data and keeps high-volume zones like the airport separate.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import EPSILON
from metricmill.functions.times import DAY, HOUR
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import rank_distinct_values
from metricmill.periods import Period, as_utc
from metricmill.plans.models.backtest import format_run_label, forecast_zone_demand
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

COVERAGE = 0.9
CALIBRATION_DAYS = 7


def conformal_bounds(
    errors: DataFrame, group_cols: Sequence[str], error_col: str, coverage: float
) -> DataFrame:
    """Compute each group's sample size (``errors``) and error bounds (``least``, ``most``).

    A new error from the same distribution falls within the bounds with probability at least
    ``coverage``. Both bounds are null if the sample is too small to guarantee that.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"a coverage lies between 0 and 1, unlike {coverage}")
    sample_size = F.col("group_total")
    count_below = F.col("total_before")
    tail_size = F.floor((sample_size + 1) * F.lit((1 - Decimal(str(coverage))) / 2))
    return (
        rank_distinct_values(errors, group_cols, error_col)
        .groupBy(*group_cols)
        .agg(
            F.max(sample_size).alias("errors"),
            F.max(F.when(count_below < tail_size, F.col(error_col))).alias("least"),
            F.max(
                F.when(
                    (tail_size > 0) & (count_below <= sample_size - tail_size),
                    F.col(error_col),
                )
            ).alias("most"),
        )
    )


def with_intervals(
    forecasts: DataFrame,
    origins: Sequence[datetime],
    coverage: float = COVERAGE,
    calibration_days: int = CALIBRATION_DAYS,
) -> DataFrame:
    """Add integer bounds ``low`` and ``high`` to the output of ``forecast_zone_demand``.

    Also add the forecast's ``size_class`` and the number of ``errors`` in that class for hours
    ending in the ``calibration_days`` up to its origin. With too few errors, both bounds are null.
    ``low`` is rounded down: a class's most negative errors come from zero-order hours with its
    largest forecasts, and rounding up would exclude all of those.
    """
    forecast = F.col("forecast")
    hour = F.unix_seconds("hour_start")
    # The standard deviation of a count grows with the square root of its mean.
    scale = F.sqrt(forecast + 1)
    binned_df = forecasts.withColumn(
        "size_class", F.floor(F.log2(forecast + 1)).cast("int")
    )
    origin_seconds = F.lit(
        sorted({int(as_utc(origin).timestamp()) for origin in origins})
    )
    eligible_origins = F.filter(
        origin_seconds, lambda ts: (ts - hour).between(HOUR, calibration_days * DAY)
    )
    errors = binned_df.select(
        "size_class",
        ((F.col("orders") - forecast) / scale).alias("error"),
        F.explode(
            F.transform(eligible_origins, lambda ts: F.timestamp_seconds(ts))
        ).alias("origin"),
    )
    join_keys = ["origin", "size_class"]
    error_bounds = Lookup(
        conformal_bounds(errors.dropna(), join_keys, "error", coverage), join_keys
    )
    interval_bounds = {
        name: F.floor(forecast + F.col(error_col) * scale + EPSILON)
        for name, error_col in {"low": "least", "high": "most"}.items()
    }
    return error_bounds.attach_to(binned_df, "left").select(
        *binned_df.columns,
        F.zeroifnull("errors").alias("errors"),
        *(
            F.when(bound < 0, 0).otherwise(bound).alias(name)
            for name, bound in interval_bounds.items()
        ),
    )


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Compute empirical coverage, upper-bound exceedance rate and mean width per size class."""
    orders = F.col("orders")
    low = F.col("low")
    high = F.col("high")
    return (
        intervals.dropna(subset=["orders", "high"])
        .groupBy("size_class")
        .agg(
            F.count("*").alias("hours"),
            F.avg(orders.between(low, high).cast("int")).alias("covered"),
            F.avg((orders > high).cast("int")).alias("exceeded"),
            F.avg(high - low).alias("mean_width"),
        )
    )


def run_interval_backtest(
    orders: DataFrame,
    period: Period,
    origins: Sequence[datetime],
    horizon: int,
    coverage: float,
    output_dir: str,
) -> DataFrame:
    """Return per-zone forecasts with intervals and write the ``interval_coverage`` table."""
    forecasts = forecast_zone_demand(orders, period, origins, horizon).drop(
        "naive_day", "naive_week"
    )
    intervals = materialize(with_intervals(materialize(forecasts), origins, coverage))
    run_label = f"{format_run_label(origins, horizon)}_{coverage}"
    publish(output_dir, run_label, {"interval_coverage": interval_coverage(intervals)})
    return intervals
