"""Seasonal decomposition and forecasting of gap-free hourly counts, for many series at once.

A series has one row per ``hour`` index, so its size is bounded by the time range. Every step keeps
a series within one partition, so no shuffle is needed if the input is partitioned by series.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import total

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def decompose(
    series: DataFrame, by: Sequence[str], value_col: str, period: int = HOURS_PER_WEEK
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual`` columns using classical additive decomposition.

    The trend is a centred moving average over one period, with half weight on both endpoints if the
    period is even. The trend and residual are null within half a period of either end of the
    series. The seasonal component is periodic and sums to 0 over any period. It is null for series
    shorter than about two periods.
    """
    time_window = Window.partitionBy(*by).orderBy("hour")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    phase_window = Window.partitionBy(*by, F.pmod("hour", period))
    value = F.col(value_col)
    detrended = F.col(value_col) - F.col("trend")

    def rolling_sum(radius: int) -> Column:
        """Return the centred rolling sum, computed as a difference of two running totals."""
        upper_total = F.lead("_so_far", radius).over(time_window)
        return upper_total - F.lag(F.col("_so_far") - value, radius).over(time_window)

    first_period_means = F.when(F.col("_place") <= period, F.col("_usual"))
    has_all_phases = F.count(first_period_means).over(full_window) == period
    seasonal_mean = F.when(has_all_phases, F.avg(first_period_means).over(full_window))
    return (
        series.withColumn("_so_far", F.sum(value).over(time_window))
        .withColumn("_place", F.row_number().over(time_window))
        .withColumn(
            "trend",
            (rolling_sum(period // 2) + rolling_sum((period - 1) // 2)) / (2 * period),
        )
        .withColumn("_usual", F.avg(detrended).over(phase_window))
        .select(
            *series.columns,
            "trend",
            (F.col("_usual") - seasonal_mean).alias("seasonal")
        )
        .withColumn("residual", detrended - F.col("seasonal"))
    )


def rolling_forecasts(
    series: DataFrame,
    by: Sequence[str],
    value_col: str,
    first_hour: int,
    origins: Sequence[int],
    horizon: int,
    history_weeks: int,
) -> DataFrame:
    """Return the ``forecast`` and actual value for each ``origin`` and ``hour`` of the horizon.

    The model is refitted on up to ``history_weeks`` full weeks between ``first_hour`` and each
    origin, so no future data leaks in. It multiplies a linear trend by a weekly seasonal profile.
    The profile starts from the average day and is adjusted by day of week, then by hour of week,
    only to the extent that the differences exceed Poisson noise. The trend is shrunk in the same
    way, so low-volume series get a simple model and high-volume series a more detailed one.

    ``naive_day`` and ``naive_week`` are seasonal naive baselines that repeat the last day and week
    before the origin. The actual value is null for hours past the end of the series.
    """
    if not origins or horizon < 1 or history_weeks < 1:
        raise ValueError("a forecast needs an origin, a horizon and a week of history")
    if min(origins) - first_hour < HOURS_PER_WEEK:
        raise ValueError("the first origin has less than a week of history")
    origin = F.col("origin")
    offset = F.col("hour") - F.col("origin")
    value = F.col(value_col)
    train_weeks = F.col("_weeks")
    week = F.floor(offset / HOURS_PER_WEEK)
    available_weeks = F.floor((origin - first_hour) / HOURS_PER_WEEK)
    horizon_weeks = math.ceil(horizon / HOURS_PER_WEEK)
    phase_stats = (
        series.withColumn("origin", F.explode(F.lit(sorted(set(origins)))))
        .withColumn("_weeks", F.least(available_weeks, F.lit(history_weeks)))
        .filter(week.between(-train_weeks, horizon_weeks - 1))
        .groupBy(
            *by, "origin", "_weeks", F.pmod(offset, HOURS_PER_WEEK).alias("_phase")
        )
        .agg(
            total(value, week < 0).alias("_count"),
            total(value * (week + (train_weeks + 1) / 2), week < 0).alias("_tilt"),
            total(value, week == -1).alias("naive_week"),
            F.array(
                *(F.max(F.when(week == n, value)) for n in range(horizon_weeks))
            ).alias("_ahead"),
        )
    )

    fit_window = Window.partitionBy(*by, "origin")
    hour_window = Window.partitionBy(*by, "origin", F.col("_phase") % HOURS_PER_DAY)
    day_window = Window.partitionBy(
        *by, "origin", F.floor(F.col("_phase") / HOURS_PER_DAY)
    )
    count = F.col("_count")
    total_count = F.col("_overall")
    profile = F.col("_pattern")

    def shrink_ratio(observed: Column, expected: Column) -> Column:
        """Return the observed-to-expected ratio, shrunk towards 1 under a gamma-Poisson model."""
        excess_var = F.sum((observed - expected) ** 2 - expected).over(fit_window)
        dispersion = F.greatest(
            F.try_divide(excess_var, F.sum(expected**2).over(fit_window)), F.lit(0.0)
        )
        return (1 + dispersion * observed) / (1 + dispersion * expected)

    # For Poisson counts with no trend, the score (time-weighted sum) has mean 0 and this variance.
    score = F.sum("_tilt").over(fit_window)
    score_var = total_count * (train_weeks**2 - 1) / 12
    growth = F.zeroifnull(
        F.try_divide(score, score_var) * F.try_divide(score**2, score**2 + score_var)
    )
    weekday_factor = shrink_ratio(F.col("_day_count"), total_count / 7)
    weeks_from_centre = (train_weeks + 1) / 2 + F.col("_week")
    trend = F.greatest(1 + F.col("_growth") * weeks_from_centre, F.lit(0.0))
    step = F.col("_phase") + HOURS_PER_WEEK * F.col("_week")
    return (
        phase_stats.withColumns(
            {
                "naive_day": F.max_by("naive_week", "_phase").over(hour_window),
                "_pattern": F.avg(count).over(hour_window),
                "_day_count": F.sum(count).over(day_window),
                "_overall": F.sum(count).over(fit_window),
            }
        )
        .withColumns({"_pattern": profile * weekday_factor, "_growth": growth})
        .withColumn("_pattern", profile * shrink_ratio(count, profile))
        .select("*", F.posexplode("_ahead").alias("_week", value_col))
        .filter(step < horizon)
        .withColumns({"hour": origin + step, "forecast": profile / train_weeks * trend})
        .select(*by, "origin", "hour", value_col, "naive_day", "naive_week", "forecast")
    )
