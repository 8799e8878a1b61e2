"""Rolling interquartile range (IQR) bands for time series anomaly detection.

Each series is identified by the ``by`` columns and has one ``value`` per timestamp ``ts``. Window
frames are row-based, so missing timestamps are skipped rather than treated as zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import EPSILON, snap_to_zero


@dataclass(frozen=True)
class BandRule:
    """Settings for a band that extends ``width`` IQRs beyond the quartiles of the previous
    ``history`` values, smoothed by a centred moving average over ``history`` rows.
    """

    width: float = 5
    history: int = 4

    def __post_init__(self) -> None:
        if self.width < 0 or self.history < 1:
            raise ValueError(
                "a band needs a width of 0 or more and a history of 1 or more"
            )

    @property
    def lookback(self) -> int:
        """Number of preceding rows that affect a row's alert flag."""
        return self.history + self.history // 2


DEFAULT_BAND_RULE = BandRule()


def with_quartiles(
    series: DataFrame, by: Sequence[str], window_size: int, hindsight: bool = False
) -> DataFrame:
    """Add ``q25`` and ``q75`` of the preceding values and their moving averages ``smooth_q25|75``.

    Quartiles are null unless all ``window_size`` preceding values exist. With ``hindsight`` the
    moving average is centred; otherwise it ends at the current row to avoid lookahead.
    """
    window = Window.partitionBy(*by).orderBy("ts")
    previous_values = F.sort_array(
        F.collect_list("value").over(window.rowsBetween(-window_size, -1))
    )
    smoothing_window = window.rowsBetween(
        -(window_size // 2), (window_size - 1) // 2 if hindsight else 0
    )
    levels = {"q25": 0.25, "q75": 0.75}
    return (
        series.withColumn("_previous", previous_values)
        .withColumns(
            {
                q: _quantile(F.col("_previous"), window_size, level)
                for q, level in levels.items()
            }
        )
        .drop("_previous")
        .withColumns({f"smooth_{q}": F.avg(q).over(smoothing_window) for q in levels})
    )


def _quantile(sorted_values: Column, size: int, level: float) -> Column:
    position = level * (size - 1)
    lower = F.get(sorted_values, math.floor(position))
    upper = F.get(sorted_values, math.ceil(position))
    return F.when(
        F.size(sorted_values) == size, lower + (upper - lower) * (position % 1)
    )


def with_alert_flag(quartiles: DataFrame, width: Column | float) -> DataFrame:
    """Add the bounds ``low`` and ``up``, and flag values strictly outside them in ``is_alert``.

    A null value or band never triggers an alert.
    """
    value = F.col("value")
    q25 = F.col("smooth_q25")
    q75 = F.col("smooth_q75")
    margin = (q75 - q25) * width
    bounds = {"low": snap_to_zero(q25 - margin), "up": snap_to_zero(q75 + margin)}
    is_outlier = (F.col("low") - value > EPSILON) | (value - F.col("up") > EPSILON)
    return quartiles.withColumns(bounds).withColumn(
        "is_alert", F.coalesce(is_outlier, F.lit(False))
    )


def with_bands(
    series: DataFrame,
    by: Sequence[str],
    rule: BandRule = DEFAULT_BAND_RULE,
    hindsight: bool = False,
) -> DataFrame:
    """Add the quartiles, bounds and alert flag for the given rule."""
    return with_alert_flag(
        with_quartiles(series, by, rule.history, hindsight), rule.width
    )
