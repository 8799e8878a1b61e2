"""Operators on aggregated time series.

A series has at most one row per time slot, so the size of each window partition is bounded by the
time range, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName
from metricmill.settings import get_max_parallelism


def lag_by_days(
    value: ColumnOrName, days: int, by: Sequence[str], date_col: str = "date"
) -> Column:
    """Return the value exactly ``days`` calendar days earlier, or null if that date is missing."""
    lag_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -days)
    )
    return F.first(value).over(lag_window)


def fill_gaps(
    counts: DataFrame,
    by: Sequence[str],
    slot_col: str,
    value_cols: Sequence[str],
    slots: range,
    memory: int | None = None,
) -> DataFrame:
    """Zero-fill each series so that it has a row for every index in ``slots``.

    ``counts`` must only contain slots in that range. Each row is exploded into the slots up to the
    next row, which avoids joining a time spine and lets later windows over ``by`` skip a shuffle.

    ``memory`` is the downstream lookback in rows, beyond which additional zeros have no effect.
    If set, runs of zeros are truncated to that length so that sparse series stay sparse.
    """
    time_window = Window.partitionBy(*by).orderBy(slot_col)
    slot = F.col(slot_col)
    max_fill = len(slots) if memory is None else memory
    is_first = F.lag(slot).over(time_window).isNull()
    # A few rows can explode into long series, so stop AQE from coalescing their partitions.
    intervals = counts.repartition(
        get_max_parallelism(counts.sparkSession), *by
    ).select(
        *by,
        *value_cols,
        slot.alias("_observed"),
        F.when(is_first, F.greatest(slot - max_fill, F.lit(slots.start)))
        .otherwise(slot)
        .alias("_from"),
        F.least(
            slot + max_fill, F.lead(slot, 1, slots.stop).over(time_window) - 1
        ).alias("_through"),
    )
    exploded_df = intervals.withColumn(
        slot_col, F.explode(F.sequence("_from", "_through"))
    )
    is_observed = slot == F.col("_observed")
    return exploded_df.select(
        *by,
        slot_col,
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )
