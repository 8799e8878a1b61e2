"""Backtest nightly taxi demand forecasts, comparing a trend-seasonal model with naive baselines."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.times import HOUR, slot_start
from metricmill.operators.seasonal import HOURS_PER_DAY, rolling_forecasts
from metricmill.periods import Period, as_utc
from metricmill.plans.models.evaluation import root_mean_squared_error
from metricmill.plans.studies.taxi import count_hourly_orders
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

HISTORY_WEEKS = 12
FORECASTS = ("naive_day", "naive_week", "forecast")


def get_daily_origins(period: Period) -> list[datetime]:
    """Return a forecast origin at the start of each day in the period."""
    return [
        period.start + timedelta(day)
        for day in range((period.last - period.first).days + 1)
    ]


def forecast_zone_demand(
    orders: DataFrame,
    period: Period,
    origins: Sequence[datetime],
    horizon: int = HOURS_PER_DAY,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return forecasts and actual ``orders`` per zone for ``horizon`` hours from each origin.

    The time series cover ``period``; ``orders`` is null for later hours.
    """
    hours = period.slots(HOUR)
    origin_hours = [as_utc(origin).timestamp() / HOUR for origin in origins]
    if not all(hour.is_integer() and hour <= hours.stop for hour in origin_hours):
        raise ValueError(
            "an origin is a whole hour no later than the end of the period"
        )
    hourly_orders = count_hourly_orders(orders, period)
    origin_slots = list(map(int, origin_hours))
    return rolling_forecasts(
        hourly_orders,
        ["zone_id"],
        "orders",
        hours.start,
        origin_slots,
        horizon,
        history_weeks,
    ).select(
        "zone_id",
        slot_start("hour", HOUR).alias("hour_start"),
        slot_start("origin", HOUR).alias("origin"),
        "orders",
        *FORECASTS,
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each forecast's RMSE per zone, per origin and overall, as indicated by ``level``."""
    level = (
        F.when(F.grouping("zone_id") == 0, "zone")
        .when(F.grouping("origin") == 0, "origin")
        .otherwise("overall")
    )
    return forecasts.groupingSets(
        [["zone_id"], ["origin"], []], "zone_id", "origin"
    ).agg(
        level.alias("level"),
        F.count("orders").alias("hours"),
        *(
            root_mean_squared_error(name, "orders").alias(f"{name}_rmse")
            for name in FORECASTS
        ),
    )


def run_backtest(
    orders: DataFrame,
    period: Period,
    origins: Sequence[datetime],
    horizon: int,
    output_dir: str,
) -> DataFrame:
    """Return the per-zone forecasts and write their errors to the ``forecast_errors`` table."""
    forecasts = materialize(forecast_zone_demand(orders, period, origins, horizon))
    publish(
        output_dir,
        format_run_label(origins, horizon),
        {"forecast_errors": forecast_errors(forecasts)},
    )
    return forecasts


def format_run_label(origins: Sequence[datetime], horizon: int) -> str:
    """Return the run label under which a backtest's tables are stored."""
    first, last = (
        f"{agg_fn(map(as_utc, origins)):%Y-%m-%dT%H}" for agg_fn in (min, max)
    )
    return f"{first}_{last}_{horizon}h"
