"""Forecast the next hour's taxi orders for fleet capacity planning."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.periods import Period
from metricmill.plans.models.evaluation import (
    ModelResult,
    compute_metrics,
    root_mean_squared_error,
)
from metricmill.plans.models.training import Features, fit_predict, linear_regression
from metricmill.plans.studies.taxi import build_hourly_features, count_hourly_orders
from metricmill.storage.workspace import materialize


def forecast_taxi_demand(
    orders: DataFrame, period: Period, test_days: int = 7
) -> ModelResult:
    """Forecast one hour ahead per zone over the last ``test_days``, with a ``naive`` baseline.

    A single model for all zones is trained on the earlier days of the period. It combines lag
    features with each zone's historical means by hour of day and hour of week.
    """
    cutoff = Period(period.last - timedelta(test_days - 1), period.last).start
    historical_means = {
        "usual_overall": _historical_mean(),
        "usual_daily": _historical_mean("hour_of_day"),
        "usual_weekly": _historical_mean("hour_of_day", "day_of_week"),
    }
    # Exclude hours before a zone's first order to avoid leakage: only later rows show it exists.
    is_train = (F.col("hour_start") < cutoff) & (F.col("usual_overall") > 0)
    dataset = materialize(
        build_hourly_features(count_hourly_orders(orders, period))
        .withColumns(historical_means)
        .withColumn(
            "target", F.when(is_train & F.isnotnull("lag_168"), F.col("orders"))
        )
        .filter(F.isnotnull("target") | (F.col("hour_start") >= cutoff))
    )
    demand_ratio = F.coalesce(F.try_divide("mean_24", "usual_overall"), F.lit(1.0))
    features = Features(
        [
            "lag_1",
            "lag_24",
            "mean_24",
            "usual_daily",
            "usual_weekly",
            F.col("usual_daily") * demand_ratio,
        ]
    )
    predictions = (
        fit_predict(dataset, ["zone_id", "hour_start"], features, linear_regression())
        .filter(F.col("hour_start") >= cutoff)
        .selectExpr(
            "zone_id",
            "hour_start",
            "orders",
            "lag_1 AS naive",
            "greatest(estimate, 0) AS forecast",
        )
    )
    metrics = compute_metrics(
        predictions,
        rmse=root_mean_squared_error("forecast", "orders"),
        naive_rmse=root_mean_squared_error("naive", "orders"),
    )
    return ModelResult("taxi_demand", predictions, metrics)


def _historical_mean(*partition_cols: str) -> Column:
    window = Window.partitionBy("zone_id", *partition_cols).orderBy("hour_start")
    return F.avg("orders").over(window.rowsBetween(Window.unboundedPreceding, -1))
