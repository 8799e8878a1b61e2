"""Tests for seasonal decomposition and rolling-origin forecasts of hourly time series."""

from datetime import date, datetime

import numpy as np
import pytest

from metricmill import Period, commands
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.seasonal import decompose, rolling_forecasts
from metricmill.plans.defaults import BACKTEST_PERIOD, HISTORY_PERIOD
from metricmill.plans.models.backtest import FORECASTS, forecast_zone_demand
from metricmill.plans.studies.sql import TAXI_HOURLY_FEATURES
from metricmill.sources.schemas import TAXI_ORDERS
from metricmill.sources.tables import read_table
from tests.compare import assert_matches_sql, read_stored_rows
from tests.tables import frame


def make_series_df(spark, **values):
    rows = [
        (name, hour, int(n))
        for name, series in values.items()
        for hour, n in enumerate(series)
    ]
    return create_literal_df(spark, rows, "name string, hour long, n long")


def compute_forecasts(spark, origins, horizon, **values):
    forecasts_df = rolling_forecasts(
        make_series_df(spark, **values), ["name"], "n", 0, origins, horizon, 4
    )
    return forecasts_df.toPandas().set_index(["name", "origin", "hour"]).sort_index()


@pytest.mark.parametrize("pattern", [[3, -1, 0, -2], [2, -3, 1]])
def test_decompose_recovers_linear_trend_and_seasonality(spark, pattern):
    period, hours = len(pattern), np.arange(14)
    values = 10 + 2 * hours + np.resize(pattern, 14)
    series_df = make_series_df(spark, long=values, short=values[: period + 1])
    components = (
        decompose(series_df, ["name"], "n", period).toPandas().sort_values("hour")
    )
    long_series = components[components.name == "long"]
    has_full_window = (hours >= period // 2) & (hours < 14 - period // 2)
    np.testing.assert_allclose(
        long_series.trend, np.where(has_full_window, 10 + 2 * hours, np.nan)
    )
    np.testing.assert_allclose(long_series.seasonal, np.resize(pattern, 14), atol=1e-12)
    np.testing.assert_allclose(
        long_series.residual, np.where(has_full_window, 0, np.nan), atol=1e-12
    )
    assert components[components.name == "short"].seasonal.isna().all()


def test_forecasts_capture_trend_and_seasonality_without_fitting_noise(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(7 * 168)
    rate = np.resize(rng.uniform(500, 2000, 168), len(hours)) * (1 + hours / 1000)
    values = {
        "busy": rng.poisson(rate)[:1000],
        "quiet": rng.poisson(0.5, 1000),
        "dying": np.maximum(700 - hours, 0)[:1000],
        "silent": np.zeros(1000),
    }
    result = compute_forecasts(spark, [850], 200, **values)
    busy = result.loc["busy", 850]
    np.testing.assert_allclose(busy.forecast, rate[850:1050], rtol=0.08)
    np.testing.assert_array_equal(
        busy.n, np.append(values["busy"][850:], [np.nan] * 50)
    )
    assert list(busy.naive_day) == list(np.resize(values["busy"][826:850], 200))
    assert list(busy.naive_week) == list(np.resize(values["busy"][682:850], 200))
    assert (result.forecast["quiet"] - 0.5).abs().mean() < 0.2
    assert (result.forecast["silent"] == 0).all() and (
        result.forecast["dying"] == 0
    ).all()


def test_forecasts_use_only_data_before_origin(spark):
    values = np.random.default_rng(1).poisson(5, 500)
    changed = np.append(values[:400], values[400:] + 50)
    forecast = compute_forecasts(
        spark, [168, 400, 401], 24, real=values, changed=changed
    ).forecast
    differs = (forecast["real"] != forecast["changed"]).groupby("origin").any()
    assert differs.to_dict() == {168: False, 400: False, 401: True}


def test_backtest_beats_naive_baselines_and_writes_error_metrics(
    spark, sample_dir, output
):
    forecasts_df = commands.forecast_backtest(
        spark, sample_dir, output, HISTORY_PERIOD, BACKTEST_PERIOD
    )
    expected_sql = f"""
        SELECT zone_id, hour_start, hour_start::DATE::TIMESTAMP AS origin, orders,
               lag_24 AS naive_day, lag_168 AS naive_week
        FROM ({TAXI_HOURLY_FEATURES}) WHERE hour_start >= '{BACKTEST_PERIOD.first}'"""
    assert_matches_sql(forecasts_df.drop("forecast"), expected_sql, sample_dir)

    pdf = forecasts_df.toPandas()
    rmse = {name: ((pdf[name] - pdf.orders) ** 2).mean() ** 0.5 for name in FORECASTS}
    assert (pdf.forecast >= 0).all()
    assert rmse["forecast"] < 0.85 * min(rmse["naive_day"], rmse["naive_week"])
    stored_errors = read_stored_rows(output, "forecast_errors")
    levels = [row["level"] for row in stored_errors]
    assert (levels.count("zone"), levels.count("origin")) == (pdf.zone_id.nunique(), 28)
    overall = stored_errors[levels.index("overall")]
    assert {name: overall[f"{name}_rmse"] for name in FORECASTS} == pytest.approx(rmse)


def test_fits_all_origins_without_shuffling_series(spark, sample_dir, capsys):
    orders_df = read_table(spark, sample_dir, TAXI_ORDERS)
    forecast_zone_demand(
        orders_df, HISTORY_PERIOD, [datetime(2023, 3, 14), datetime(2023, 3, 15)]
    ).explain()
    downstream_plan = capsys.readouterr().out.partition("Generate explode(sequence")[0]
    assert "Window" in downstream_plan and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "origin", ["2023-03-07 23:00", "2023-03-10 00:30", "2023-03-21 01:00"]
)
def test_origin_must_be_hour_aligned_with_full_week_of_history(spark, origin):
    period = Period(date(2023, 3, 1), date(2023, 3, 20))
    with pytest.raises(ValueError, match="origin"):
        forecast_zone_demand(
            frame(spark, TAXI_ORDERS), period, [datetime.fromisoformat(origin)]
        )
