"""Tests for anomaly detection bands and the 15-minute alert check."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from metricmill.operators.bands import BandRule, with_bands
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.monitoring.alerts import check_latest_quarter
from tests.compare import read_stored_rows
from tests.tables import at, make_event, logs

START = at("2023-04-10 10:00")
STABLE_VALUES = [10, 12, 11, 13, 12, 11, 13]


def nth_quarter(n):
    return START + timedelta(minutes=15 * n)


def collect_bands(spark, values, **options):
    rows = [("m", nth_quarter(n), value) for n, value in enumerate(values)]
    series_df = create_literal_df(
        spark, rows, "metric string, ts timestamp, value double"
    )
    return with_bands(series_df, ["metric"], **options).orderBy("ts").collect()


def make_single_user_views(counts):
    return [
        make_event(1, nth_quarter(n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        pytest.param([*STABLE_VALUES, 40], (6.5, 17.5, True), id="spike"),
        pytest.param([*STABLE_VALUES, 6], (6.5, 17.5, True), id="drop"),
        pytest.param([*STABLE_VALUES, 17.5], (6.5, 17.5, False), id="on the bound"),
        pytest.param([*STABLE_VALUES, None], (6.5, 17.5, False), id="no value"),
        pytest.param([1, 1, 1, 99], (None, None, False), id="short history"),
        pytest.param([3, 3, 3, 3, 4], (3, 3, True), id="flat history"),
    ],
)
def test_bounds_and_alert_flag_for_latest_value(spark, values, verdict):
    latest = collect_bands(spark, values)[-1]
    assert (latest["low"], latest["up"], latest["is_alert"]) == pytest.approx(verdict)


@pytest.mark.parametrize("history", [1, 3, 4, 7])
def test_chart_bands_are_centred_rolling_means(spark, history):
    values = [None if n == 12 else float(n * n % 17) for n in range(30)]
    actual = collect_bands(spark, values, rule=BandRule(0, history), hindsight=True)
    windows = (np.array(values[n - history : n], float) for n in range(history, 30))
    upper = pd.Series(
        [np.nan] * history + [np.quantile(window, 0.75) for window in windows]
    )
    centred_windows = (
        upper[max(n - history // 2, 0) : n + (history + 1) // 2] for n in range(30)
    )
    expected = [window.mean() for window in centred_windows]
    assert np.array([row["up"] for row in actual], float) == pytest.approx(
        expected, nan_ok=True
    )


def test_alert_is_posted_once_with_chart(spark, output):
    # The last 15-minute window is still open at both check times, so its 500 views are ignored.
    events = logs(spark, make_single_user_views([*STABLE_VALUES, 1300, 500]))
    for now in ("2023-04-10 12:00", "2023-04-10 15:14+03:00"):
        result_df = check_latest_quarter(
            *events,
            datetime.fromisoformat(now),
            output,
            dashboard_link="https://example.com/live"
        )
        assert dict(result_df.select("metric", "is_alert").collect()) == {
            "users_feed": False,
            "views": True,
            "likes": False,
            "ctr": False,
        }

    (alert,) = read_stored_rows(output, "outbox")
    assert alert["text"].splitlines() == [
        "Post views left its usual range at 2023-04-10 11:45 UTC",
        "Value: 1,300.00",
        "Fall from the quarter before: -9,900.00%",
        "Dashboard: https://example.com/live",
    ]
    chart_rows = sorted(
        read_stored_rows(output, "alert_charts"), key=lambda row: row["ts"]
    )
    assert [row["value"] for row in chart_rows] == [*STABLE_VALUES, 1300]


def test_outage_alerts_only_when_empty_windows_are_counted(spark, output):
    def get_alerting_metrics(**options):
        events = logs(spark, make_single_user_views(STABLE_VALUES))
        result_df = check_latest_quarter(
            *events, nth_quarter(len(STABLE_VALUES) + 1), output, **options
        )
        return {row["metric"] for row in result_df.collect() if row["is_alert"]}

    assert get_alerting_metrics() == set()
    assert get_alerting_metrics(count_silence=True) == {"users_feed", "views"}
