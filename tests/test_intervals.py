"""Tests for forecast intervals against order statistics of the errors before each forecast origin."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from metricmill import commands
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.defaults import BACKTEST_PERIOD, HISTORY_PERIOD
from metricmill.plans.models.intervals import conformal_bounds
from metricmill.plans.models.queries import taxi_forecast_intervals
from tests.compare import collect_rows, read_stored_rows


def test_conformal_bounds_are_order_statistics_and_require_enough_errors(
    spark, as_if_large
):
    groups = {
        "few": range(18),
        "enough": range(19),
        "more": range(39),
        "tied": [0] * 58 + [9],
    }
    rows = [
        (name, error) for name, errors in groups.items() for error in [*errors, None]
    ]
    errors = create_literal_df(spark, rows, "name string, error double")
    assert sorted(conformal_bounds(errors, ["name"], "error", 0.9).collect()) == [
        ("enough", 19, 0, 18),
        ("few", 18, None, None),
        ("more", 39, 1, 37),
        ("tied", 59, 0, 0),
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        conformal_bounds(errors, ["name"], "error", 1)


def test_intervals_use_only_past_errors_and_reach_90_percent_coverage(
    spark, sample_dir, output
):
    rows = collect_rows(
        commands.forecast_intervals(
            spark, sample_dir, output, HISTORY_PERIOD, BACKTEST_PERIOD
        )
    )
    calibration_errors = defaultdict(list)
    for row in rows:
        assert row["size_class"] == math.floor(math.log2(row["forecast"] + 1))
        error = (row["orders"] - row["forecast"]) / math.sqrt(row["forecast"] + 1)
        for days in range(1, 8):
            calibration_errors[
                row["origin"] + timedelta(days), row["size_class"]
            ].append(error)
    for errors in calibration_errors.values():
        errors.sort()

    for row in rows:
        errors = calibration_errors[row["origin"], row["size_class"]]
        bounds = [None, None]
        if tail_rank := (len(errors) + 1) // 20:
            scale = math.sqrt(row["forecast"] + 1)
            low, high = (
                round(row["forecast"] + errors[i] * scale, 9)
                for i in (tail_rank - 1, -tail_rank)
            )
            bounds = [max(math.floor(bound), 0) for bound in (low, high)]
        assert [row["errors"], row["low"], row["high"]] == [len(errors), *bounds]

    assert {row["low"] for row in rows if row["forecast"] < 1} == {None, 0}
    coverage_rows = read_stored_rows(output, "interval_coverage")
    total_hours = sum(coverage["hours"] for coverage in coverage_rows)
    assert total_hours > 0.9 * len(rows)
    assert (
        0.88
        < sum(coverage["covered"] * coverage["hours"] for coverage in coverage_rows)
        / total_hours
        < 0.97
    )


def test_empty_input_returns_no_intervals(spark, empty_dir):
    assert taxi_forecast_intervals(spark, empty_dir).collect() == []
