"""Tests for survival curves and the log-rank test, using small datasets with known results."""

from datetime import date

import pytest

from metricmill.operators.reshape import create_literal_df
from metricmill.operators.survival import (
    kaplan_meier,
    build_life_table,
    summarize_lifetimes,
    log_rank_test,
)
from metricmill.plans.audience.survival import run_survival_analysis
from metricmill.sources.schemas import FEED
from tests.compare import read_stored_rows
from tests.tables import make_event, frame

# Weeks of remission in the classic trial by Freireich et al. (1963); "+" marks a censored observation.
REMISSIONS = {
    "drug": "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    "placebo": "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}


def make_life_table(spark, groups):
    rows = [
        (g, int(t.strip("+")), "+" not in t)
        for g, durations in groups.items()
        for t in durations.split()
    ]
    subjects = create_literal_df(spark, rows, "group string, week int, is_lost boolean")
    return build_life_table(subjects, ["group"], "week", "is_lost")


def test_matches_freireich_results_with_ties_and_censoring(spark):
    life_table = make_life_table(spark, REMISSIONS)
    curves = kaplan_meier(life_table, ["group"], "week")
    estimates = {row[:2]: row[2:] for row in curves.collect()}
    assert estimates["drug", 6] == pytest.approx(
        (21, 3, 1, 18 / 21, 0.6197, 0.9516), abs=1e-4
    )
    assert estimates["drug", 23] == pytest.approx(
        (6, 1, 0, 0.4482, 0.1881, 0.6801), abs=1e-4
    )
    assert estimates["placebo", 23] == (1, 1, 0, 0, None, None)

    summaries = {
        row[0]: row[1:]
        for row in summarize_lifetimes(curves, ["group"], "week", 35).collect()
    }
    assert summaries["drug"] == pytest.approx((21, 9, 23, 23.287), abs=1e-3)
    assert summaries["placebo"] == pytest.approx((21, 21, 8, 182 / 21))
    for reference_group in REMISSIONS:
        result = log_rank_test(life_table, "group", reference_group, "week").first()
        assert tuple(result) == pytest.approx((16.793, 4.169e-5), rel=1e-3)


@pytest.mark.parametrize(
    "groups", [{"a": "1 2"}, {"a": "1+", "b": "2+"}, {"a": "3", "b": "3"}, {}]
)
def test_log_rank_returns_nulls_for_zero_variance(spark, groups):
    assert log_rank_test(
        make_life_table(spark, groups), "group", "a", "week"
    ).collect() == [(None, None)]


def test_recently_active_users_are_censored(spark, output):
    visits = {
        1: ("ads", [1]),
        2: ("ads", [1, 3]),
        3: ("ads", [8, 11]),
        4: ("ads", [1, 10]),
        5: ("organic", [10, 20]),
        6: ("organic", [11]),
        7: ("Ads", [1]),
    }
    events = [
        make_event(user_id, f"2023-03-{day:02}", source=source)
        for user_id, (source, days) in visits.items()
        for day in days * 2
    ]
    curves = run_survival_analysis(
        frame(spark, FEED, events), date(2023, 3, 10), output
    )
    assert sorted(row[:6] for row in curves.collect()) == [
        ("ads", 0, 4, 1, 0, 0.75),
        ("ads", 2, 3, 1, 1, 0.5),
        ("ads", 9, 1, 1, 0, 0),
        ("organic", 0, 1, 0, 1, 1),
    ]
    # Both groups are at risk only on day 0 (5 users): 1 ads user churns vs. 0.8 expected, with variance 0.16.
    assert [row.chi2 for row in curves.collect()] == pytest.approx([0.25] * 4)
    medians = {
        row["source"]: row["median"] for row in read_stored_rows(output, "lifetimes")
    }
    assert medians == {"ads": 2, "organic": None}
