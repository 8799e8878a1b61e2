"""Tests for the numerical results, type I error rates and power of CUPED and sequential testing."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from metricmill.operators.adjustment import cuped_test
from metricmill.operators.sequential import cumulative_moments_by_look, sequential_test
from metricmill.plans.experiments.registered import PRE_PERIOD_CTR
from metricmill.plans.experiments.sensitive import (
    cuped_ctr_tests,
    daily_sequential_tests,
)
from metricmill.plans.experiments.units import CTR
from metricmill.sources.schemas import EXPERIMENTS, FEED
from tests.tables import make_event, make_experiment, frame

SPLITS, TREATED, USERS = 400, 100, 200


def simulate_users(rng, effect):
    """Simulate users with persistent baseline CTRs. Only the last ``TREATED`` tests have an effect."""
    test, user = np.indices((SPLITS + TREATED, USERS)).reshape(2, -1)
    baseline_ctr = rng.beta(4, 12, len(user))
    is_treated = user % 2 == 1
    arm = np.where(is_treated, "treatment", "control")
    users = pd.DataFrame({"test": test, "user": user, "arm": arm})
    return (
        users,
        baseline_ctr,
        np.minimum(baseline_ctr + effect * (is_treated & (test >= SPLITS)), 1),
    )


def make_user_events(user, day, arm, likes, views):
    actions = ["like"] * likes + ["view"] * views or ["share"]
    return [
        make_event(user, f"2023-03-{day:02} 12:00", action, exp_group=arm)
        for action in actions
    ]


def test_cuped_matches_numpy_controls_type_i_error_and_improves_power(spark):
    rng = np.random.default_rng(0)
    units, baseline_ctr, experiment_ctr = simulate_users(rng, effect=0.03)
    units["views"] = rng.poisson(60, len(units))
    units["earlier_views"] = rng.poisson(60, len(units)) * (units.user % 10 > 1)
    units["likes"] = rng.binomial(units.views, experiment_ctr)
    units["earlier_likes"] = rng.binomial(units.earlier_views, baseline_ctr)
    results = cuped_test(spark.createDataFrame(units), CTR, PRE_PERIOD_CTR, ["test"])
    results = results.toPandas().set_index("test").sort_index()

    sample = units[units.test == 0]
    means = sample.groupby("arm")[["likes", "views"]].transform("mean")
    pooled_ctr = means.likes / means.views
    outcome = (sample.likes - pooled_ctr * sample.views) / means.views
    covariate = (
        sample.earlier_likes
        - sample.earlier_likes.sum() / sample.earlier_views.sum() * sample.earlier_views
    )
    theta = np.polyfit(covariate, outcome, 1)[0]
    adjusted = (pooled_ctr + outcome - theta * covariate).groupby(sample.arm)
    raw = outcome.groupby(sample.arm)
    std_errors = [math.hypot(*arms.sem()) for arms in (adjusted, raw)]
    expected = [
        USERS / 2,
        USERS / 2,
        theta,
        -adjusted.mean().diff().iloc[1],
        *std_errors,
    ]
    assert list(results.iloc[0, :-1]) == pytest.approx(expected)

    assert 0.025 < (results.p_value[:SPLITS] <= 0.05).mean() < 0.075
    assert (results.std_error / results.raw_std_error).mean() < 0.8
    assert (results.p_value[SPLITS:] <= 0.05).mean() > 0.6


def test_cuped_uses_prior_week_from_any_arm_and_returns_null_when_undefined(spark):
    experiment_counts = [
        (1, 1, 1, 1),
        (2, 1, 0, 1),
        (3, 2, 1, 1),
        (4, 2, 0, 1),
        (5, 3, 1, 0),
        (6, 3, 0, 0),
    ]
    feed = [
        row
        for user, *counts in experiment_counts
        for row in make_user_events(user, 10, *counts)
    ]
    feed += [
        *make_user_events(1, 3, 9, 1, 0),
        *make_user_events(3, 9, None, 1, 0),
        *make_user_events(2, 2, 1, 5, 5),
    ]
    feed += [
        row
        for user, *counts in experiment_counts[:4]
        for row in make_user_events(user, 25, *counts)
    ]
    registry = [
        make_experiment(1, "2023-03-10", "2023-03-10", 1, 2),
        make_experiment(2, "2023-03-10", "2023-03-10", 1, 3),
        make_experiment(3, "2023-03-25", "2023-03-25", 1, 2),
        make_experiment(4, "2023-03-28", "2023-03-29", 1, 2),
    ]
    results_df = cuped_ctr_tests(
        frame(spark, FEED, feed), frame(spark, EXPERIMENTS, registry)
    )
    assert [tuple(row) for row in sorted(results_df.collect())] == [
        pytest.approx((1, 2, 2, 1, 0, 0, math.sqrt(0.5), None)),
        (2, 2, 2, None, None, None, None, None),
        pytest.approx((3, 2, 2, 0, 0, math.sqrt(0.5), math.sqrt(0.5), 1)),
        (4, 0, 0, None, None, None, None, None),
    ]


def test_sequential_test_controls_type_i_error_unlike_repeated_t_tests(spark):
    rng = np.random.default_rng(1)
    users, _, experiment_ctr = simulate_users(rng, effect=0.09)
    first_day = rng.integers(6, size=len(users))
    daily_counts = []
    for day in range(6):
        views = rng.poisson(10, len(users))
        counts = users.assign(
            day=day, views=views, likes=rng.binomial(views, experiment_ctr)
        )
        daily_counts.append(counts[first_day <= day])
    increments_df = spark.createDataFrame(pd.concat(daily_counts))
    moments = cumulative_moments_by_look(
        increments_df, CTR, ["test"], "user", "day"
    ).toPandas()
    looks = sequential_test(
        spark.createDataFrame(moments), ["test"], "day", 0.0025
    ).toPandas()

    rejects_null = looks.groupby("test").can_stop.any()
    assert rejects_null[:SPLITS].mean() <= 0.05 and rejects_null[SPLITS:].mean() > 0.9
    assert (moments.groupby("test").p_value.min()[:SPLITS] <= 0.05).mean() > 0.1
    assert (
        looks.sort_values("day").groupby("test").p_value.is_monotonic_decreasing.all()
    )


def test_sequential_test_matches_hand_computed_values(spark):
    daily_counts = {
        1: [(9, 1, 0, 0)],
        2: [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 0, 1), (4, 2, 0, 1)],
        4: [(2, 1, 8, 9)],
        5: [(3, 2, 2, 1)],
        6: [(1, 7, 0, 9)],
    }
    feed = [
        r
        for day in daily_counts
        for user, *counts in daily_counts[day]
        for r in make_user_events(user, day, *counts)
    ]
    registry_df = frame(
        spark, EXPERIMENTS, [make_experiment(1, "2023-03-01", "2023-03-09", 1, 2)]
    )
    looks_df = daily_sequential_tests(
        frame(spark, FEED, feed), registry_df, effect_variance=0.0025
    )

    # On March 4 the control CTRs are 1 and 0.9, so the variance of the control mean is 0.0025.
    day4_log_lr = math.log(1 / 2) / 2 + 0.95**2 / (4 * 0.0025)
    day5_log_lr = math.log(0.2525 / 0.255) / 2 + 0.45**2 * 0.0025 / (2 * 0.2525 * 0.255)
    assert {row[1]: row[2:] for row in looks_df.collect()} == {
        date(2023, 3, 1): (0, 0, None, None, 1, False),
        date(2023, 3, 2): (2, 2, 1, None, 1, False),
        date(2023, 3, 4): pytest.approx(
            (2, 2, 0.95, day4_log_lr, math.exp(-day4_log_lr), True), 1e-6, 0
        ),
        date(2023, 3, 5): pytest.approx(
            (2, 2, 0.45, day5_log_lr, math.exp(-day4_log_lr), True), 1e-6, 0
        ),
    }
