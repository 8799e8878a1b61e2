"""Test the power analysis and bootstrap histogram against per-unit reference calculations."""

import math
from collections import Counter

import numpy as np
import pytest

from metricmill.operators.reshape import create_literal_df
from metricmill.operators.significance import ARMS
from metricmill.operators.thinning import simulate_thinned_splits
from metricmill.plans.defaults import AA_PAIR, AA_WEEK
from metricmill.plans.experiments import power, queries
from metricmill.sources.tables import read_feed
from tests import brute_force
from tests.compare import collect_rows, read_stored_rows

SPLITS_SCHEMA = (
    "loss_pct int, replicate int, arm string, likes bigint, views bigint, units bigint"
)


def test_splits_preserve_units_and_apply_binomial_thinning(spark):
    # Synthetic groups of identical units, keyed by views: many low-activity, a few high-activity.
    cells = {7: (3, 40), 50: (12, 2), 9: (0, 5)}
    replicates = 2000
    rows = [
        (likes, views) for views, (likes, size) in cells.items() for _ in range(size)
    ]

    def simulate(units_df):
        splits = simulate_thinned_splits(
            units_df, "likes", ["views"], [0, 25, 100], replicates, seed=3
        )
        columns = ("loss_pct", "views", "replicate", "arm", "likes", "units")
        return sorted(
            tuple(row.values()) for row in collect_rows(splits.select(*columns))
        )

    simulated = simulate(create_literal_df(spark, rows, "likes bigint, views bigint"))
    assert simulated == simulate(
        create_literal_df(spark, rows[::-1], "likes long, views long").repartition(5)
    )

    units_per_trial, outcomes = Counter(), Counter()
    for loss, views, replicate, arm, likes, units in simulated:
        units_per_trial[loss, views, replicate] += units
        outcomes[loss, views, arm, likes] += units
    assert len(units_per_trial) == 3 * len(cells) * replicates
    assert all(
        units == cells[views][1] for (_, views, _), units in units_per_trial.items()
    )
    for (loss, views, arm, retained), units in outcomes.items():
        (likes, size), loss_rate = cells[views], loss / 100 * (arm == "treatment")
        probability = (
            math.comb(likes, retained)
            * (1 - loss_rate) ** retained
            * loss_rate ** (likes - retained)
            / 2
        )
        expected = probability * size * replicates
        assert probability > 0
        assert abs(units - expected) <= 5 * math.sqrt(expected) + 1


def test_aggregated_units_match_unit_level_p_values(spark):
    cells = {
        "control": [(0, 4, 3), (1, 4, 2), (2, 8, 1), (5, 3, 1), (1, 4, 1)],
        "treatment": [(0, 2, 5), (1, 4, 1), (1, 9, 4)],
    }
    same_ctr = [(2, arm, n, 3 * n, 2) for arm in ARMS for n in (1, 2, len(arm))]
    one_treated = [
        (3, "control", 0, 2, 2),
        (3, "control", 1, 2, 1),
        (3, "treatment", 2, 2, 1),
    ]
    rows = [
        *((1, arm, *cell) for arm in ARMS for cell in cells[arm]),
        *same_ctr,
        *one_treated,
    ]
    results = power.run_trial_tests(
        create_literal_df(spark, [(0, *row) for row in rows], SPLITS_SCHEMA)
    )
    actual = {
        (row["replicate"], row["method"]): row["p_value"]
        for row in collect_rows(results)
    }

    arms = [
        np.array([cell[:2] for cell in cells[arm] for _ in range(cell[2])]).T
        for arm in ARMS
    ]
    control_ctr = arms[0][0].sum() / arms[0][1].sum()
    ctr = [likes / views for likes, views in arms]
    smoothed = [
        (likes + 5 * likes.sum() / views.sum()) / (views + 5) for likes, views in arms
    ]
    linearized = [likes - control_ctr * views for likes, views in arms]
    expected = {
        (1, "ctr_welch"): brute_force.welch(*ctr)[1],
        (1, "ctr_mann_whitney"): brute_force.mann_whitney(*ctr)[1],
        (1, "smoothed_welch"): brute_force.welch(*smoothed)[1],
        (1, "linearized_welch"): brute_force.welch(*linearized)[1],
        (3, "ctr_mann_whitney"): brute_force.mann_whitney([0, 0, 0.5], [1])[1],
    }
    assert len(actual) == 12
    assert {key: p for key, p in actual.items() if p is not None} == pytest.approx(
        expected
    )


def test_rejection_rate_is_high_for_large_loss_and_low_for_no_loss(
    spark, sample_dir, output
):
    feed = read_feed(spark, sample_dir)
    summary = collect_rows(
        power.run_power_analysis(feed, AA_WEEK, AA_PAIR, output, [0, 60], 200)
    )
    stored = read_stored_rows(output, "power_replicates")
    users = [
        user
        for group in AA_PAIR
        for user in brute_force.units(sample_dir, AA_WEEK, group)
    ]
    rejections = Counter(
        (r["loss_pct"], r["method"]) for r in stored if r["p_value"] <= 0.05
    )

    assert (len(summary), len(stored)) == (8, 8 * 200)
    for row in summary:
        assert row["num_units"] == len(brute_force.ctrs(users))
        assert row["rejected_share"] == rejections[row["loss_pct"], row["method"]] / 200
        assert (
            row["rejected_share"] > 0.95
            if row["loss_pct"]
            else row["rejected_share"] < 0.4
        )


def test_rejection_rate_is_zero_for_empty_input(spark, empty_dir):
    summary = collect_rows(queries.experiment_power_analysis(spark, empty_dir))
    assert [(row["num_units"], row["rejected_share"]) for row in summary] == [
        (0, 0.0)
    ] * 12


def test_bootstrap_difference_histogram_matches_numpy(spark, sample_dir, empty_dir):
    replicates = collect_rows(queries.poisson_bootstrap_ctr(spark, sample_dir))
    ctr = {(row["exp_group"], row["replicate"]): row["ctr"] for row in replicates}
    differences = np.array(
        [ctr[2, replicate] - ctr[1, replicate] for replicate in range(1, 2001)]
    )
    num_bins = (
        max(
            len(np.histogram_bin_edges(differences, rule)) for rule in ("sturges", "fd")
        )
        - 1
    )
    counts, edges = np.histogram(differences, num_bins)
    iqr = np.subtract(*np.percentile(differences, [75, 25]))

    bins = collect_rows(
        queries.bootstrap_difference_histogram(spark, sample_dir).orderBy("bin")
    )
    expected = [(n, edges[n], edges[n + 1], counts[n], iqr) for n in range(num_bins)]
    np.testing.assert_allclose([list(row.values()) for row in bins], expected)
    assert queries.bootstrap_difference_histogram(spark, empty_dir).isEmpty()
