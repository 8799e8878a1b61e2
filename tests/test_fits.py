"""Tests for least squares, logistic regression and binomial mixture fits against NumPy."""

import math

import numpy as np
import pytest

from metricmill import ConvergenceError
from metricmill.operators import mixture, regression
from metricmill.operators.mixture import fit_binomial_mixture
from metricmill.operators.regression import fit_least_squares, fit_logistic_regression
from metricmill.operators.reshape import create_literal_df


def test_least_squares_fits_each_group_or_returns_null(spark):
    x = np.random.default_rng(0).normal([0, 1e4, -5], [1, 30, 1e-3], (40, 3))
    y = x @ [2, -0.1, 300] + np.sin(np.arange(40))
    design_matrices = {
        "regular": x,
        "collinear": np.column_stack([x[:, 0], x[:, 1], 0.1 * x[:, 0] - 3 * x[:, 1]]),
        "constant": np.column_stack([x[:, 0], np.full(40, 0.1), x[:, 2]]),
        "too few": x[:3],
    }
    rows = [
        (name, *row, target)
        for name, matrix in design_matrices.items()
        for row, target in zip(matrix, y)
    ]
    rows += [("regular", math.nan, 1, 1, 1), ("regular", 1, 1, 1, None)]
    df = create_literal_df(
        spark, rows, "g string, a double, b double, c double, y double"
    )
    models_df = fit_least_squares(df.repartition(3), ["g"], "y", ["a", "b", "c"])
    fits = {row[0]: row[2:] for row in models_df.collect()}

    expected = np.linalg.lstsq(np.column_stack([np.ones(40), x]), y)[0]
    assert fits.pop("regular") == pytest.approx(expected)
    assert list(fits.values()) == [(None,) * 4] * 3


def logistic_fit(spark, rows):
    df = create_literal_df(spark, rows, "y int, a double, b double")
    return [
        row["coefficient"]
        for row in fit_logistic_regression(df, "y", ["a", "b"]).collect()
    ]


def test_logistic_gradient_is_zero_at_fitted_coefficients(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [np.ones(400), rng.normal(40, 10, 400), rng.lognormal(10, 1.5, 400)]
    )
    y = rng.random(400) < 1 / (1 + np.exp(-x @ [-4, 0.1, -2e-5]))
    invalid_rows = [(2, 1, 1), (None, 1, 1), (1, math.inf, 1)]
    coefficients = logistic_fit(
        spark, [*((int(label), a, b) for label, (_, a, b) in zip(y, x)), *invalid_rows]
    )
    gradient = x.T @ (y - 1 / (1 + np.exp(-x @ coefficients)))
    assert gradient / np.abs(x).sum(axis=0) == pytest.approx([0, 0, 0], abs=1e-9)


def test_correctly_classified_outlier_does_not_change_coefficients(spark):
    rows = [(int(n % 7 < n / 12), n, n % 5) for n in range(60)]
    assert logistic_fit(spark, [*rows, (1, 1e9, 0)]) == pytest.approx(
        logistic_fit(spark, rows)
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty"),
        pytest.param([(1, n, n % 3) for n in range(9)], id="one class"),
        pytest.param([(int(n > 4), n, n % 3) for n in range(9)], id="separable"),
        pytest.param([(n % 2, n, 3 - 2 * n) for n in range(9)], id="collinear"),
        pytest.param(
            [*((n % 2, 0, n % 3) for n in range(12)), (1, 1, 0)], id="partly separable"
        ),
    ],
)
def test_logistic_coefficients_are_null_without_a_unique_maximum(spark, rows):
    assert logistic_fit(spark, rows) == [None] * 3


def test_logistic_fit_raises_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_NEWTON_STEPS", 2)
    with pytest.raises(ConvergenceError):
        logistic_fit(spark, [(int(n % 7 < n / 12), n, n % 5) for n in range(60)])


def test_binomial_mixture_raises_at_iteration_limit(spark, monkeypatch):
    poor_initial_params = [("a", 0.4, 0.6, 0.5)]
    initial_df = create_literal_df(
        spark, poor_initial_params, "g string, low double, high double, share double"
    )
    monkeypatch.setattr(mixture, "_search_on_grid", lambda cells, by: initial_df)
    monkeypatch.setattr(mixture, "MAX_DISTRIBUTED_STEPS", 1)
    counts = [("a", 1, 9), ("a", 2, 8), ("a", 9, 1)]
    with pytest.raises(ConvergenceError):
        units_df = create_literal_df(
            spark, counts, "g string, successes long, failures long"
        )
        fit_binomial_mixture(units_df, ["g"])


def log_likelihood(counts, low, high, share):
    low, high, share = (
        np.clip(p, 1e-300, 1 - 1e-16)[..., None] for p in (low, high, share)
    )
    successes, failures = np.array(counts).T
    component_log_probs = (
        np.log(weight) + successes * np.log(rate) + failures * np.log1p(-rate)
        for rate, weight in ((low, share), (high, 1 - share))
    )
    return np.logaddexp(*component_log_probs).sum(axis=-1)


def random_search_max_log_likelihood(counts):
    rng = np.random.default_rng(0)
    points = np.full((60, 3), 0.5)
    best_ll = np.full(60, -np.inf)
    for radius in np.geomspace(1, 1e-5, 400):
        candidates = np.clip(points + rng.normal(0, radius, points.shape), 0, 1)
        new_ll = log_likelihood(counts, *candidates.T)
        points = np.where((new_ll > best_ll)[:, None], candidates, points)
        best_ll = np.fmax(new_ll, best_ll)
    return best_ll.max()


def test_binomial_mixture_finds_global_maximum(spark):
    rng = np.random.default_rng(2)

    def sample_counts(rates, trial_limit):
        trials = rng.integers(1, trial_limit, len(rates))
        successes = rng.binomial(trials, rates)
        return list(zip(successes.tolist(), (trials - successes).tolist()))

    groups = {
        "two peaks": sample_counts([0.1] * 150 + [0.4] * 100, 40),
        "busy": sample_counts([0.2] * 200 + [0.21] * 200, 3000),
        "one outlier": [*sample_counts([0.2] * 200, 30), (900, 100)],
        "never": [(0, 3), (0, 8)],
        "all or nothing": [(0, 5), (0, 4), (6, 0)],
        "alone": [(2, 5)],
        **{f"one peak {n}": sample_counts([0.2] * 150, 25) for n in range(8)},
    }
    rows = [(name, *unit) for name, counts in groups.items() for unit in counts]
    df = create_literal_df(spark, rows, "g string, successes long, failures long")
    fits = {row["g"]: row for row in fit_binomial_mixture(df, ["g"]).collect()}

    for name, counts in groups.items():
        _, num_units, low, high, share, mixture_ll, single_rate_ll = fits[name]
        assert (
            num_units == len(counts)
            and 0 <= low <= high <= 1
            and single_rate_ll <= mixture_ll
        )
        assert mixture_ll == pytest.approx(
            log_likelihood(counts, low, high, share), abs=1e-7
        )
        assert mixture_ll >= random_search_max_log_likelihood(counts) - 1e-6, name
    assert fits["two peaks"][2:5] == pytest.approx((0.1, 0.4, 0.6), abs=0.05)
