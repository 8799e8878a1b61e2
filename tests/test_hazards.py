"""Tests for Cox regression against a published trial and a reference likelihood implementation."""

import math

import numpy as np
import pytest

from metricmill import ConvergenceError
from metricmill.operators.hazards import fit_hazard_ratios
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.audience.queries import user_hazard_ratios
from metricmill.plans.audience.survival import (
    COVARIATES,
    survival_times_with_covariates,
)
from metricmill.plans.defaults import SURVIVAL_CUTOFF
from metricmill.sources.schemas import FEED
from metricmill.sources.tables import read_feed
from tests.tables import make_event, frame

# Weeks in remission in the leukaemia trial of Freireich et al. (1963); negative if censored.
TREATED = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def make_trial_df(spark, *extra_rows):
    arms = enumerate((TREATED, PLACEBO))
    rows = [
        (abs(weeks), weeks > 0, float(arm))
        for arm, durations in arms
        for weeks in durations
    ]
    return create_literal_df(
        spark, [*rows, *extra_rows], "weeks int, relapsed boolean, placebo double"
    )


def log_likelihood(coefficients, strata, durations, is_event, covariates):
    log_risks = covariates @ coefficients
    total = log_risks[is_event].sum()
    risks = np.exp(log_risks)
    for stratum, duration in set(zip(strata[is_event], durations[is_event])):
        at_risk = (strata == stratum) & (durations >= duration)
        tied_risks = risks[at_risk & is_event & (durations == duration)]
        total -= np.log(
            risks[at_risk].sum() - np.arange(len(tied_risks)) * tied_risks.mean()
        ).sum()
    return total


def test_trial_matches_published_hazard_ratio_with_redundant_covariates(
    spark, as_if_large
):
    invalid_rows = [
        (None, True, 1.0),
        (3, None, 1.0),
        (3, True, None),
        (3, True, math.nan),
    ]
    subjects_df = make_trial_df(spark, *invalid_rows).selectExpr(
        "*", "7 AS constant", "1e6 - 3 * placebo AS mirror"
    )
    covariates = ["constant", "placebo", "mirror"]
    constant, placebo, collinear = fit_hazard_ratios(
        subjects_df, "weeks", "relapsed", covariates
    ).collect()
    published = (1.5721, 0.4124, 4.817, 2.147, 10.81, 0.000138)
    assert placebo[1:] == pytest.approx(published, rel=2e-3)
    assert constant[1:] == collinear[1:] == (None,) * 6


def test_non_finite_hazard_ratio_is_null(spark):
    subjects_df = make_trial_df(spark).selectExpr(
        "weeks", "placebo = 1 AS relapsed", "placebo"
    )
    assert (
        fit_hazard_ratios(subjects_df, "weeks", "relapsed", ["placebo"])
        .first()
        .hazard_ratio
        is None
    )


def test_cox_fit_raises_at_iteration_limit(spark):
    with pytest.raises(ConvergenceError):
        fit_hazard_ratios(
            make_trial_df(spark), "weeks", "relapsed", ["placebo"], max_steps=1
        )


def test_user_hazard_ratios_maximize_partial_likelihood(spark, sample_dir):
    survival_pdf = survival_times_with_covariates(
        read_feed(spark, sample_dir), SURVIVAL_CUTOFF
    ).toPandas()
    columns = [
        survival_pdf[name].to_numpy() for name in ("cohort_week", "day_n", "is_lost")
    ]
    columns.append(survival_pdf[list(COVARIATES)].to_numpy(float))
    ratios_pdf = user_hazard_ratios(spark, sample_dir).toPandas()
    assert list(ratios_pdf["trait"]) == list(COVARIATES)

    def loglik_at(offset):
        return log_likelihood(ratios_pdf["coefficient"].to_numpy() + offset, *columns)

    steps = 1e-3 * np.eye(len(COVARIATES))
    assert [(loglik_at(a) - loglik_at(-a)) / 2e-3 for a in steps] == pytest.approx(
        [0] * len(steps), abs=1e-2
    )
    second_diffs = [
        [
            loglik_at(a - b) + loglik_at(b - a) - loglik_at(a + b) - loglik_at(-a - b)
            for a in steps
        ]
        for b in steps
    ]
    std_errors = np.sqrt(np.linalg.inv(np.array(second_diffs) / 4e-6).diagonal())
    assert list(ratios_pdf["std_error"]) == pytest.approx(std_errors, rel=1e-3)


def test_splitting_tied_events_across_tasks_does_not_change_fit(spark, request):
    replicated_df = make_trial_df(spark).selectExpr(
        "*", "explode(sequence(1, 25)) AS copy"
    )
    unsplit_fit = fit_hazard_ratios(
        replicated_df, "weeks", "relapsed", ["placebo"]
    ).first()
    request.getfixturevalue("as_if_large")
    split_fit = fit_hazard_ratios(
        replicated_df, "weeks", "relapsed", ["placebo"]
    ).first()
    assert split_fit[1:] == pytest.approx(unsplit_fit[1:])


def test_covariates_come_from_first_visit(spark):
    rows = [
        make_event(1, "2023-03-01 10:00", source="ads", os="iOS", gender=1, age=24),
        make_event(
            1, "2023-03-05 10:00", source="organic", os="Android", gender=0, age=40
        ),
        make_event(
            2, "2023-03-01 10:00", source="organic", os="Android", gender=0, age=0
        ),
        make_event(
            2, "2023-04-09 10:00", source="organic", os="Android", gender=0, age=35
        ),
    ]
    survival_rows = sorted(
        survival_times_with_covariates(
            frame(spark, FEED, rows), SURVIVAL_CUTOFF
        ).collect()
    )
    assert [
        (row.day_n, row.is_lost, [name for name in COVARIATES if row[name]])
        for row in survival_rows
    ] == [
        (4, True, ["paid", "ios", "gender_1", "under_25"]),
        (33, False, ["incomplete_profile"]),
    ]


def test_empty_input_returns_null_hazard_ratio_for_each_covariate(spark, empty_dir):
    ratios_df = user_hazard_ratios(spark, empty_dir).select("trait", "hazard_ratio")
    assert dict(ratios_df.collect()) == dict.fromkeys(COVARIATES)
