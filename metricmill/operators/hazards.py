"""Stratified Cox proportional hazards regression, using Efron's (1977) method for ties.

Identical subjects are aggregated first. Each Newton iteration then sums their risk scores per
stratum and duration, and only the gradient and the information matrix are collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.errors import ConvergenceError
from metricmill.functions.distributions import normal_two_sided_p
from metricmill.functions.numeric import finite, total
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.significance import ALPHA
from metricmill.settings import ROWS_PER_TASK, estimate_num_tasks
from metricmill.storage.workspace import materialize

MAX_ITERATIONS = 60

# Convergence threshold for the length of the next Newton step, in standard errors.
TOLERANCE = 1e-4

# A covariate is collinear if earlier ones explain all but this fraction of its information.
COLLINEARITY_TOLERANCE = 1e-9

# A log hazard ratio whose step is still this large at convergence has no finite estimate.
DIVERGENCE_THRESHOLD = 0.1

# Maximum length of the arrays used to explode the tied events at one duration.
EVENTS_PER_BATCH = 1 << 16


class _LikelihoodState(NamedTuple):
    weights: np.ndarray
    likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def fit_hazard_ratios(
    subjects_df: DataFrame,
    duration_col: str,
    is_lost: str,
    covariates: Sequence[str],
    strata: Sequence[str] = (),
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Estimate the hazard ratio of the ``is_lost`` event per unit increase in each ``covariate``.

    Returns the ``hazard_ratio``, its logarithm ``coefficient``, the coefficient's ``std_error``, a
    95% confidence interval and a Wald ``p_value``. Each stratum has its own baseline hazard.
    Subjects with a null duration or outcome, or a non-finite covariate, are dropped. Results are
    null for a covariate that is constant within the risk sets, is collinear with earlier ones, or
    whose ratio tends to zero or infinity. Raises ``ConvergenceError`` if the fit does not converge
    within ``max_steps`` iterations.
    """
    likelihood = _PartialLikelihood(
        subjects_df, duration_col, is_lost, covariates, strata
    )
    estimates = _maximize(likelihood, max_steps) if likelihood.losses else {}
    rows = (
        (name, *estimates.get(i, (None, None))) for i, name in enumerate(covariates)
    )
    schema = "covariate string, coefficient double, std_error double"
    coefficient = F.col("coefficient")
    margin_of_error = NormalDist().inv_cdf(1 - ALPHA / 2) * F.col("std_error")
    return create_literal_df(subjects_df.sparkSession, rows, schema).withColumns(
        {
            "hazard_ratio": F.exp(coefficient),
            "ci_low": F.exp(coefficient - margin_of_error),
            "ci_high": finite(F.exp(coefficient + margin_of_error)),
            "p_value": normal_two_sided_p(F.abs(coefficient / F.col("std_error"))),
        }
    )


class _PartialLikelihood:
    """Cox partial likelihood, with covariates scaled to [-1/2, 1/2] to avoid overflow."""

    def __init__(
        self,
        subjects_df: DataFrame,
        duration_col: str,
        is_lost: str,
        covariates: Sequence[str],
        strata: Sequence[str],
    ) -> None:
        self.names = [f"x{i}" for i in range(len(covariates))]
        stratum = F.struct(F.lit(0), *strata)
        input_df = subjects_df.select(
            stratum, duration_col, is_lost, *map(finite, covariates)
        ).toDF("stratum", "duration", "is_lost", *self.names)
        counts_df = materialize(input_df.dropna().groupBy(input_df.columns).count())
        is_event = F.col("is_lost")
        self.losses, *covariate_stats = counts_df.agg(
            total("count", is_event),
            *(
                F.array(F.min(x), F.max(x), total(F.col(x) * F.col("count"), is_event))
                for x in self.names
            ),
        ).first()
        mins, maxs, event_sums = np.nan_to_num(np.array(covariate_stats, float)).T
        midpoints = (mins + maxs) / 2
        self.spans = np.where(mins < maxs, maxs - mins, 1.0)
        self.observed = (event_sums - self.losses * midpoints) / self.spans
        scales = zip(self.names, midpoints.tolist(), self.spans.tolist())
        self.cells = counts_df.withColumns(
            {x: (F.col(x) - mid) / span for x, mid, span in scales}
        )

    def at(self, weights: np.ndarray) -> _LikelihoodState:
        """Evaluate the log-likelihood, gradient and information matrix (negative Hessian)."""
        pairs = list(combinations_with_replacement(self.names, 2))
        risk_exprs = {"risk": "risk"} | {x: f"risk * {x}" for x in self.names}
        risk_exprs |= {a + b: f"risk * {a} * {b}" for a, b in pairs}
        linear_predictor = " + ".join(
            f"{w!r}D * {x}" for w, x in zip(weights.tolist(), self.names)
        )
        risks_df = self.cells.selectExpr(
            "*", f"count * exp({linear_predictor}) AS risk"
        )
        means = (f"sum({x} / risk)" for x in self.names)
        covariances = (f"sum(({a}{b} - {a} / risk * {b}) / risk)" for a, b in pairs)
        risk_sets_df = self._at_each_loss(risks_df, risk_exprs)
        log_risk, *moments = risk_sets_df.selectExpr(
            "sum(ln(risk))", *means, *covariances
        ).first()
        expected, upper_triangle = np.split(np.array(moments), [len(weights)])
        information = np.zeros((len(weights), len(weights)))
        upper_indices = np.triu_indices(len(weights))
        information[upper_indices] = information.T[upper_indices] = upper_triangle
        log_likelihood = weights @ self.observed - log_risk
        return _LikelihoodState(
            weights, log_likelihood, self.observed - expected, information
        )

    def _at_each_loss(
        self, risks_df: DataFrame, risk_exprs: dict[str, str]
    ) -> DataFrame:
        """Return one row per event with its risk set sums, applying Efron's correction for ties."""
        spark = risks_df.sparkSession
        risk_set_window = "OVER (PARTITION BY stratum ORDER BY duration DESC)"
        totals_df = risks_df.groupBy("stratum", "duration").agg(
            total("count", F.col("is_lost")).alias("lost"),
            *(
                F.expr(f"sum(sum({sql})) {risk_set_window} AS {name}")
                for name, sql in risk_exprs.items()
            ),
            *(
                F.expr(f"sum(if(is_lost, {sql}, 0)) AS tied_{name}")
                for name, sql in risk_exprs.items()
            ),
        )
        batch_size = min(EVENTS_PER_BATCH, ROWS_PER_TASK.get(spark))
        return (
            totals_df.filter("lost > 0")
            .selectExpr("*", f"explode(sequence(0, lost - 1, {batch_size:d})) AS start")
            .repartition(
                estimate_num_tasks(spark, self.losses), "stratum", "duration", "start"
            )
            .selectExpr(
                "*",
                f"explode(sequence(start, least(start + {batch_size:d}, lost) - 1)) AS gone",
            )
            .selectExpr(
                *(
                    f"{name} - gone / lost * tied_{name} AS {name}"
                    for name in risk_exprs
                )
            )
        )


def _maximize(
    likelihood: _PartialLikelihood, max_steps: int
) -> dict[int, tuple[float, float]]:
    """Return the coefficient and standard error of each estimable covariate, keyed by index."""
    state = likelihood.at(np.zeros(len(likelihood.names)))
    step_size = 1.0
    identifiable = _find_identifiable_covariates(state.information, likelihood.losses)
    for _ in range(max_steps):
        covariance = np.linalg.inv(
            state.information[np.ix_(identifiable, identifiable)]
        )
        step = np.zeros_like(state.weights)
        step[identifiable] = covariance @ state.gradient[identifiable]
        if step @ state.gradient <= TOLERANCE**2:
            scaled = np.array(
                [state.weights[identifiable], np.sqrt(covariance.diagonal())]
            )
            unscaled = (scaled / likelihood.spans[identifiable]).T.tolist()
            return {
                i: tuple(estimate)
                for i, estimate in zip(identifiable, unscaled)
                if abs(step[i]) < DIVERGENCE_THRESHOLD
            }
        candidate = likelihood.at(state.weights + step_size * step)
        # Near the maximum, rounding in a large sum can make an increase look like a tiny decrease.
        if candidate.likelihood >= state.likelihood - 1e-12 * abs(state.likelihood):
            state, step_size = candidate, 1.0
        else:
            step_size /= 2
    raise ConvergenceError(f"the hazard ratios still moved after {max_steps} steps")


def _find_identifiable_covariates(
    information: np.ndarray, num_events: int
) -> list[int]:
    """Return the indices of covariates that are not constant or collinear with earlier ones."""
    identifiable, residual = [], information.copy()
    for i in range(len(residual)):
        if residual[i, i] > max(
            COLLINEARITY_TOLERANCE * information[i, i], 1e-13 * num_events
        ):
            identifiable.append(i)
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return identifiable
