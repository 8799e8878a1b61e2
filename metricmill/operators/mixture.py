"""Maximum-likelihood fit of a two-component binomial mixture for each group of units.

Each unit has ``successes`` and ``failures``. With probability ``share`` it belongs to the component
with success rate ``low``, and otherwise to the component with success rate ``high``.

The likelihood has local maxima, so the fit has two phases. A multi-start search first runs on a
summary of each group whose size is bounded by a logarithmic grid. The best result is then refined
by distributed expectation-maximization (EM) over the exact counts until it converges.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metricmill.errors import ConvergenceError
from metricmill.functions.distributions import sigmoid, softplus
from metricmill.operators.joins import Lookup
from metricmill.settings import get_max_parallelism
from metricmill.storage.workspace import materialize

# Pickle by value because the search runs on executors, where this package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAMETERS = ("low", "high", "share")
COUNTS = ("successes", "failures")

# Counts below this get their own grid bin; larger ones share bins of width 1/128 on a log scale.
GRID_RESOLUTION = 128

# Parameters are clipped to [EDGE, 1 - EDGE] to keep their logarithms finite.
EDGE = 1e-13

SETTLED = 1e-6
MAX_DISTRIBUTED_STEPS = 100

# Each search stage is (number of best candidates to keep, maximum iterations).
SEARCH_STAGES = ((None, 25), (4, 2000))


def fit_binomial_mixture(units_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each group, returning ``num_units``, ``low <= high``, ``share``, ``log_likelihood`` and
    the one-component ``single_log_likelihood``. Both likelihoods omit the binomial coefficients.

    Raises ``ConvergenceError`` if any group does not converge within ``MAX_DISTRIBUTED_STEPS``.
    """
    counts_df = materialize(
        units_df.groupBy(*by, *COUNTS).agg(F.count("*").alias("units"))
    )
    params_df = _search_on_grid(counts_df, by)
    for _ in range(MAX_DISTRIBUTED_STEPS):
        updated_df = materialize(_run_distributed_em_step(counts_df, params_df, by))
        max_delta = F.greatest(
            *(F.abs(F.col(f"next_{name}") - F.col(name)) for name in PARAMETERS)
        )
        if updated_df.filter(max_delta > SETTLED).isEmpty():
            return _fall_back_to_single_binomial(updated_df, by)
        params_df = updated_df.select(
            *by, *(F.col(f"next_{name}").alias(name) for name in PARAMETERS)
        )
    raise ConvergenceError(
        f"the two populations still moved after {MAX_DISTRIBUTED_STEPS} steps"
    )


def _search_on_grid(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def to_grid_bin(name: str) -> Column:
        count = F.col(name)
        log_bin = F.floor(GRID_RESOLUTION * (1 + F.log(count / GRID_RESOLUTION)))
        return (
            F.when(count < GRID_RESOLUTION, count)
            .otherwise(log_bin)
            .alias(f"{name}_line")
        )

    def fit_group(group: pa.Table) -> pa.Table:
        counts = np.array(
            [group[name].to_numpy() for name in (*COUNTS, "units")], dtype=float
        )
        best_params = _GroupSummary(*counts[:, np.lexsort(counts)]).search()
        keys = {name: group[name][:1] for name in by}
        return pa.table(
            keys | {name: [value] for name, value in zip(PARAMETERS, best_params)}
        )

    units = F.col("units")
    summary_df = counts_df.groupBy(*by, *map(to_grid_bin, COUNTS)).agg(
        *((F.sum(units * F.col(name)) / F.sum(units)).alias(name) for name in COUNTS),
        F.sum(units).alias("units"),
    )
    fields = [counts_df.schema[name] for name in by]
    fields += [StructField(name, DoubleType()) for name in PARAMETERS]
    # The summaries are small but expensive to fit, so stop AQE from coalescing them into one task.
    repartitioned_df = summary_df.repartition(
        get_max_parallelism(counts_df.sparkSession), *by
    )
    return repartitioned_df.groupBy(*by).applyInArrow(fit_group, StructType(fields))


def _run_distributed_em_step(
    counts_df: DataFrame, params_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact log-likelihood at its current parameters, and its EM update."""
    units = F.col("units")
    successes = F.col("successes")
    failures = F.col("failures")

    def log_joint(rate: Column, share: Column) -> Column:
        return F.log(share) + successes * F.log(rate) + failures * F.log1p(-rate)

    def update_param(name: str, numerator: Column, denominator: Column) -> Column:
        value = F.coalesce(F.try_divide(F.sum(numerator), F.sum(denominator)), name)
        return F.least(F.greatest(value, F.lit(EDGE)), F.lit(1 - EDGE)).alias(
            f"next_{name}"
        )

    log_joint_high = log_joint(F.col("high"), 1 - F.col("share"))
    log_odds_expr = log_joint(F.col("low"), F.col("share")) - log_joint_high
    log_odds = F.col("odds_of_low")
    low_weight = units * sigmoid(log_odds)
    high_weight = units * sigmoid(-log_odds)
    return (
        Lookup(params_df, by)
        .attach_to(counts_df)
        .withColumn("odds_of_low", log_odds_expr)
        .groupBy(*by, *PARAMETERS)
        .agg(
            F.sum(units).alias("num_units"),
            *(F.sum(units * F.col(name)).alias(f"all_{name}") for name in COUNTS),
            F.sum(units * (log_joint_high + softplus(log_odds))).alias(
                "log_likelihood"
            ),
            update_param(
                "low", low_weight * successes, low_weight * (successes + failures)
            ),
            update_param(
                "high", high_weight * successes, high_weight * (successes + failures)
            ),
            update_param("share", low_weight, units),
        )
    )


def _fall_back_to_single_binomial(fits_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fall back to a single binomial where the mixture does not improve the likelihood."""
    trials = F.col("all_successes") + F.col("all_failures")
    success_term, failure_term = (
        F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
        for count in (F.col("all_successes"), F.col("all_failures"))
    )
    single_loglik = success_term + failure_term
    pooled_rate = F.try_divide("all_successes", trials)
    use_mixture = F.col("log_likelihood") > single_loglik
    share = F.when(F.col("low") <= F.col("high"), F.col("share")).otherwise(
        1 - F.col("share")
    )
    return fits_df.select(
        *by,
        "num_units",
        F.when(use_mixture, F.least("low", "high")).otherwise(pooled_rate).alias("low"),
        F.when(use_mixture, F.greatest("low", "high"))
        .otherwise(pooled_rate)
        .alias("high"),
        F.when(use_mixture, share).otherwise(1.0).alias("share"),
        F.greatest("log_likelihood", single_loglik).alias("log_likelihood"),
        single_loglik.alias("single_log_likelihood"),
    )


class _GroupSummary:
    """In-memory summary of one group. Methods are vectorized over candidate fits, one per row."""

    def __init__(
        self, successes: np.ndarray, failures: np.ndarray, units: np.ndarray
    ) -> None:
        self.design = np.array([np.ones_like(units), successes, failures])
        self.weighted = (self.design * units).T
        self.units = units
        self.trials = successes + failures
        self.rates = successes / np.maximum(self.trials, 1)

    def search(self) -> np.ndarray:
        params = self._starts()
        for num_candidates, max_iterations in SEARCH_STAGES:
            params = self._climb(params[:num_candidates], max_iterations)
        return params[0]

    def _starts(self) -> np.ndarray:
        """Build initial parameters by splitting the rates or adding a small outlier component."""
        distinct_rates = np.unique(self.rates)
        thresholds = np.unique(
            np.quantile(distinct_rates, np.linspace(0, 1, 16), method="lower")
        )
        low_mask = (self.rates <= thresholds[:, None]).astype(float)
        _, successes, failures = self.weighted.sum(axis=0)
        pooled_rate = successes / max(successes + failures, 1)
        high_volume_rates = self.rates[np.argsort(self.trials)[-3:]]
        outlier_rates = np.concatenate(
            [np.linspace(0.01, 0.99, 12) ** 2, high_volume_rates]
        )
        shares = (0.05, 0.5 / self.units.sum())
        outlier_starts = [
            (rate, pooled_rate, share) for rate in outlier_rates for share in shares
        ]
        return np.clip(
            np.vstack([self._maximize(low_mask, 1 - low_mask), outlier_starts]),
            1e-6,
            1 - 1e-6,
        )

    def _climb(self, params: np.ndarray, max_iterations: int) -> np.ndarray:
        """Run SQUAREM-accelerated EM (Varadhan and Roland, 2008) and return the fits best first."""
        max_step_size = np.full((len(params), 1), 4.0)
        for _ in range(max_iterations):
            prev_loglik, params1 = self._step(params)
            loglik, params2 = self._step(params1)
            logit0, logit1, logit2 = (
                np.log(x / (1 - x)) for x in (params, params1, params2)
            )
            first_diff, second_diff = logit1 - logit0, logit2 - 2 * logit1 + logit0
            norms = [
                np.linalg.norm(x, axis=1, keepdims=True)
                for x in (first_diff, second_diff)
            ]
            step_size = np.clip(norms[0] / (norms[1] + 1e-300), 1, max_step_size)
            log_odds = np.clip(
                logit0 + 2 * step_size * first_diff + step_size**2 * second_diff,
                -29,
                29,
            )
            proposed_loglik, proposed_params = self._step(1 / (1 + np.exp(-log_odds)))
            accepted = (proposed_loglik >= loglik)[:, None]
            params, max_step_size = np.where(
                accepted, proposed_params, params2
            ), np.where(accepted, step_size * 4, 1 + step_size / 4)
            loglik = np.maximum(proposed_loglik, loglik)
            if np.all(loglik - prev_loglik <= 1e-15 * np.abs(prev_loglik)):
                break
        return params[np.argsort(-loglik, kind="stable")]

    def _step(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's current log-likelihood and its parameters after one EM step."""
        low, high, share = params.T
        log_joint_low = np.einsum(
            "kf,kc->fc", np.log([share, low, 1 - low]), self.design
        )
        log_joint_high = np.einsum(
            "kf,kc->fc", np.log([1 - share, high, 1 - high]), self.design
        )
        log_marginal = np.logaddexp(log_joint_low, log_joint_high)
        next_params = self._maximize(
            np.exp(log_joint_low - log_marginal), np.exp(log_joint_high - log_marginal)
        )
        return (log_marginal * self.units).sum(axis=1), next_params

    def _maximize(
        self, posterior_low: np.ndarray, posterior_high: np.ndarray
    ) -> np.ndarray:
        low, high = (
            np.einsum("fc,ck->kf", x, self.weighted) + 1e-300
            for x in (posterior_low, posterior_high)
        )
        rates = [
            successes / (successes + failures) for _, successes, failures in (low, high)
        ]
        return np.clip(
            np.transpose([*rates, low[0] / (low[0] + high[0])]), EDGE, 1 - EDGE
        )
