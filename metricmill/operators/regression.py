"""Exact statistical fits computed from aggregates, returning null if no unique solution exists."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.errors import ConvergenceError
from metricmill.functions.distributions import sigmoid, softplus
from metricmill.functions.numeric import row_sum, all_finite, finite
from metricmill.operators.reshape import (
    create_literal_df,
    unpivot_metrics,
    union_by_name,
)
from metricmill.storage.workspace import cached

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEAR = 1e-12

# Step size tolerance. Newton's method converges quadratically, so the final error is far smaller.
LAST_STEP = 1e-5
MAX_NEWTON_STEPS = 100

# The classes are treated as separable if a step increases some row's margin and decreases none by
# more than this fraction of the largest increase.
SEPARATING = 1e-12


def has_variance(value: Column) -> Column:
    """Return an aggregate that is true if the values are not constant.

    Compares min and max, because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def compute_correlations(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``feature`` with the target.

    Uses the ``num_pairs`` rows where both values are finite. ``place`` ranks the features by
    absolute correlation. The correlation is null if either variable is constant.
    """
    x, y = F.col("x"), F.col("y")
    pairs = unpivot_metrics(df, [target], features).select(
        F.col("metric").alias("feature"),
        finite("value").alias("x"),
        finite(target).alias("y"),
    )
    all_features = create_literal_df(df.sparkSession, zip(features), "feature string")
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations = (
        union_by_name(pairs.dropna(), all_features)
        .groupBy("feature")
        .agg(
            F.count(x).alias("num_pairs"),
            F.when(has_variance(x) & has_variance(y), pearson).alias("correlation"),
        )
    )
    # Round so that equal correlations tie regardless of floating-point summation order.
    abs_correlation = F.round(F.abs("correlation"), 12)
    rank_window = Window.orderBy(abs_correlation.desc_nulls_last(), "feature")
    return correlations.withColumn("place", F.row_number().over(rank_window))


def fit_least_squares(
    df: DataFrame, by: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``num_rows``, ``intercept`` and ``slope_<feature>``.

    A single aggregation computes the covariances, and the normal equations are solved with column
    expressions, so all groups are fitted at once. Rows with non-finite values are excluded. The
    coefficients are null if a feature is constant or collinear.
    """
    variables = [*features, target]
    num_features = len(features)
    # Augmented matrix: row i holds feature i's covariances with each feature, then the target.
    equations = F.array(
        *(F.array(*(F.covar_pop(a, b) for b in variables)) for a in features)
    )
    variances = F.array(
        *(F.when(has_variance(F.col(name)), F.var_pop(name)) for name in features)
    )
    system_df = (
        df.filter(all_finite(variables))
        .groupBy(*by)
        .agg(
            F.count("*").alias("num_rows"),
            F.array(*map(F.avg, variables)).alias("means"),
            variances.alias("variances"),
            equations.alias("equations"),
        )
    )
    for pivot_idx in range(num_features):
        system_df = system_df.withColumn("reduced", _gauss_jordan_step(pivot_idx))
        system_df = system_df.drop("equations").withColumnRenamed(
            "reduced", "equations"
        )

    slopes = [F.col("equations")[i][num_features] for i in range(num_features)]
    mean_contribution = row_sum(
        slope * F.col("means")[i] for i, slope in enumerate(slopes)
    )
    return system_df.select(
        *by,
        "num_rows",
        (F.col("means")[num_features] - mean_contribution).alias("intercept"),
        *(slope.alias(f"slope_{name}") for name, slope in zip(features, slopes)),
    )


def _gauss_jordan_step(k: int) -> Column:
    """Return ``equations`` after Gauss-Jordan elimination on pivot ``k``.

    A covariance matrix needs no row swaps.
    """
    pivot_row = F.col("equations")[k]
    pivot = F.when(pivot_row[k] > F.col("variances")[k] * COLLINEAR, pivot_row[k])
    normalized_row = F.transform(pivot_row, lambda x: x / pivot)

    def reduce_row(row: Column, index: Column) -> Column:
        reduced_row = F.zip_with(row, normalized_row, lambda x, y: x - y * row[k])
        return F.when(index == k, normalized_row).otherwise(reduced_row)

    return F.transform("equations", reduce_row)


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction for a row that has its group's ``fit_least_squares`` coefficients."""
    return F.col("intercept") + row_sum(
        F.col(f"slope_{name}") * F.col(name) for name in features
    )


def fit_logistic_regression(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Fit an unregularized logistic regression on a 0/1 label.

    Returns ``term``, ``num_rows`` and ``coefficient``. MLlib returns arbitrarily large coefficients
    for separable classes, so this uses Newton's method, with one aggregation per step, to detect
    separation. The coefficients are null unless the likelihood has a unique finite maximum.

    Raises ``ConvergenceError`` if the step limit is hit before a maximum is found or ruled out.
    """
    numeric_df = df.select(label, *(finite(name).alias(name) for name in features))
    valid_df = numeric_df.filter(F.col(label).isin(0, 1)).dropna()
    with cached(valid_df):
        count, all_vary, rate, centres, scales = valid_df.agg(
            F.count("*"),
            F.array_min(
                F.array(*(has_variance(F.col(name)) for name in valid_df.columns))
            ),
            F.avg(label),
            # Centre on the median, since a single outlier can skew the mean.
            F.array(*(F.percentile_approx(name, 0.5, 100) for name in features)),
            F.array(*map(F.stddev_pop, features)),
        ).first()
        coefficients = (
            _fit_standardized(valid_df, rate, centres, scales) if all_vary else []
        )
    terms = itertools.zip_longest(["intercept", *features], coefficients)
    return create_literal_df(
        df.sparkSession,
        ((term, count, coefficient) for term, coefficient in terms),
        "term string, num_rows bigint, coefficient double",
    )


def _fit_standardized(
    df: DataFrame, rate: float, centres: list[float], scales: list[float]
) -> list[float]:
    """Fit on standardized features and return the coefficients on the original scale.

    The label must be the first column.
    """
    label, *features = df.columns
    terms = [
        F.lit(1.0),
        *((F.col(x) - c) / s for x, c, s in zip(features, centres, scales)),
    ]
    design_df = df.select(
        (F.col(label) * 2.0 - 1).alias("sign"),
        *(x.alias(f"x{i}") for i, x in enumerate(terms)),
    )
    solution = _fit_newton_raphson(
        design_df, np.array([np.log(rate / (1 - rate))] + [0.0] * len(features))
    )
    if solution is None:
        return []
    slopes = solution[1:] / scales
    return [float(solution[0] - slopes @ centres), *slopes.tolist()]


def _fit_newton_raphson(design_df: DataFrame, start: np.ndarray) -> np.ndarray | None:
    """Maximize the likelihood with step halving. Return ``None`` if there is no unique maximum."""
    terms = [F.col(f"x{i}") for i in range(len(start))]
    margin = F.col("margin")
    error_prob = F.col("miss")
    term_pairs = itertools.combinations_with_replacement(terms, 2)
    aggregates = (
        F.sum(softplus(-margin)),
        F.min(margin),
        (F.max("gain") > 0) & (F.min("gain") >= -SEPARATING * F.max("gain")),
        F.array(*(F.sum(F.col("sign") * error_prob * x) for x in terms)),
        F.array(*(F.sum(error_prob * (1 - error_prob) * a * b) for a, b in term_pairs)),
    )

    def compute_margin(weights: np.ndarray) -> Column:
        return F.col("sign") * row_sum(
            x * weight for x, weight in zip(terms, weights.tolist())
        )

    best_weights = start
    step = np.zeros_like(start)
    best_loss = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        candidate = best_weights + step
        scored_df = design_df.withColumns(
            {"margin": compute_margin(candidate), "gain": compute_margin(step)}
        )
        scored_df = scored_df.withColumn("miss", sigmoid(-margin))
        loss, min_margin, is_separable, gradient, hessian_upper = scored_df.agg(
            *aggregates
        ).first()
        if not loss <= best_loss * (1 + 1e-12):
            step = step / 2
            continue
        hessian = np.zeros((len(start), len(start)))
        hessian[np.triu_indices(len(start))] = hessian_upper
        hessian += np.triu(hessian, 1).T
        if min_margin > 0 or is_separable or _is_singular(hessian):
            return None
        best_weights = candidate
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.abs(step).max() < LAST_STEP:
            return best_weights + step
    raise ConvergenceError(
        f"the logistic fit still moved after {MAX_NEWTON_STEPS} steps"
    )


def _is_singular(hessian: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(hessian))
    return (
        not scale.all()
        or np.linalg.cond(hessian / np.outer(scale, scale)) > 1 / COLLINEAR
    )
