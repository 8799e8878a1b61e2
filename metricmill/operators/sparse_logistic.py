"""Ridge logistic regression on sparse features, with the weights stored in a DataFrame.

The optimizer is vector-free L-BFGS (Chen, Wang and Zhou, 2014). Each feature's row holds its
component of the recent steps, the recent gradient differences and the current gradient. Only the
inner products of these vectors are collected, so driver memory is independent of the feature count.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.errors import ConvergenceError
from metricmill.functions.distributions import sigmoid, softplus
from metricmill.functions.numeric import total
from metricmill.operators.joins import Lookup, salted_join
from metricmill.operators.reshape import create_literal_df, union_by_name
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import cached, materialize

INTERCEPT = "(intercept)"

# Number of past steps kept in the L-BFGS history.
LBFGS_HISTORY_SIZE = 12

# With a penalty of 1, each weight's error is at most a small multiple of the gradient norm.
TOLERANCE = 1e-4
MAX_PASSES = 500


@dataclass(frozen=True)
class _OptimizerState:
    """Weights and their loss. ``gram`` is the Gram matrix of the table's ``basis`` vectors.

    The basis alternates steps and gradient differences, oldest first, and ends with the gradient.
    Vectors are preconditioned by each feature's ``unit`` to equalize curvature across features.
    """

    table: DataFrame
    loss: float
    gradient_length: float
    gram: np.ndarray


def fit_sparse_logistic(
    examples: DataFrame,
    feature_values: DataFrame,
    penalty: float = 1.0,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the fitted ``weight`` and ``examples`` count per ``feature``, including the intercept.

    ``examples`` has a 0/1 ``label`` for each distinct ``example``, and ``feature_values`` has the
    ``value`` of each feature present in an example. The weights minimize the summed logistic loss
    plus ``penalty / 2`` times their squared L2 norm; the intercept is not penalized. Weights are
    null unless both labels occur. Raises ``ConvergenceError`` if the gradient norm still exceeds
    ``tolerance`` after ``max_passes`` over the data.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the weights need not be finite")
    intercept_rows = examples.select(
        "example", "label", F.lit(INTERCEPT).alias("feature")
    )
    feature_values = feature_values.select("example", "feature", "value")
    design = materialize(
        union_by_name(feature_values, intercept_rows.withColumn("value", F.lit(1.0)))
    )
    num_rows, base_rate = design.agg(F.count("*"), F.avg("label")).first()
    design = design.repartition(
        estimate_num_tasks(design.sparkSession, num_rows), "example"
    )
    example_count = F.count("value").alias("examples")
    if base_rate in (None, 0, 1):
        with_intercept = union_by_name(
            design,
            create_literal_df(design.sparkSession, [[INTERCEPT]], "feature string"),
        )
        return with_intercept.groupBy("feature").agg(
            example_count, F.lit(None).cast("double").alias("weight")
        )

    is_intercept = F.col("feature") == INTERCEPT
    ridge = F.when(is_intercept, 0.0).otherwise(penalty)
    curvature = ridge + base_rate * (1 - base_rate) * F.sum(F.col("value") ** 2)
    initial_weights = design.groupBy("feature").agg(
        example_count,
        ridge.alias("ridge"),
        (1 / F.sqrt(curvature)).alias("unit"),
        F.when(is_intercept, math.log(base_rate / (1 - base_rate)))
        .otherwise(0.0)
        .alias("weight"),
        F.array().cast("array<double>").alias("basis"),
    )
    labelled = design.withColumn(
        "label", F.max("label").over(Window.partitionBy("example"))
    )
    with cached(labelled) as training_df:
        solution = _minimize(
            _LogisticLoss(training_df, Lookup(initial_weights, ["feature"])),
            tolerance,
            max_passes,
        )
    return solution.table.select("feature", "examples", "weight")


class _LogisticLoss:
    """Logistic loss evaluated in one pass, shuffling the data only if weights can't be broadcast."""

    def __init__(self, feature_values: DataFrame, start: Lookup) -> None:
        self.cells = feature_values
        self.is_small = start.is_small
        initial_weights = start.table.withColumn("step", F.lit(0.0))
        self.start = self._evaluate(initial_weights, np.zeros((0, 0)), ["gradient"])

    def after(self, state: _OptimizerState, coeffs: np.ndarray) -> _OptimizerState:
        """Return the state after one step, given as a linear combination of the basis vectors."""
        coeffs_sql = ", ".join(f"{coeff!r}D" for coeff in coeffs.tolist())
        step_sql = f"aggregate(zip_with(basis, array({coeffs_sql}), (a, b) -> a * b), 0D, (a, b) -> a + b)"
        history_len = min(len(coeffs) - 1, 2 * (LBFGS_HISTORY_SIZE - 1))
        updated_weights = state.table.withColumn("step", F.expr(step_sql)).selectExpr(
            "feature",
            "examples",
            "ridge",
            "unit",
            "step",
            "weight + unit * step AS weight",
            "gradient AS before",
            f"slice(basis, {-1 - history_len}, {history_len}) AS basis",
        )
        history_gram = state.gram[-1 - history_len : -1, -1 - history_len : -1]
        return self._evaluate(
            updated_weights, history_gram, ["step", "gradient - before", "gradient"]
        )

    def _evaluate(
        self, weights: DataFrame, history_gram: np.ndarray, new_vectors: list[str]
    ) -> _OptimizerState:
        """Compute the loss and gradient, and add ``new_vectors`` to the basis and Gram matrix."""
        value_cols = [*weights.drop("feature").columns, "pull", "loss"]
        table = materialize(
            union_by_name(
                weights, self._pulls(weights.select("feature", "examples", "weight"))
            )
            .groupBy("feature")
            .agg(*(F.max(name).alias(name) for name in value_cols))
            .withColumn("gradient", F.expr("(pull + ridge * weight) * unit"))
            .withColumn("basis", F.expr(f"basis || array({', '.join(new_vectors)})"))
        )
        terms = ["loss + ridge * weight * weight / 2", "pow(gradient / unit, 2)"]
        terms += [f"col * ({vector})" for vector in new_vectors]
        by_vector = table.select("*", F.posexplode("basis")).groupBy("pos")
        sums = by_vector.agg(*(F.expr(f"sum({term})") for term in terms)).collect()
        _, loss, squared_norm, *inner_products = np.transpose(sorted(sums))
        gram = np.pad(history_gram, (0, len(new_vectors)))
        gram[len(history_gram) :], gram[:, len(history_gram) :] = (
            inner_products,
            np.transpose(inner_products),
        )
        return _OptimizerState(table, loss[0], math.sqrt(squared_norm[0]), gram)

    def _pulls(self, weights: DataFrame) -> DataFrame:
        """Return the unpenalized gradient per feature, with the loss on the intercept row."""
        if self.is_small:
            weighted = self.cells.join(F.broadcast(weights), "feature")
        else:
            weighted = salted_join(
                self.cells, weights, ["feature"], counted_in="examples"
            )
        margin, label = F.col("margin"), F.col("label")
        loss = softplus(margin) - label * margin
        return (
            weighted.withColumn(
                "margin", F.expr("sum(value * weight) OVER (PARTITION BY example)")
            )
            .groupBy("feature")
            .agg(
                F.sum(F.col("value") * (sigmoid(margin) - label)).alias("pull"),
                total(loss, F.col("feature") == INTERCEPT).alias("loss"),
            )
        )


def _minimize(
    objective: _LogisticLoss, tolerance: float, max_passes: int
) -> _OptimizerState:
    state, step_size = objective.start, 1.0
    for _ in range(max_passes):
        if state.gradient_length <= tolerance:
            break
        coeffs = step_size * _lbfgs_direction(state.gram)
        trial = objective.after(state, coeffs)
        slope = coeffs @ state.gram[-1]
        new_slope = trial.gram[-3, -1]
        # Near the optimum of a large sum, rounding masks the decrease, so estimate it from slopes.
        is_within_roundoff = abs(trial.loss - state.loss) <= 1e-10 * state.loss
        loss_decrease = (
            -(slope + new_slope) / 2 if is_within_roundoff else state.loss - trial.loss
        )
        if loss_decrease >= -1e-4 * slope:
            state, step_size = trial, 1.0
        else:
            step_size *= np.clip(slope / (slope - new_slope), 0.1, 0.5)
    if not state.gradient_length <= tolerance:
        raise ConvergenceError(
            f"the gradient was still {state.gradient_length:.2g} long after {max_passes} passes"
        )
    return state


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Return the search direction as basis coefficients, using the two-loop recursion."""
    coeffs, alphas = -np.eye(len(gram))[-1], {}
    step_indices = range(0, len(gram) - 1, 2)
    for i in reversed(step_indices):
        alphas[i] = coeffs @ gram[i] / gram[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    if step_indices:
        coeffs *= gram[-3, -2] / gram[-2, -2]
    for i in step_indices:
        coeffs[i] += alphas[i] - coeffs @ gram[i + 1] / gram[i, i + 1]
    return coeffs
