"""Train/test splitting, feature encoding and estimator fitting, shared by all models.

Models train on rows with a non-null ``target``. Held-out labels are never copied to that column,
so they cannot leak into anything that is fitted, including imputation means.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.errors import ConvergenceError
from metricmill.functions.numeric import finite
from metricmill.operators.joins import Lookup
from metricmill.operators.regression import has_variance
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import cached, get_shared_dir

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Labelled rows whose id is divisible by this value are held out for testing.
HOLDOUT_MODULUS = 5

# Target encoding smoothing: the weight, in rows, of the global mean in each category's mean.
CATEGORY_SMOOTHING = 10.0

CATEGORY_KEY = ("_feature", "_level")

# Scores are rounded because task completion order makes their last digits nondeterministic.
SCORE_DECIMALS = 9


def with_split(df: DataFrame, key: str, label: Column) -> DataFrame:
    """Add ``label``, ``split`` and ``target`` columns; ``target`` is set only on training rows."""
    split = (
        F.when(F.isnull("label"), UNLABELLED)
        .when(F.col(key) % HOLDOUT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    target = F.when(split == TRAIN, F.col("label"))
    return df.withColumn("label", label).withColumns({"split": split, "target": target})


def binary_label(column: str) -> Column:
    """Return the column's value if it is 0 or 1, otherwise null."""
    return F.when(F.col(column).isin(0, 1), F.col(column))


def find_referenced_columns(
    expressions: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the columns whose names appear in any of the SQL expressions."""
    tokens = set(re.findall(r"\w+", " ".join(expressions)))
    return [column for column in columns if column in tokens]


def logistic_regression() -> LogisticRegression:
    """Create a logistic regression, regularized to keep coefficients finite on separable data."""
    return LogisticRegression(labelCol="target", regParam=1e-3, tol=1e-8, maxIter=1000)


def linear_regression() -> LinearRegression:
    """Create a single-pass linear regression, lightly regularized to handle collinear features."""
    return LinearRegression(labelCol="target", solver="normal", regParam=1e-4)


def random_forest() -> RandomForestRegressor:
    """Create a random forest regressor to capture nonlinearities and interactions.

    For a 0/1 target, it predicts a probability.
    """
    return RandomForestRegressor(
        labelCol="target", numTrees=40, maxDepth=7, minInstancesPerNode=10
    )


@dataclass(frozen=True)
class Features:
    """Numeric and categorical features, as columns or SQL expressions. Encoding never drops rows.

    Null and non-finite numbers are imputed with the training mean and get a missing indicator.
    Categories use smoothed target encoding, which keeps the feature vector small enough for any
    estimator. Unseen categories fall back to the global mean.
    """

    numeric: Sequence[Column | str]
    categorical: Sequence[Column | str] = ()

    @property
    def numbers(self) -> list[Column]:
        """The numeric features (null if not finite), followed by a missing indicator for each."""
        values = [finite(_to_column(value)) for value in self.numeric]
        return [*values, *(value.isNull().cast("double") for value in values)]

    @property
    def levels(self) -> list[Column]:
        """The categorical features, cast to strings."""
        return [_to_column(value).cast("string") for value in self.categorical]


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes features using the per-category target sums and row counts in ``categories``."""

    features: Features
    categories: Lookup | None
    mean_target: float | None

    def encode(self, df: DataFrame, leave_one_out: bool = False) -> DataFrame:
        """Add the encoded columns ``_number<i>`` and ``_rate<i>``.

        With ``leave_one_out``, each row's own ``target`` is excluded from its category means.
        """
        own_target = F.col("target") if leave_one_out else F.lit(None).cast("double")
        target_sum = F.zeroifnull("_sum") - F.zeroifnull(own_target)
        weight = (
            F.zeroifnull("_count")
            - own_target.isNotNull().cast("int")
            + CATEGORY_SMOOTHING
        )
        rate = F.round(
            (target_sum + F.lit(self.mean_target) * CATEGORY_SMOOTHING) / weight,
            SCORE_DECIMALS,
        )
        for i, level in enumerate(self.features.levels):
            keyed = df.withColumns(dict(zip(CATEGORY_KEY, (F.lit(i), level))))
            joined = self.categories.attach_to(keyed, "left")
            df = joined.select(*df.columns, rate.alias(f"_rate{i}"))
        return df.withColumns(
            {f"_number{i}": col for i, col in enumerate(self.features.numbers)}
        )

    def averages(self) -> Iterator[tuple[Column | str, dict[str, Column]]]:
        """Yield each feature with the encoded column values that represent an average row."""
        numeric = self.features.numeric
        missing = F.lit(None).cast("double")
        for i, feature in enumerate(numeric):
            yield feature, {
                f"_number{i}": missing,
                f"_number{len(numeric) + i}": missing,
            }
        for i, feature in enumerate(self.features.categorical):
            yield feature, {
                f"_rate{i}": F.round(F.lit(self.mean_target), SCORE_DECIMALS)
            }


@dataclass(frozen=True)
class Model:
    """A target encoder and the fitted MLlib pipeline that imputes missing values and predicts."""

    encoder: TargetEncoder
    pipeline: PipelineModel

    def estimate(self, df: DataFrame, leave_one_out: bool = False) -> DataFrame:
        """Add the prediction as ``estimate``; for a logistic model, the probability of class 1."""
        return self.predict(self.encoder.encode(df, leave_one_out)).select(
            *df.columns, "estimate"
        )

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add ``estimate`` to rows that are already encoded."""
        estimate = F.col("prediction")
        if isinstance(self.pipeline.stages[-1], LogisticRegressionModel):
            estimate = vector_to_array(F.col("probability"))[1]
        predictions = self.pipeline.transform(encoded)
        return predictions.select(
            *encoded.columns, F.round(estimate, SCORE_DECIMALS).alias("estimate")
        )


def fit(
    df: DataFrame,
    key: Sequence[str],
    features: Features,
    estimator: Estimator,
    prior: float | None = None,
) -> Model:
    """Fit the estimator on rows with a non-null ``target``.

    If the target is constant, the model predicts that value; with no training rows, it predicts
    ``prior``. Raises ``ConvergenceError`` if a logistic regression reaches its iteration limit.
    """
    target = F.col("target")
    train = df.filter(target.isNotNull()).withColumn("target", target.cast("double"))
    train = train.withMetadata("target", df.schema["target"].metadata)
    stats = train.agg(
        F.count("*").alias("size"),
        has_variance(target).alias("is_learnable"),
        F.min(target).alias("least_target"),
        F.avg(target).alias("mean_target"),
        F.array(
            *(F.when(has_variance(col), F.avg(col)) for col in features.numbers)
        ).alias("means"),
        F.array(*(has_variance(F.xxhash64(col)) for col in features.levels)).alias(
            "levels_vary"
        ),
    ).first()
    if not stats.is_learnable:
        constant = _build_sql_transformer(
            {"prediction": _to_sql_literal(stats.least_target if stats.size else prior)}
        )
        return Model(TargetEncoder(Features([]), None, None), PipelineModel([constant]))

    # Drop zero-variance features, which would make the fit singular.
    non_constant = [
        col for col, varies in zip(features.categorical, stats.levels_vary) if varies
    ]
    features = replace(features, categorical=non_constant)
    encoder = TargetEncoder(
        features,
        _compute_category_stats(train, features) if non_constant else None,
        stats.mean_target,
    )
    means = {i: mean for i, mean in enumerate(stats.means) if mean is not None}
    imputed = [
        f"coalesce(_number{i}, {_to_sql_literal(mean)})" for i, mean in means.items()
    ]
    rates = [f"_rate{i}" for i in range(len(non_constant))]
    inputs = {
        f"_input{i}": value for i, value in enumerate([*imputed, *rates] or ["0D"])
    }
    stages = [
        _build_sql_transformer(inputs),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
    ]

    # Tree ensembles truncate their own lineage, provided the session has a checkpoint directory.
    get_shared_dir(df.sparkSession)
    examples = PipelineModel(stages).transform(
        encoder.encode(train, _uses_leave_one_out(estimator))
    )
    # MLlib sampling depends on row position, so partition and sort by key for reproducibility.
    fit_input = examples.select(*key, "target", "features")
    fit_input = fit_input.repartition(
        estimate_num_tasks(df.sparkSession, stats.size), *key
    )
    with cached(fit_input.sortWithinPartitions(*key)) as sorted_input:
        fitted = estimator.fit(sorted_input)
    is_logistic = isinstance(estimator, LogisticRegression)
    if is_logistic and fitted.summary.totalIterations >= estimator.getMaxIter():
        raise ConvergenceError(
            f"the fit still moved after {estimator.getMaxIter()} steps"
        )
    return Model(encoder, PipelineModel([*stages, fitted]))


def fit_predict(
    df: DataFrame,
    key: Sequence[str],
    features: Features,
    estimator: Estimator,
    prior: float = 0.0,
) -> DataFrame:
    """Fit a model and add its ``estimate`` to all rows."""
    return fit(df, key, features, estimator, prior).estimate(
        df, _uses_leave_one_out(estimator)
    )


def _uses_leave_one_out(estimator: Estimator) -> bool:
    """Return whether to use leave-one-out encoding, which avoids overfitting rare categories.

    It is only safe for linear models: a tree could recover the target from the small shift in the
    category mean.
    """
    return isinstance(estimator, LinearRegression | LogisticRegression)


def _compute_category_stats(train: DataFrame, features: Features) -> Lookup:
    """Compute the target sum and row count per categorical feature and level, including null."""
    exploded = train.select(
        "target", F.posexplode(F.array(*features.levels)).alias(*CATEGORY_KEY)
    )
    aggregates = F.sum("target").alias("_sum"), F.count("*").alias("_count")
    return Lookup(exploded.groupBy(*CATEGORY_KEY).agg(*aggregates), CATEGORY_KEY)


def _build_sql_transformer(columns: dict[str, str]) -> SQLTransformer:
    projections = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def _to_sql_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value
