"""Train the churn and price models once, and score new customers and listings in a separate job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.operators.drift import fit_profile
from metricmill.operators.paired import compare_errors, compare_roc_areas
from metricmill.operators.reshape import create_literal_df, union_with_label
from metricmill.plans.models import churn, prices
from metricmill.plans.models.evaluation import (
    QualityMetrics,
    ModelResult,
    classifier_quality,
    mean_absolute_error,
    compute_metrics,
)
from metricmill.plans.models.store import ModelStore, Scorer
from metricmill.plans.models.training import (
    HOLDOUT_MODULUS,
    Features,
    binary_label,
    find_referenced_columns,
    fit,
    linear_regression,
    logistic_regression,
    random_forest,
)
from metricmill.plans.studies.property import deduplicate_listings
from metricmill.sources.schemas import BANK_CUSTOMERS, PROPERTY_LISTINGS
from metricmill.sources.tables import read_table
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, get_shared_dir


@dataclass(frozen=True)
class ModelSpec:
    """Settings for training and evaluating a model on rows with a ``key`` and a ``label``.

    ``target`` is a SQL transform of the label, and ``score`` is the SQL that maps an ``estimate``
    back to the label's scale. ``compare`` runs a paired test on the scores of two versions.
    """

    key: str
    features: Features
    estimator: Callable[[], Estimator]
    quality: Callable[[DataFrame], QualityMetrics]
    compare: Callable[[DataFrame], DataFrame]
    target: str = "label"
    score: str = "estimate"

    def profile(self, df: DataFrame) -> DataFrame:
        """Profile the distribution of each column referenced by the feature expressions."""
        feature_exprs = [*self.features.numeric, *self.features.categorical]
        return fit_profile(df, find_referenced_columns(feature_exprs, df.columns))


MODEL_SPECS = {
    "churn": ModelSpec(
        "customer_id",
        churn.BANK_FEATURES,
        logistic_regression,
        classifier_quality,
        compare_roc_areas,
    ),
    "price": ModelSpec(
        "listing_id",
        prices.APARTMENT_FEATURES,
        linear_regression,
        lambda df: compute_metrics(df, mae=mean_absolute_error("score")),
        compare_errors,
        target="ln(label)",
        score=prices.ESTIMATE_TO_PRICE_SQL,
    ),
}


def train_model(
    spec: ModelSpec, labelled_df: DataFrame, seed: int, location: str
) -> Scorer:
    """Train on the rows with a ``label`` and save the model as the next version at ``location``.

    The seed applies only to estimators with a ``seed`` param; the linear ones are deterministic.
    """
    estimator = spec.estimator()
    if estimator.hasParam("seed"):
        estimator.setSeed(seed)
    train_df = labelled_df.withColumn("target", F.expr(spec.target))
    scorer = Scorer(
        fit(train_df, [spec.key], spec.features, estimator), spec.key, spec.score
    )
    profile = spec.profile(train_df.filter("target IS NOT NULL"))
    ModelStore(labelled_df.sparkSession, location).save(scorer, profile)
    return scorer


def score_rows(location: str, df: DataFrame, version: int | None = None) -> DataFrame:
    """Return ``row_id`` and ``score`` using a saved model version, by default the active one.

    Nothing is refitted. Rows with missing, non-finite or unseen values are kept, and the score is
    null only if the model had no training rows.
    """
    return ModelStore(df.sparkSession, location).load(version).score(df)


def read_model_inputs(
    spark: SparkSession, data_dir: str, cutoff: date
) -> dict[str, DataFrame]:
    """Read each model's input rows with a nullable ``label`` and a ``for_training`` flag.

    Customers are split by ID, and listings by whether they were posted before the cutoff.
    """
    customers = read_table(spark, data_dir, BANK_CUSTOMERS)
    listings = read_table(spark, data_dir, PROPERTY_LISTINGS)
    unique_listings = deduplicate_listings(listings, "locality", "posted_on")
    labelled_inputs = {
        "churn": customers.withColumn("label", binary_label("churned")).drop("churned"),
        "price": materialize(unique_listings.withColumnRenamed("price", "label")),
    }
    train_filters = {
        "churn": F.col("customer_id") % HOLDOUT_MODULUS != 0,
        "price": F.col("posted_on") < cutoff,
    }
    return {
        name: df.withColumn(
            "for_training", F.isnotnull("label") & train_filters[name].eqNullSafe(True)
        )
        for name, df in labelled_inputs.items()
    }


def get_scoring_rows(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each model's non-training rows."""
    return {name: df.filter("NOT for_training") for name, df in inputs.items()}


def run_training(
    inputs: Mapping[str, DataFrame],
    seed: int,
    models_dir: str,
    use_forest: bool = False,
) -> DataFrame:
    """Train and save a new version of each model under ``models_dir``; return the version numbers.

    With ``use_forest``, random forests replace the specs' linear estimators.
    """
    spark = next(iter(inputs.values())).sparkSession
    get_shared_dir(spark)

    def train(name: str) -> tuple[str, int]:
        spec = (
            replace(MODEL_SPECS[name], estimator=random_forest)
            if use_forest
            else MODEL_SPECS[name]
        )
        train_model(
            spec, inputs[name].filter("for_training"), seed, f"{models_dir}/{name}"
        )
        return name, ModelStore(spark, f"{models_dir}/{name}").versions()[-1]

    versions = run_concurrently(spark, (partial(train, name) for name in inputs))
    return create_literal_df(spark, versions, "model string, version int")


def run_scoring(
    inputs: Mapping[str, DataFrame],
    models_dir: str,
    output_dir: str,
    run_id: object,
    version: int | None = None,
) -> DataFrame:
    """Score all non-training rows, then publish and return the ``scores``.

    Labels are dropped before scoring. Where available, they are used only for evaluation metrics.
    """
    spark = next(iter(inputs.values())).sparkSession
    get_shared_dir(spark)

    def score_and_evaluate(name: str) -> ModelResult:
        scoring_df = inputs[name].filter("NOT for_training")
        scores = materialize(
            score_rows(f"{models_dir}/{name}", scoring_df.drop("label"), version)
        )
        labels = scoring_df.select(
            F.col(MODEL_SPECS[name].key).alias("row_id"), "label"
        ).dropna()
        metrics = MODEL_SPECS[name].quality(scores.dropna().join(labels, "row_id"))
        return ModelResult(f"{run_id}_{name}", scores, metrics)

    results = run_concurrently(
        spark, (partial(score_and_evaluate, name) for name in inputs)
    )
    scores = union_with_label(
        "model", dict(zip(inputs, (result.report(output_dir) for result in results)))
    )
    publish(output_dir, run_id, {"scores": scores})
    return scores
