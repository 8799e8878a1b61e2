"""Apartment price prediction and model selection by cross-validation.

The models are trained on log prices because feature effects are multiplicative, and the transform
limits the impact of outliers such as a price entered with an extra zero.
"""

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.functions.text import clean_label_sql
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.models.evaluation import (
    ModelResult,
    held_out,
    mean_absolute_error,
    compute_metrics,
    root_mean_squared_error,
)
from metricmill.plans.models.training import (
    Features,
    fit_predict,
    linear_regression,
    with_split,
)
from metricmill.plans.studies.property import deduplicate_listings
from metricmill.storage.workspace import materialize

APARTMENT_FEATURES = Features(
    numeric=[
        "ln(total_area)",
        # The room count is most informative when the area is missing.
        "if(total_area > 0 AND total_area < double('inf'), NULL, asinh(rooms))",
        "ln(kitchen_area)",
        # Treat ceiling heights outside this range (in metres) as data entry errors.
        "if(ceiling_height BETWEEN 2 AND 6, ceiling_height, NULL)",
        "asinh(centre_km)",
        "floor_no = 1",
        "built_year",
    ],
    categorical=[clean_label_sql("locality")],
)

# Cap the log price so that extreme feature values cannot overflow to infinity.
ESTIMATE_TO_PRICE_SQL = "exp(if(estimate > 100, 100, estimate))"

MODELS = ("boosted_trees", "constant", "linear")
NUM_FOLDS = 3
SELECTION_SCHEMA = "model string, fold int, train_rows bigint, test_rows bigint, mae double, is_best boolean"


def predict_listing_prices(listings: DataFrame) -> ModelResult:
    """Compute a ``predicted_price`` for each listing."""
    flats = materialize(deduplicate_listings(listings, "locality"))
    scored_df = _predict(
        with_split(flats, "listing_id", F.col("price")), linear_regression()
    )
    predictions = scored_df.select("listing_id", "split", "label", "predicted_price")
    metrics = compute_metrics(
        held_out(predictions),
        mae=mean_absolute_error("predicted_price"),
        rmse=root_mean_squared_error("predicted_price"),
    )
    return ModelResult("listing_price", predictions, metrics)


def select_price_model(
    listings: DataFrame, seed: int, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return each model's MAE per fold.

    ``is_best`` marks the model with the lowest mean MAE. The result is empty if any fold is empty.
    """
    spark = listings.sparkSession
    flats = materialize(
        deduplicate_listings(listings, "locality")
        .filter("price IS NOT NULL")
        .withColumn("fold", F.pmod("listing_id", num_folds))
    )
    fold_sizes = dict(flats.groupBy("fold").count().collect())
    if len(fold_sizes) < num_folds:
        return create_literal_df(spark, [], SELECTION_SCHEMA)

    trials = [(model, fold) for model in MODELS for fold in range(num_folds)]
    tasks = (
        partial(_compute_fold_error, flats, model, fold, seed) for model, fold in trials
    )
    errors = dict(zip(trials, run_concurrently(spark, tasks)))
    best_model = min(
        MODELS,
        key=lambda model: (sum(errors[model, fold] for fold in fold_sizes), model),
    )
    rows = [
        (
            model,
            fold,
            sum(fold_sizes.values()) - fold_sizes[fold],
            fold_sizes[fold],
            error,
            model == best_model,
        )
        for (model, fold), error in errors.items()
    ]
    return create_literal_df(spark, rows, SELECTION_SCHEMA)


def _compute_fold_error(flats: DataFrame, model: str, fold: int, seed: int) -> float:
    dataset = flats.withColumn("target", F.when(F.col("fold") != fold, F.col("price")))
    if model == "constant":
        scored_df = dataset.withColumn(
            "predicted_price", dataset.agg(F.avg("target")).scalar()
        )
    elif model == "linear":
        scored_df = _predict(dataset, linear_regression())
    else:
        gbt = GBTRegressor(
            labelCol="target", maxIter=12, maxDepth=4, stepSize=0.3, seed=seed
        )
        scored_df = _predict(dataset, gbt)
    mae = mean_absolute_error("predicted_price", "price")
    return compute_metrics(scored_df.filter(F.col("fold") == fold), error=mae)["error"]


def _predict(dataset: DataFrame, estimator: Estimator) -> DataFrame:
    log_prices = dataset.withColumn("target", F.log("target"))
    estimates = fit_predict(log_prices, ["listing_id"], APARTMENT_FEATURES, estimator)
    return estimates.withColumn("predicted_price", F.expr(ESTIMATE_TO_PRICE_SQL))
