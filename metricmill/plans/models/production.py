"""Predict the outcome of an industrial batch from its process log."""

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import finite, total
from metricmill.operators.joins import Lookup
from metricmill.plans.models.evaluation import (
    ModelResult,
    held_out,
    mean_absolute_error,
    compute_metrics,
)
from metricmill.plans.models.training import (
    Features,
    fit_predict,
    linear_regression,
    with_split,
)
from metricmill.storage.workspace import materialize

GRADES = ("feed_grade", "concentrate_grade", "tail_grade")

TEMPERATURE = "temperature"
TREATMENTS = ("heating", "bulk", "wire", "gas")


def recovery_pct() -> Column:
    """Return the percentage of feed gold recovered in the concentrate (two-product formula).

    The result is null unless ``0 <= tail_grade <= feed_grade <= concentrate_grade``.
    """
    feed, concentrate, tail = map(F.col, GRADES)
    recovery = (
        F.try_divide(concentrate * (feed - tail), feed * (concentrate - tail)) * 100
    )
    return F.when((tail >= 0) & feed.between(tail, concentrate), recovery)


def predict_gold_recovery(
    samples: DataFrame, reading_cols: Sequence[str], seed: int
) -> ModelResult:
    """Predict the gold recovery percentage for each flotation batch.

    ``samples`` has any number of rows per ``batch_id``, with the three grades and the process
    readings in ``reading_cols``. Concentrate and tail grades are assayed only after processing, so
    they define the label and are excluded from the features.
    """
    means = (F.avg(finite(name)).alias(name) for name in (*GRADES, *reading_cols))
    batches = samples.filter("batch_id IS NOT NULL").groupBy("batch_id").agg(*means)
    dataset = materialize(with_split(batches, "batch_id", recovery_pct()))
    forest = RandomForestRegressor(
        labelCol="target",
        numTrees=12,
        maxDepth=6,
        featureSubsetStrategy="all",
        seed=seed,
    )
    features = Features(["feed_grade", *reading_cols])
    return _evaluate_against_baseline(
        "gold_recovery", fit_predict(dataset, ["batch_id"], features, forest)
    )


def build_steel_batch_features(log: DataFrame) -> DataFrame:
    """Return each measured batch's first and final temperatures and treatment totals between them.

    ``log`` has ``batch_id``, ``time``, ``kind`` and ``value`` columns recording temperature
    measurements and treatment amounts. Duplicate rows are dropped. A batch measured only once has
    a null final temperature, and all treatments since that measurement are summed.
    """
    valid_df = log.select(
        "batch_id", "time", "kind", finite("value").alias("value")
    ).dropna()
    events = materialize(valid_df.distinct())
    reading = F.struct("time", "value")
    batch_bounds = (
        events.filter(F.col("kind") == TEMPERATURE)
        .groupBy("batch_id")
        .agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
        .withColumn(
            "last", F.when(F.col("last.time") > F.col("first.time"), F.col("last"))
        )
        .selectExpr(
            "batch_id",
            "first.time AS start",
            "first.value AS first_temperature",
            "last.time AS end",
            "last.value AS final_temperature",
        )
    )
    elapsed = F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))
    return (
        Lookup(batch_bounds, ["batch_id"])
        .attach_to(events)
        .filter(F.col("time").between(F.col("start"), F.coalesce("end", "time")))
        .groupBy("batch_id", "first_temperature", "final_temperature")
        .agg(
            elapsed.alias("seconds"),
            *(total("value", F.col("kind") == kind).alias(kind) for kind in TREATMENTS),
        )
    )


def predict_steel_temperature(log: DataFrame) -> ModelResult:
    """Predict each batch's final temperature to avoid unnecessary heating.

    The model is linear because a heat balance is a sum of gains and losses.
    """
    dataset = materialize(
        with_split(
            build_steel_batch_features(log), "batch_id", F.col("final_temperature")
        )
    )
    features = Features(["first_temperature", "seconds", *TREATMENTS])
    estimates = fit_predict(dataset, ["batch_id"], features, linear_regression())
    return _evaluate_against_baseline("steel_temperature", estimates)


def _evaluate_against_baseline(name: str, estimates: DataFrame) -> ModelResult:
    """Compare the model's MAE with a baseline that always predicts the mean training label."""
    metrics = compute_metrics(
        held_out(estimates).withColumn(
            "constant", estimates.agg(F.avg("target")).scalar()
        ),
        mae=mean_absolute_error("estimate"),
        constant_mae=mean_absolute_error("constant"),
    )
    predictions = estimates.selectExpr(
        "batch_id", "split", "label", "estimate AS predicted"
    )
    return ModelResult(name, predictions, metrics)
