"""Recommend a mobile plan based on a subscriber's network usage."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.operators.joins import Lookup
from metricmill.plans.models.evaluation import ModelResult, held_out, compute_metrics
from metricmill.plans.models.training import Features, fit_predict, with_split
from metricmill.plans.studies.telecom import USAGE_COLUMNS, aggregate_monthly_usage
from metricmill.storage.workspace import materialize


def predict_plan_choice(
    usage: DataFrame, subscribers: DataFrame, plans: DataFrame, seed: int
) -> ModelResult:
    """Recommend to each subscriber the plan chosen by subscribers with similar monthly usage."""
    usage_totals = (
        aggregate_monthly_usage(usage)
        .groupBy("subscriber_id")
        .agg(*sum_aggregates(*USAGE_COLUMNS), F.count("*").alias("months"))
    )
    plan_lookup = Lookup(
        plans.selectExpr("plan_id", "plan_id AS listed_plan"), ["plan_id"]
    )
    subscriber_plans = plan_lookup.attach_to(
        subscribers.select("subscriber_id", "plan_id"), "left"
    )
    subscriber_usage = subscriber_plans.join(
        usage_totals, "subscriber_id", "left"
    ).fillna(0, USAGE_COLUMNS)
    dataset = materialize(
        with_split(subscriber_usage, "subscriber_id", F.col("listed_plan"))
    )

    plan_ids = _plans_by_popularity(dataset)
    classes = F.lit(plan_ids).cast("array<bigint>")
    indexed_df = dataset.withColumn(
        "target", F.array_position(classes, F.col("target")) - 1
    )
    # MLlib caps the number of classes only when it has to infer it from the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(plan_ids)}}
    estimates = fit_predict(
        indexed_df.withMetadata("target", label_metadata),
        ["subscriber_id"],
        Features([F.try_divide(name, "months") for name in USAGE_COLUMNS]),
        RandomForestClassifier(
            labelCol="target",
            numTrees=20,
            maxDepth=5,
            minInstancesPerNode=3,
            featureSubsetStrategy="all",
            seed=seed,
        ),
    )
    recommended = F.get(classes, F.col("estimate").cast("int")).alias(
        "recommended_plan"
    )
    predictions = estimates.select(
        "subscriber_id", "split", "label", *USAGE_COLUMNS, recommended
    )
    metrics = compute_metrics(
        held_out(predictions),
        accuracy=F.avg((F.col("label") == F.col("recommended_plan")).cast("int")),
        commonest_plan_accuracy=F.avg(
            (F.col("label") == F.get(classes, 0)).cast("int")
        ),
    )
    return ModelResult("plan_choice", predictions, metrics)


def _plans_by_popularity(dataset: DataFrame) -> list[int]:
    """Return the valid plan IDs in the training data, most frequent first."""
    counts = dataset.filter("target IS NOT NULL").groupBy("target").count().collect()
    return [
        plan
        for plan, _ in sorted(counts, key=lambda row: (-row["count"], row["target"]))
    ]
