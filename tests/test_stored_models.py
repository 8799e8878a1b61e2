"""Tests that models give identical scores after saving and loading, including across processes."""

import math
import statistics
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from metricmill import SchemaError
from metricmill.plans.defaults import TRAINING_CUTOFF
from metricmill.plans.models.queries import stored_model_scoring
from metricmill.plans.models.scoring import (
    MODEL_SPECS,
    read_model_inputs,
    score_rows,
    train_model,
)
from metricmill.plans.models.store import ModelStore
from metricmill.plans.models.training import Features, fit_predict, linear_regression
from metricmill.sources.schemas import BANK_CUSTOMERS
from tests.brute_force import roc_auc
from tests.compare import read_stored_rows
from tests.tables import NOT_FINITE, frame


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train and save the models; return their directory, inputs and original in-memory scorers."""
    models_dir = tmp_path_factory.mktemp("models")
    inputs = read_model_inputs(spark, sample_dir, TRAINING_CUTOFF)
    scorers = {
        name: train_model(
            MODEL_SPECS[name], df.filter("for_training"), 0, f"{models_dir}/{name}"
        )
        for name, df in inputs.items()
    }
    return models_dir, inputs, scorers


def make_customers_df(spark, *rows):
    rows_with_ids = [
        {"customer_id": customer_id} | row for customer_id, row in enumerate(rows)
    ]
    return frame(spark, BANK_CUSTOMERS, rows_with_ids).withColumnRenamed(
        "churned", "label"
    )


def test_subprocess_reproduces_scores_and_reports_evaluation_metrics(
    trained, sample_dir, output
):
    models_dir, inputs, scorers = trained
    paths = {"data-dir": sample_dir, "models": models_dir, "output": output}
    arguments = [f"--{name}={path}" for name, path in paths.items()]
    arguments.append(f"--cutoff={TRAINING_CUTOFF}")
    command = [sys.executable, "-m", "metricmill", "score-models", *arguments]
    subprocess.run(command, check=True, timeout=600, cwd=Path(__file__).parents[1])

    labeled_scores = {}
    for name, df in inputs.items():
        scoring_df = df.filter("NOT for_training")
        stored_rows = (
            row for row in read_stored_rows(output, "scores") if row["model"] == name
        )
        scores = sorted((row["row_id"], row["score"]) for row in stored_rows)
        assert scores == sorted(scorers[name].score(scoring_df).collect())
        labels = dict(
            scoring_df.select(MODEL_SPECS[name].key, "label").dropna().collect()
        )
        labeled_scores[name] = [
            {"label": labels[key], "score": score}
            for key, score in scores
            if key in labels
        ]

    median = inputs["price"].filter("for_training").agg(F.median("label")).first()[0]
    mae = statistics.mean(
        abs(row["score"] - row["label"]) for row in labeled_scores["price"]
    )
    assert mae < 0.6 * statistics.mean(
        abs(median - row["label"]) for row in labeled_scores["price"]
    )
    assert roc_auc(labeled_scores["churn"]) > 0.7
    metrics = {
        row["measure"]: row["value"]
        for row in read_stored_rows(output, "model_quality")
    }
    assert metrics["roc_auc"] == pytest.approx(roc_auc(labeled_scores["churn"]))
    assert metrics["mae"] == pytest.approx(mae)


def test_scores_for_unseen_and_missing_values_are_independent_of_other_rows(
    spark, trained
):
    models_dir, inputs, scorers = trained
    unseen_df = make_customers_df(
        spark,
        *(
            {"city": f"Nowhere {n}", "income": value}
            for n, value in enumerate(NOT_FINITE)
        ),
    ).withColumn("customer_id", -1 - F.col("customer_id"))
    scores = dict(scorers["churn"].score(unseen_df).collect())
    assert (
        len(scores) == len(NOT_FINITE)
        and len(set(scores.values())) == 1
        and 0 < scores[-1] < 1
    )

    loaded_scorer = ModelStore(spark, f"{models_dir}/churn").load()
    combined_df = (
        inputs["churn"].drop("for_training").unionByName(unseen_df).repartition(3)
    )
    assert scores.items() <= dict(loaded_scorer.score(combined_df).collect()).items()
    with pytest.raises(SchemaError, match="balance"):
        loaded_scorer.score(unseen_df.drop("balance"))


def test_model_store_retains_versions_and_skips_incomplete_ones(spark, output, mounted):
    store = ModelStore(spark, mounted(output))
    customer_df = make_customers_df(spark, {})
    with pytest.raises(FileNotFoundError):
        store.load()
    train_model(MODEL_SPECS["churn"], customer_df, 0, store.location)
    Path(output, "version=2", "manifest", "_temporary").mkdir(parents=True)
    assert score_rows(store.location, customer_df).collect() == [(0, None)]

    train_model(
        MODEL_SPECS["churn"],
        make_customers_df(spark, {"churned": 1}),
        0,
        store.location,
    )
    assert store.versions() == [1, 3]
    assert score_rows(store.location, customer_df).collect() == [(0, 1.0)]
    assert score_rows(store.location, customer_df, version=1).collect() == [(0, None)]


def test_seed_is_passed_to_randomized_estimator(spark, output):
    df = spark.range(50).selectExpr(
        "id AS listing_id", "id % 7 AS rooms", "id + 1D AS label"
    )
    forest = RandomForestRegressor(labelCol="target", numTrees=2, maxDepth=2)
    spec = replace(
        MODEL_SPECS["price"], features=Features(["rooms"]), estimator=lambda: forest
    )
    expected = train_model(spec, df, 7, output).score(df).collect()
    loaded_scorer = ModelStore(spark, output).load()
    assert loaded_scorer.model.pipeline.stages[-1].getSeed() == 7
    assert loaded_scorer.score(df).collect() == expected


def test_high_cardinality_categorical_does_not_dominate_predictive_feature(spark):
    target_expr = "if(id < 200, x + id % 3, NULL) AS target"
    df = spark.range(300).selectExpr("id", "id % 10 AS x", target_expr)
    predictions_df = fit_predict(
        df, ["id"], Features(["x"], ["id"]), linear_regression()
    )
    assert predictions_df.filter("id >= 200 AND abs(estimate - x - 1) > 0.1").isEmpty()


def test_scores_each_new_edge_case_row_once(spark, awkward_dir):
    actual = stored_model_scoring(spark, awkward_dir).collect()
    expected = [
        (name, row[MODEL_SPECS[name].key])
        for name, df in read_model_inputs(spark, awkward_dir, TRAINING_CUTOFF).items()
        for row in df.collect()
        if row.label is None or name == "churn" and row.customer_id % 5 == 0
    ]
    assert sorted(row[:2] for row in actual) == sorted(set(expected))
    assert all(
        0 <= row.score < (1 if row.model == "churn" else math.inf) for row in actual
    )


def test_empty_input_returns_no_scores(spark, empty_dir):
    scores_df = stored_model_scoring(spark, empty_dir)
    assert scores_df.dtypes == [
        ("model", "string"),
        ("row_id", "bigint"),
        ("score", "double"),
    ]
    assert scores_df.isEmpty()
