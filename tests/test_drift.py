"""Tests for feature drift and gains tables against hand-calculated results."""

import math

import pytest

from metricmill import SchemaError, commands
from metricmill.operators.drift import fit_profile, measure_drift
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.defaults import TRAINING_CUTOFF
from metricmill.plans.models.evaluation import compute_gains_table
from metricmill.plans.models.queries import churn_campaign_gains
from metricmill.plans.models.sql import MODEL_INPUT_DRIFT
from metricmill.storage.workspace import materialize
from tests.compare import assert_matches_sql, duckdb_rows, read_stored_rows


def collect_drift(baseline_df, current_df):
    profile_df = materialize(fit_profile(baseline_df, baseline_df.columns))
    return {row.feature: row for row in measure_drift(profile_df, current_df).collect()}


def test_drift_handles_outliers_missing_values_and_unseen_categories(spark):
    schema = "number double, level string"
    baseline_df = create_literal_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (None, None)], schema
    )
    current_df = create_literal_df(
        spark, [(-9, "a"), (1.5, "b"), (9, "b"), (math.nan, "b")], schema
    )
    drift = collect_drift(baseline_df, current_df)
    numeric_psi = 2 / 5.5 * math.log(2.5 / 1.5)
    assert drift["number"][1:-1] == pytest.approx((4, 4, 0.25, 0.25, 0, numeric_psi, 1))
    categorical_psi = (2 * math.log(3.5 / 1.5) + 3 * math.log(7) + math.log(3)) / 5.5
    assert drift["level"][1:-1] == pytest.approx(
        (4, 4, 0.25, 0, 0.75, categorical_psi, 1)
    )


def test_reports_only_injected_drift(spark, as_if_large):
    stable_exprs = ["hash(id) AS same", "string(pmod(hash(id), 900)) AS many"]
    baseline_df = spark.range(4000).selectExpr(
        *stable_exprs, "id % 100 AS moved", "int(id % 20 > 0) AS flag"
    )
    current_df = spark.range(4000, 8000).selectExpr(
        *stable_exprs, "id % 100 + 7 AS moved", "id % 2 AS flag"
    )
    drift = collect_drift(baseline_df, current_df)
    assert drift["many"].psi > 0.25
    expected_statuses = {
        "same": "stable",
        "many": "stable",
        "moved": "shifted",
        "flag": "changed",
    }
    assert {name: row.status for name, row in drift.items()} == expected_statuses


def test_empty_input_has_null_status_and_missing_column_raises(spark):
    schema = "feature string, bin string, low double, rows long"
    profile_df = create_literal_df(spark, [("id", "5", 0, 3)], schema)
    (drift_row,) = measure_drift(profile_df, spark.range(0)).collect()
    assert drift_row == ("id", 3, 0, 0.0, None, None, None, None, None)
    with pytest.raises(SchemaError, match="id"):
        measure_drift(profile_df, spark.range(1).toDF("other"))


def test_check_drift_uses_stored_model_profile(spark, sample_dir, output):
    models_dir = f"{output}/models"
    commands.train_models(spark, sample_dir, models_dir, TRAINING_CUTOFF)
    report_df = commands.check_drift(
        spark, sample_dir, models_dir, output, TRAINING_CUTOFF
    )
    assert_matches_sql(report_df, MODEL_INPUT_DRIFT, sample_dir)
    assert len(read_stored_rows(output, "input_drift")) == report_df.count() > 0


def test_gains_table_keeps_tied_scores_in_same_band(spark):
    scored_rows = [
        (0.9, 1),
        (0.8, 1),
        *((0.5, label) for label in (1, 0, 0, 0)),
        (0.2, 1),
        (0.1, 0),
    ]
    scores_df = create_literal_df(
        spark, [*scored_rows, (None, 1), (0.7, None)], "score double, label int"
    )
    assert sorted(compute_gains_table(scores_df, bands=4).collect()) == [
        pytest.approx((1, 0.8, 2, 2, 0.85, 1.0, 0.25, 0.5, 2.0)),
        pytest.approx((2, 0.5, 4, 1, 0.5, 0.25, 0.75, 0.75, 1.0)),
        pytest.approx((4, 0.1, 2, 1, 0.15, 0.5, 1.0, 1.0, 1.0)),
    ]


def test_top_decile_churn_lift_exceeds_two(spark, sample_dir, empty_dir):
    bands = sorted(churn_campaign_gains(spark, sample_dir).collect())
    holdout_sql = "FROM bank_customers WHERE customer_id % 5 = 0 AND churned IN (0, 1)"
    assert sum(band.scored for band in bands) == len(
        duckdb_rows(holdout_sql, sample_dir)
    )
    assert len(bands) == 10 and bands[0].lift > 2 and bands[-1].recall == 1
    assert churn_campaign_gains(spark, empty_dir).isEmpty()
