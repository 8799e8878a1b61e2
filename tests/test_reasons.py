"""Test score explanations against feature ablation and hand-calculated values."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill import commands
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.sparse_logistic import INTERCEPT
from metricmill.plans.defaults import TRAINING_CUTOFF
from metricmill.plans.models.queries import stored_model_reasons, unrated_comment_triage
from metricmill.plans.models.reasons import compute_feature_effects, get_top_reasons
from metricmill.plans.models.store import Scorer
from metricmill.plans.models.term_weights import explain_texts
from metricmill.plans.models.training import (
    Features,
    fit,
    linear_regression,
    random_forest,
)
from tests.compare import read_stored_rows


@pytest.mark.parametrize("estimator", [linear_regression, random_forest])
def test_feature_effect_equals_score_drop_under_mean_ablation(spark, estimator, capsys):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(120, 2)).round(1).tolist()
    df = create_literal_df(
        spark,
        ((n, a, b, "xyz"[n % 3], 3 * a - b + n % 3) for n, (a, b) in enumerate(points)),
        "id long, a double, b double, kind string, target double",
    )
    model = fit(df, ["id"], Features(["a", "2 * b"], ["kind"]), estimator())
    scorer = Scorer(model, "id", "10 * estimate")
    effects = compute_feature_effects(scorer, df)
    effects.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out

    actual = {
        (row.row_id, row.feature): (row.score, row.effect) for row in effects.collect()
    }
    scores = dict(scorer.score(df).collect())
    baselines = dict(zip("ab", np.mean(points, axis=0).tolist())) | {
        "kind": "never seen"
    }
    assert len(actual) == 3 * len(points)
    for feature, baseline in baselines.items():
        for n, ablated_score in scorer.score(
            df.withColumn(feature, F.lit(baseline))
        ).collect():
            assert actual[n, feature] == pytest.approx(
                (scores[n], scores[n] - ablated_score), abs=1e-6
            )


def test_top_reasons_are_ranked_by_absolute_effect(spark):
    rows = [(1, "b", -2.0), (1, "a", 2.0), (1, "c", 1.0), (2, "a", 0.0), (2, "b", -0.1)]
    effects = create_literal_df(
        spark, rows, "row_id long, feature string, effect double"
    )
    top_reasons = get_top_reasons(effects, 2).select("row_id", "place", "feature")
    assert sorted(top_reasons.collect()) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "b")]


def test_explains_every_stored_score(spark, sample_dir, tmp_path, output):
    common_args = spark, sample_dir, str(tmp_path / "models")
    commands.train_models(*common_args, TRAINING_CUTOFF)
    scores = commands.score_models(*common_args, output, TRAINING_CUTOFF)
    reasons = commands.explain_scores(*common_args, output, TRAINING_CUTOFF, reasons=2)
    assert Counter(reasons.select(scores.columns).collect()) == dict.fromkeys(
        scores.collect(), 2
    )
    price_importances = (
        row
        for row in read_stored_rows(output, "feature_importance")
        if row["model"] == "price"
    )
    assert (
        max(price_importances, key=lambda row: row["mean_size"])["feature"]
        == "total_area"
    )


def test_explain_texts_returns_terms_with_largest_positive_contribution(
    spark, as_if_large
):
    weight_rows = [
        (INTERCEPT, 1, -1),
        ("bad", 2, 1),
        ("late", 1, 1),
        ("rude", 2, 1),
        ("fine", 1, -3),
    ]
    weights = create_literal_df(
        spark, weight_rows, "term string, idf double, weight double"
    )
    # Synthetic comments.
    bodies = [
        "Rude, BAD, late late late and fine",
        "fine",
        None,
        "unknown",
        "rude bad " * 9000,
    ]
    texts = create_literal_df(spark, enumerate(bodies), "id long, body string")
    actual = sorted(explain_texts(weights, texts, "body", reasons=2).collect())
    assert [row.telling_terms for row in actual] == ["late bad", "", "", "", "bad rude"]
    margins = [4 / math.sqrt(18) - 1, -4, -1, -1, math.sqrt(2) - 1]
    assert [row.score for row in actual] == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def test_triage_comments_raises_without_stored_model(
    spark, sample_dir, tmp_path, output
):
    with pytest.raises(FileNotFoundError, match="no finished model"):
        commands.triage_comments(spark, sample_dir, str(tmp_path), output)


@pytest.mark.parametrize("query", [stored_model_reasons, unrated_comment_triage])
def test_empty_input_returns_no_explanations(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
