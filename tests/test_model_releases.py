"""Test paired model comparisons against pairwise calculations, and the releases based on them."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from metricmill import commands
from metricmill.operators.paired import compare_errors, compare_roc_areas
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.models.queries import model_release_review
from metricmill.plans.models.releases import run_release_review
from metricmill.plans.models.scoring import score_rows
from metricmill.plans.models.store import ModelStore, Scorer
from metricmill.plans.models.training import TargetEncoder, Features, Model
from tests.compare import read_stored_rows

INVALID_ROWS = [
    (None, 0.5, 0.5),
    (1.0, None, 0.5),
    (0.0, 0.5, math.nan),
    (1.0, math.inf, 0.5),
]


def scored(spark, rows):
    return create_literal_df(
        spark, rows, "label double, old double, new double"
    ).repartition(3)


def make_price_model(sql_expr):
    """Build a stub price model that predicts using a SQL expression."""
    transformer = SQLTransformer(
        statement=f"SELECT *, double({sql_expr}) AS prediction FROM __THIS__"
    )
    model = Model(TargetEncoder(Features([]), None, None), PipelineModel([transformer]))
    return Scorer(model, "listing_id", "estimate")


@pytest.mark.parametrize(
    "old_signal", [0.0, 1.0], ids=["one old score for all", "ties"]
)
def test_roc_auc_comparison_matches_pairwise_definition(spark, as_if_large, old_signal):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.3).astype(float)
    old = (old_signal * (labels + rng.normal(size=300))).round()
    new = (old + 0.4 * labels + rng.normal(size=300)).round(1)
    rows = np.column_stack([labels, old, new]).tolist()
    actual = compare_roc_areas(
        scored(spark, [*rows, *INVALID_ROWS, (2.0, 0.1, 0.2)])
    ).first()

    wins = [
        (np.sign(s[labels == 1, None] - s[labels == 0]) + 1) / 2 for s in (old, new)
    ]
    gains = wins[1] - wins[0]
    std_error = math.sqrt(
        sum(means.var(ddof=1) / len(means) for means in (gains.mean(0), gains.mean(1)))
    )
    p_value = math.erfc(abs(gains.mean()) / std_error / math.sqrt(2))
    expected = (300, wins[0].mean(), wins[1].mean(), gains.mean(), std_error, p_value)
    assert tuple(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, None, None, None, None, None)),
        ([(1.0, 0.2, 0.3)] * 3, (3, None, None, None, None, None)),
        (
            [(1.0, 0.2, 0.9), (0.0, 0.4, 0.1), (0.0, 0.1, 0.1)],
            (3, 0.5, 1.0, 0.5, None, None),
        ),
        ([(n % 2.0, n, 2 * n) for n in range(4)], (4, 0.75, 0.75, 0.0, 0.0, None)),
    ],
    ids=["no rows", "one class", "one positive", "the same order"],
)
def test_undefined_roc_statistics_are_null(spark, rows, expected):
    assert tuple(compare_roc_areas(scored(spark, rows)).first()) == expected


def test_compare_errors_uses_paired_t_test(spark):
    rows = [(10.0, 13.0, 12.0), (20.0, 16.0, 22.0), (30.0, 36.0, 27.0), *INVALID_ROWS]
    # The gains are 1, 2 and 3, and Student's t with two degrees of freedom has a closed form.
    t = 2 * math.sqrt(3)
    expected = (3, 13 / 3, 7 / 3, 2, 1 / math.sqrt(3), 1 - t / math.sqrt(2 + t * t))
    assert tuple(compare_errors(scored(spark, rows)).first()) == pytest.approx(expected)
    assert tuple(compare_errors(scored(spark, INVALID_ROWS)).first()) == (
        0,
        *[None] * 5,
    )


def test_releases_only_better_versions_and_supports_rollback(spark, tmp_path, output):
    store = ModelStore(spark, f"{tmp_path}/price")
    listings = spark.range(1, 30).selectExpr(
        "id AS listing_id", "id AS area", "100D * id AS label"
    )

    def run_review():
        review = run_release_review(
            {"price": listings}, str(tmp_path), output, "monday"
        ).first()
        return review.old_version, review.new_version, review.verdict, store.in_use()

    store.save(make_price_model("80 * area"))
    assert run_review() == (1, 1, "undecided", 1)
    store.save(make_price_model("50 * area"))
    assert run_review() == (1, 2, "worse", 1)
    store.save(make_price_model("99 * area"))
    assert score_rows(store.location, listings.filter("area = 1")).first().score == 80
    assert run_review() == (1, 3, "better", 3)
    assert run_review() == (3, 3, "undecided", 3)
    assert score_rows(store.location, listings.filter("area = 1")).first().score == 99

    history = commands.release_model(spark, str(tmp_path), "price", 1)
    assert history.collect() == [(1, 1), (2, 3), (3, 1)]
    assert run_review() == (1, 1, "undecided", 1)
    assert {"better", "worse"} < {
        row["verdict"] for row in read_stored_rows(output, "release_reviews")
    }
    with pytest.raises(FileNotFoundError):
        store.release(4)


def test_review_compares_random_forests_with_linear_models_on_holdout(
    spark, sample_dir
):
    churn, price = sorted(model_release_review(spark, sample_dir).collect())
    assert min(churn.old_quality, churn.new_quality) > 0.65
    assert churn.gain == pytest.approx(churn.new_quality - churn.old_quality)
    assert price.gain == pytest.approx(price.old_quality - price.new_quality)
    for review in (churn, price):
        assert review.judged > 100
        assert review.released_version == 1 + (
            review.gain > 0 and review.p_value <= 0.05
        )


def test_empty_input_keeps_current_versions(spark, empty_dir):
    reviews = model_release_review(spark, empty_dir).select(
        "judged", "verdict", "released_version"
    )
    assert reviews.collect() == [(0, "undecided", 1)] * 2
