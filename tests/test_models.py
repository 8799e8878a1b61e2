"""Test that models are accurate on held-out data, avoid data leakage, and score every row."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill import ConvergenceError
from metricmill.operators.reshape import create_literal_df, union_by_name
from metricmill.plans.defaults import HISTORY_PERIOD
from metricmill.plans.models import production, queries
from metricmill.plans.models.churn import bank_churn, predict_feed_churn
from metricmill.plans.models.demand import forecast_taxi_demand
from metricmill.plans.models.plan_choice import predict_plan_choice
from metricmill.plans.models.prices import predict_listing_prices, select_price_model
from metricmill.plans.models.sentiment import comment_sentiment
from metricmill.plans.models.training import (
    Features,
    fit_predict,
    linear_regression,
    logistic_regression,
)
from metricmill.sources import schemas
from metricmill.sources.tables import read_feed, read_mobile_tables, read_table
from tests.brute_force import roc_auc
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    duckdb_rows,
    collect_rows,
    read_stored_rows,
)
from tests.tables import at, frame


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def shuffle_and_relabel_test_split(df, key, label, new_label_expr):
    """Reorder the rows and replace the labels in the test split."""
    modified_label = F.expr(f"if({key} % 5 = 0, {new_label_expr}, {label})")
    return df.withColumn(label, modified_label).repartition(3)


def assert_same_estimates(first, second, *columns):
    a, b = (
        sorted(scored.predictions.select(*columns).collect())
        for scored in (first, second)
    )
    assert [row[:-1] for row in a] == [row[:-1] for row in b]
    assert [row[-1] for row in a] == pytest.approx(
        [row[-1] for row in b], rel=1e-7, abs=1e-8
    )


@pytest.mark.parametrize(
    ("model", "table", "key", "label", "least_area"),
    [
        (bank_churn, schemas.BANK_CUSTOMERS, "customer_id", "churned", 0.7),
        (comment_sentiment, schemas.SHOP_COMMENTS, "comment_id", "is_negative", 0.85),
    ],
    ids=["bank churn", "sentiment"],
)
def test_classifiers_exceed_min_holdout_auc_without_leakage(
    spark, sample_dir, output, model, table, key, label, least_area
):
    df = read_table(spark, sample_dir, table)
    scored = model(df)
    test_rows = filter_by_split(collect_rows(scored.report(output)), "test")
    true_positives = sum(row["prediction"] and row["label"] for row in test_rows)
    f1 = 2 * true_positives / sum(row["prediction"] + row["label"] for row in test_rows)

    assert roc_auc(test_rows) > least_area
    reported = {
        row["measure"]: row["value"]
        for row in read_stored_rows(output, "model_quality")
    }
    assert reported == pytest.approx({"roc_auc": roc_auc(test_rows), "f1": f1})
    assert_same_estimates(
        scored,
        model(shuffle_and_relabel_test_split(df, key, label, f"1 - {label}")),
        key,
        "score",
    )


def test_sentiment_is_case_insensitive_and_does_not_truncate_text(spark):
    # Synthetic comments.
    labelled = [("ужасно bad", 1), ("lovely", 0)] * 10
    unlabelled = ["УЖАСНО", "ужасно", None, "", "filler " * 5000 + "ужасно"]
    rows = [
        {"comment_id": key, "body": body, "is_negative": label}
        for key, (body, label) in enumerate(
            [*labelled, *((body, None) for body in unlabelled)]
        )
    ]
    scored = comment_sentiment(frame(spark, schemas.SHOP_COMMENTS, rows)).predictions
    upper, lower, missing, empty, long = [
        row["score"] for row in sorted(scored.collect())[20:]
    ]
    assert upper == lower == long > missing == empty


def test_sentiment_learns_rare_terms_in_large_vocabulary(spark):
    # Synthetic comments, each with 1,000 terms that appear in no other comment.
    def make_body(key):
        return " ".join([f"mood{key % 2}", *(f"w{key}_{n}" for n in range(1000))])

    rows = [
        {"comment_id": key, "body": make_body(key), "is_negative": key % 2}
        for key in range(400)
    ]
    rows += [
        {"comment_id": 1000 + key, "body": f"w{key}_999"}
        for key in range(400)
        if key % 5
    ]
    scored = comment_sentiment(frame(spark, schemas.SHOP_COMMENTS, rows)).predictions
    unlabelled = scored.filter("split = 'unlabelled'").collect()
    assert len(unlabelled) == 320 and all(
        row["prediction"] == row["comment_id"] % 2 for row in unlabelled
    )


def test_high_cardinality_categories_do_not_collide(spark):
    category = F.col("id") % 6000
    df = spark.range(12_000).withColumn("target", category.cast("double"))
    features = Features(["id"], [F.nullif(category, F.lit(17))])
    estimates = fit_predict(df, ["id"], features, linear_regression())
    assert estimates.filter("abs(estimate - target) > 0.01").isEmpty()


def test_classifier_raises_convergence_error_at_max_iterations(spark):
    df = spark.range(50).withColumn(
        "target", (F.col("id") % 7 < F.col("id") / 8).cast("int")
    )
    with pytest.raises(ConvergenceError):
        fit_predict(df, ["id"], Features(["id"]), logistic_regression().setMaxIter(1))


def test_plan_choice_supports_more_than_100_classes(spark):
    plans = frame(spark, schemas.MOBILE_PLANS, [{"plan_id": n} for n in range(101)])
    rows = [{"subscriber_id": 5 * n + 1, "plan_id": min(n, 100)} for n in range(140)]
    subscribers = frame(spark, schemas.MOBILE_SUBSCRIBERS, rows)
    scored = predict_plan_choice(
        frame(spark, schemas.MOBILE_USAGE), subscribers, plans, seed=0
    )
    assert [row["recommended_plan"] for row in scored.predictions.collect()] == [
        100
    ] * 140


@pytest.mark.parametrize(("labels", "score"), [([None, None], 0.5), ([1, 1], 1.0)])
def test_missing_or_single_class_labels_yield_constant_score(spark, labels, score):
    rows = [
        {"customer_id": key, "churned": label} for key, label in enumerate(labels, 1)
    ]
    scored = bank_churn(frame(spark, schemas.BANK_CUSTOMERS, rows))
    assert [row["score"] for row in scored.predictions.collect()] == [score, score]
    assert scored.quality == {"roc_auc": None, "f1": None}


def test_feed_churn_predictions_use_only_historical_data(spark, sample_dir):
    feed = read_feed(spark, sample_dir)
    week_start = date(2023, 3, 27)
    scored = predict_feed_churn(feed, week_start)
    rows = collect_rows(scored.predictions)
    expected = duckdb_rows(
        """SELECT user_id, count(DISTINCT time::DATE) FILTER (time < '2023-04-03') AS active_days,
                  (max(time) < '2023-04-03')::INT AS gone
           FROM feed_actions WHERE time::DATE BETWEEN '2023-03-27' AND '2023-04-09'
           GROUP BY user_id HAVING active_days > 0""",
        sample_dir,
    )
    assert_same_rows(collect_rows(scored.predictions.drop("score")), expected)
    assert scored.quality["roc_auc"] == pytest.approx(roc_auc(rows, "gone"))
    assert scored.quality["roc_auc"] > 0.72
    history_only = predict_feed_churn(
        feed.filter(F.col("time") < at("2023-04-03")), week_start
    )
    assert_same_estimates(scored, history_only, "user_id", "score")


def test_plan_choice_beats_majority_class_baseline(spark, sample_dir):
    usage, subscribers, plans = read_mobile_tables(spark, sample_dir)
    scored = predict_plan_choice(usage, subscribers, plans, seed=0)
    test_rows = filter_by_split(collect_rows(scored.predictions), "test")
    accuracy = np.mean([row["label"] == row["recommended_plan"] for row in test_rows])
    assert scored.quality["accuracy"] == pytest.approx(accuracy)
    assert accuracy > 0.75 > scored.quality["commonest_plan_accuracy"]
    relabelled = shuffle_and_relabel_test_split(
        subscribers, "subscriber_id", "plan_id", 4
    )
    rescored = predict_plan_choice(usage, relabelled, plans, seed=0)
    assert_same_estimates(scored, rescored, "subscriber_id", "recommended_plan")


def test_plan_choice_reports_label_and_usage_per_subscriber(spark, awkward_dir):
    usage_aggs = ", ".join(
        f"coalesce(sum(quantity) FILTER (kind = '{kind}' AND quantity >= 0), 0)::BIGINT AS {name}"
        for kind, name in (("call", "minutes"), ("sms", "sms"), ("data", "megabytes"))
    )
    expected_sql = f"""
        SELECT subscriber_id,
               if(p.plan_id IS NULL, 'unlabelled', if(subscriber_id % 5 = 0, 'test', 'train'))
                   AS split,
               p.plan_id AS label, {usage_aggs}
        FROM mobile_subscribers LEFT JOIN mobile_plans p USING (plan_id)
        LEFT JOIN (SELECT DISTINCT * FROM mobile_usage) USING (subscriber_id) GROUP BY 1, 2, 3"""
    result = queries.plan_choice_model(spark, awkward_dir).drop("recommended_plan")
    assert_matches_sql(result, expected_sql, awkward_dir)


def test_price_model_beats_median_baseline(spark, sample_dir):
    listings = read_table(spark, sample_dir, schemas.PROPERTY_LISTINGS)
    scored = predict_listing_prices(listings)
    rows = collect_rows(scored.predictions)
    median = np.median([row["label"] for row in filter_by_split(rows, "train")])
    test_rows = filter_by_split(rows, "test")
    actual, predicted = np.array(
        [(row["label"], row["predicted_price"]) for row in test_rows]
    ).T
    assert scored.quality["mae"] == pytest.approx(np.abs(predicted - actual).mean())
    assert scored.quality["mae"] < 0.4 * np.abs(median - actual).mean()
    rescored = predict_listing_prices(
        shuffle_and_relabel_test_split(listings, "listing_id", "price", "price * 9")
    )
    assert_same_estimates(scored, rescored, "listing_id", "predicted_price")


def test_cross_validation_selects_model_that_beats_constant_baseline(spark, sample_dir):
    rows = collect_rows(queries.price_model_selection(spark, sample_dir))
    listings = duckdb_rows(
        "SELECT DISTINCT listing_id, price FROM property_listings WHERE price > 0",
        sample_dir,
    )
    folds, prices = np.array(
        [(listing["listing_id"] % 3, listing["price"]) for listing in listings]
    ).T

    assert len(rows) == 9
    errors = Counter()
    for row in rows:
        test = prices[folds == row["fold"]]
        train = prices[folds != row["fold"]]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        baseline_mae = np.abs(test - train.mean()).mean()
        if row["model"] == "constant":
            assert row["mae"] == pytest.approx(baseline_mae)
        else:
            assert row["mae"] < 0.6 * baseline_mae
        errors[row["model"]] += row["mae"]
    assert [row["model"] for row in rows if row["is_best"]] == [
        min(errors, key=errors.get)
    ] * 3


def test_cross_validation_returns_no_rows_when_a_fold_is_empty(spark):
    rows = [{"listing_id": key, "price": 1.0} for key in (0, 1)]
    listings = frame(spark, schemas.PROPERTY_LISTINGS, rows)
    assert select_price_model(listings, seed=0).collect() == []


def test_taxi_forecasts_beat_naive_baseline_without_lookahead(spark, sample_dir):
    orders = read_table(spark, sample_dir, schemas.TAXI_ORDERS)
    scored = forecast_taxi_demand(orders, HISTORY_PERIOD)
    forecasts = {
        (row["zone_id"], row["hour_start"]): row
        for row in collect_rows(scored.predictions)
    }
    errors = [row["forecast"] - row["orders"] for row in forecasts.values()]
    assert len(forecasts) == 168 * len({zone for zone, _ in forecasts})
    assert scored.quality["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert scored.quality["rmse"] < 0.85 * scored.quality["naive_rmse"]

    cutoff = at("2023-04-06 08:00")
    first_order = {"order_id": -1, "ordered_at": cutoff, "zone_id": -1}
    new_zone_orders = frame(spark, schemas.TAXI_ORDERS, [first_order])
    modified_orders = union_by_name(
        orders.filter(F.col("ordered_at") < cutoff), new_zone_orders
    )
    forecasts_to_cutoff = forecast_taxi_demand(
        modified_orders, HISTORY_PERIOD
    ).predictions.filter(F.col("hour_start") <= cutoff)
    for row in collect_rows(forecasts_to_cutoff.filter("zone_id != -1")):
        original = forecasts[row["zone_id"], row["hour_start"]]
        assert row["forecast"] == pytest.approx(original["forecast"])


@pytest.mark.parametrize(
    ("query", "table", "column", "highest"),
    [
        (queries.bank_churn_model, schemas.BANK_CUSTOMERS, "score", 1),
        (queries.comment_sentiment_model, schemas.SHOP_COMMENTS, "score", 1),
        (
            queries.listing_price_model,
            schemas.PROPERTY_LISTINGS,
            "predicted_price",
            1e300,
        ),
        (queries.plan_choice_model, schemas.MOBILE_SUBSCRIBERS, "recommended_plan", 2),
    ],
    ids=["bank churn", "sentiment", "prices", "plans"],
)
def test_rows_with_edge_case_values_are_not_dropped(
    spark, awkward_dir, query, table, column, highest
):
    key = next(iter(table.types))
    rows = collect_rows(query(spark, awkward_dir))
    ids = duckdb_rows(f"SELECT DISTINCT {key} FROM {table.name}", awkward_dir)
    assert sorted(row[key] for row in rows) == sorted(row[key] for row in ids)
    assert all(0 <= row[column] <= highest for row in rows)


def test_gold_recovery_model_learns_reagent_dose_effect(spark):
    doses = np.random.default_rng(0).random(400).tolist()
    samples = [
        (batch, 8, 40, 1 + 8 * (dose - 0.5) ** 2, dose)
        for batch, dose in enumerate(doses)
    ]
    samples += [(-1, 8, 40, 2, None), (-1, math.nan, 40, 2, math.inf)]
    samples += [(-2, 8, 40, 9, 0.5), (-3, 8, 8, 8, 0)]
    schema = ", ".join(
        ["batch_id long", *(f"{x} double" for x in (*production.GRADES, "dose"))]
    )
    scored = production.predict_gold_recovery(
        create_literal_df(spark, samples, schema), ["dose"], seed=0
    )

    edge_case_labels = dict(
        scored.predictions.filter("batch_id < 0").select("batch_id", "label").collect()
    )
    assert edge_case_labels == {
        -1: pytest.approx(100 * 40 * 6 / (8 * 38)),
        -2: None,
        -3: None,
    }
    assert scored.quality["mae"] < 0.2 * scored.quality["constant_mae"]


def test_steel_temperature_uses_only_events_between_measurements(spark):
    def make_entry(batch, minute, kind, value):
        return batch, at("2023-03-01") + timedelta(minutes=minute), kind, value

    log = [
        make_entry(-1, 0, "temperature", 1600),
        make_entry(-1, 10, "heating", 100),
        make_entry(-2, 0, "gas", 1),
    ]
    for batch, (initial_temp, heat, bulk, minutes) in enumerate(
        np.random.default_rng(0)
        .integers([1550, 0, 0, 5], [1650, 200, 50, 60], (80, 4))
        .tolist()
    ):
        log += [
            make_entry(batch, 0, "temperature", initial_temp),
            *[make_entry(batch, 1, "heating", heat)] * (1 + batch % 2),
            make_entry(batch, 2, "bulk", bulk),
            make_entry(batch, 3, "wire", math.nan),
            make_entry(
                batch, minutes, "temperature", initial_temp + heat / 2 - bulk - minutes
            ),
            make_entry(batch, minutes + 1, "heating", batch * 100),
        ]
    schema = "batch_id long, time timestamp, kind string, value double"
    scored = production.predict_steel_temperature(create_literal_df(spark, log, schema))

    assert scored.quality["mae"] < 0.1
    (incomplete_batch,) = scored.predictions.filter("batch_id < 0").collect()
    assert tuple(incomplete_batch) == (
        -1,
        "unlabelled",
        None,
        pytest.approx(1640, abs=0.1),
    )
