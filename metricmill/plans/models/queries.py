"""Predefined model queries. Each logs its metrics and writes them to the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.seasonal import HOURS_PER_DAY
from metricmill.periods import Period
from metricmill.plans import defaults
from metricmill.plans.models.backtest import get_daily_origins, run_backtest
from metricmill.plans.models.churn import bank_churn, predict_feed_churn
from metricmill.plans.models.demand import forecast_taxi_demand
from metricmill.plans.models.evaluation import compute_gains_table, held_out
from metricmill.plans.models.intervals import COVERAGE, run_interval_backtest
from metricmill.plans.models.plan_choice import predict_plan_choice
from metricmill.plans.models.prices import predict_listing_prices, select_price_model
from metricmill.plans.models.reasons import NUM_REASONS, run_explanations
from metricmill.plans.models.releases import run_release_review
from metricmill.plans.models.scoring import (
    read_model_inputs,
    get_scoring_rows,
    run_scoring,
    run_training,
)
from metricmill.plans.models.sentiment import comment_sentiment
from metricmill.plans.models.term_weights import train_comment_model, run_comment_triage
from metricmill.plans.models.upkeep import input_drift
from metricmill.sources import schemas
from metricmill.sources.tables import read_feed, read_mobile_tables, read_table
from metricmill.storage.workspace import new_scratch_dir


def bank_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability of each bank customer."""
    customers = read_table(spark, data_dir, schemas.BANK_CUSTOMERS)
    return bank_churn(customers).report(new_scratch_dir(spark, "models"))


def churn_campaign_gains(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compute a gains table of the churners captured per score band (deciles by default)."""
    return compute_gains_table(held_out(bank_churn_model(spark, data_dir)), bands)


def feed_churn_model(
    spark: SparkSession, data_dir: str, monday: date = defaults.CHURN_MONDAY
) -> DataFrame:
    """Predict next-week churn probability for the feed users active in a given week."""
    return predict_feed_churn(read_feed(spark, data_dir), monday).report(
        new_scratch_dir(spark, "models")
    )


def plan_choice_model(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Recommend a mobile plan for each subscriber."""
    result = predict_plan_choice(*read_mobile_tables(spark, data_dir), seed)
    return result.report(new_scratch_dir(spark, "models"))


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market price of each apartment listing."""
    listings = read_table(spark, data_dir, schemas.PROPERTY_LISTINGS)
    return predict_listing_prices(listings).report(new_scratch_dir(spark, "models"))


def price_model_selection(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Cross-validate constant, linear and boosted-tree models of apartment prices."""
    return select_price_model(
        read_table(spark, data_dir, schemas.PROPERTY_LISTINGS), seed
    )


def taxi_demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = defaults.HISTORY_PERIOD
) -> DataFrame:
    """Forecast taxi orders per zone one hour ahead over the last week."""
    orders = read_table(spark, data_dir, schemas.TAXI_ORDERS)
    return forecast_taxi_demand(orders, period).report(new_scratch_dir(spark, "models"))


def comment_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each shop comment is negative."""
    comments = read_table(spark, data_dir, schemas.SHOP_COMMENTS)
    return comment_sentiment(comments).report(new_scratch_dir(spark, "models"))


def comment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's negative-sentiment weight from a logistic regression on TF-IDF."""
    comments = read_table(spark, data_dir, schemas.SHOP_COMMENTS)
    return train_comment_model(comments, new_scratch_dir(spark, "models")).drop("idf")


def unrated_comment_triage(
    spark: SparkSession, data_dir: str, reasons: int = NUM_REASONS
) -> DataFrame:
    """Score unrated comments for negative sentiment and list their top contributing terms."""
    comments = read_table(spark, data_dir, schemas.SHOP_COMMENTS)
    scratch_dir = new_scratch_dir(spark, "models")
    train_comment_model(comments, scratch_dir)
    return run_comment_triage(
        comments, scratch_dir, scratch_dir, defaults.RUN_DATE, reasons
    )


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.TRAINING_CUTOFF,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train and save the churn and price models, then score new customers and listings."""
    inputs = read_model_inputs(spark, data_dir, cutoff)
    scratch_dir = new_scratch_dir(spark, "scoring")
    run_training(inputs, seed, f"{scratch_dir}/models")
    return run_scoring(inputs, f"{scratch_dir}/models", scratch_dir, cutoff)


def stored_model_reasons(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.TRAINING_CUTOFF,
    reasons: int = NUM_REASONS,
) -> DataFrame:
    """Return the largest feature effects on the score of each new customer and listing."""
    inputs = read_model_inputs(spark, data_dir, cutoff)
    scratch_dir = new_scratch_dir(spark, "reasons")
    models_dir = f"{scratch_dir}/models"
    run_training(inputs, defaults.SEED, models_dir)
    return run_explanations(
        get_scoring_rows(inputs), models_dir, scratch_dir, cutoff, reasons=reasons
    )


def model_release_review(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.TRAINING_CUTOFF,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run paired tests of random forest challengers against the linear churn and price models."""
    inputs = read_model_inputs(spark, data_dir, cutoff)
    scratch_dir = new_scratch_dir(spark, "releases")
    for use_forest in (False, True):
        run_training(inputs, seed, f"{scratch_dir}/models", use_forest)
    return run_release_review(
        get_scoring_rows(inputs), f"{scratch_dir}/models", scratch_dir, cutoff
    )


def model_input_drift(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Measure feature drift of new customers and listings relative to the training data."""
    return input_drift(read_model_inputs(spark, data_dir, cutoff))


def taxi_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.HISTORY_PERIOD,
    nights: Period = defaults.BACKTEST_PERIOD,
    horizon: int = HOURS_PER_DAY,
) -> DataFrame:
    """Backtest day-ahead forecasts of hourly taxi orders per zone against naive baselines."""
    orders = read_table(spark, data_dir, schemas.TAXI_ORDERS)
    return run_backtest(
        orders,
        period,
        get_daily_origins(nights),
        horizon,
        new_scratch_dir(spark, "models"),
    )


def taxi_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.HISTORY_PERIOD,
    nights: Period = defaults.BACKTEST_PERIOD,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Compute day-ahead prediction intervals for hourly taxi orders per zone from past errors."""
    orders = read_table(spark, data_dir, schemas.TAXI_ORDERS)
    output_dir = new_scratch_dir(spark, "models")
    return run_interval_backtest(
        orders, period, get_daily_origins(nights), HOURS_PER_DAY, coverage, output_dir
    )
