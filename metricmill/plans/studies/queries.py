"""Predefined study queries. Side outputs go to new scratch directories in the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.masking import generate_mask_matrix
from metricmill.operators.regression import fit_logistic_regression
from metricmill.periods import Period
from metricmill.plans import defaults
from metricmill.plans.studies import bank, music, taxi, telecom
from metricmill.plans.studies.comments import compute_tfidf
from metricmill.plans.studies.drilling import rank_regions
from metricmill.plans.studies.property import compute_price_correlations
from metricmill.sources import schemas
from metricmill.sources.tables import read_mobile_tables, read_table
from metricmill.storage.workspace import new_scratch_dir


def city_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played genres per city, with their share of plays."""
    return music.get_top_genres(read_table(spark, data_dir, schemas.TRACK_PLAYS))


def city_listening_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and top genre per city, weekday and day part."""
    return music.summarize_weekly_listening(
        read_table(spark, data_dir, schemas.TRACK_PLAYS)
    )


def loan_overdue_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue loan rate for each level of five customer attributes."""
    return bank.compute_overdue_rates(
        read_table(spark, data_dir, schemas.BANK_CUSTOMERS)
    )


def loan_overdue_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of overdue status on four features and return its coefficients."""
    customers = read_table(spark, data_dir, schemas.BANK_CUSTOMERS)
    fit = fit_logistic_regression(customers, "loan_overdue", bank.OVERDUE_PREDICTORS)
    return fit.withColumnRenamed("num_rows", "num_borrowers")


def mask_personal_features(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Mask customers' personal columns with an invertible linear transformation."""
    return bank.mask_customers(
        read_table(spark, data_dir, schemas.BANK_CUSTOMERS),
        generate_mask_matrix(len(bank.PERSONAL_COLUMNS), seed),
        new_scratch_dir(spark, "masked-customers"),
        new_scratch_dir(spark, "mask-key"),
    )


def listing_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apartment features by their absolute correlation with price."""
    return compute_price_correlations(
        read_table(spark, data_dir, schemas.PROPERTY_LISTINGS)
    )


def subscriber_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mobile subscriber's monthly usage and charges under their plan."""
    bills = telecom.compute_monthly_bills(*read_mobile_tables(spark, data_dir))
    return bills.drop("fee_cents", *telecom.CHARGE_COLUMNS)


def plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mobile plan's revenue in total, by component and per bill."""
    usage, subscribers, plans = read_mobile_tables(spark, data_dir)
    return telecom.compute_revenue_by_plan(
        telecom.compute_monthly_bills(usage, subscribers, plans), plans
    )


def drilling_region_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank oil regions by the predicted reserves of their top 50 undrilled sites."""
    sites = read_table(spark, data_dir, schemas.WELL_SITES)
    return rank_regions(sites, new_scratch_dir(spark, "drilling"))


def taxi_hourly_features(
    spark: SparkSession, data_dir: str, period: Period = defaults.HISTORY_PERIOD
) -> DataFrame:
    """Build calendar, lag and rolling features for forecasting hourly taxi orders per zone."""
    orders = read_table(spark, data_dir, schemas.TAXI_ORDERS)
    return taxi.build_hourly_features(taxi.count_hourly_orders(orders, period))


def taxi_demand_decomposition(
    spark: SparkSession, data_dir: str, period: Period = defaults.HISTORY_PERIOD
) -> DataFrame:
    """Decompose hourly taxi orders per zone into trend, weekly seasonality and residual."""
    orders = read_table(spark, data_dir, schemas.TAXI_ORDERS)
    return taxi.decompose_demand(taxi.count_hourly_orders(orders, period))


def comment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each shop comment."""
    return compute_tfidf(
        read_table(spark, data_dir, schemas.SHOP_COMMENTS), "comment_id", "body"
    )
