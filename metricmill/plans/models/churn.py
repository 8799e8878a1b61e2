"""Churn prediction for bank customers and feed users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import AUDIENCES, count_likes
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.text import clean_label_sql
from metricmill.functions.times import utc_date
from metricmill.periods import Period, within
from metricmill.plans.models.evaluation import (
    ModelResult,
    classifier_quality,
    build_classifier_result,
)
from metricmill.plans.models.training import (
    Features,
    binary_label,
    fit_predict,
    logistic_regression,
    with_split,
)
from metricmill.storage.workspace import materialize

BANK_FEATURES = Features(
    numeric=[
        "ln(age)",
        "asinh(income)",
        "asinh(balance)",
        "credit_score",
        "tenure_years",
        "is_active",
    ],
    # Churn is not monotonic in the number of products, so treat the count as categorical.
    categorical=[
        "products",
        "city",
        *map(clean_label_sql, ("family_status", "education")),
    ],
)


def bank_churn(customers: DataFrame) -> ModelResult:
    """Predict each customer's churn probability for targeting retention campaigns."""
    dataset = with_split(customers, "customer_id", binary_label("churned"))
    estimates = fit_predict(
        dataset, ["customer_id"], BANK_FEATURES, logistic_regression(), prior=0.5
    )
    return build_classifier_result("bank_churn", estimates, "customer_id")


def predict_feed_churn(feed: DataFrame, week_start: date) -> ModelResult:
    """Predict next-week churn (``gone``) for users active in the week of ``week_start``, a Monday.

    Each earlier active user-week is a training example, labelled by the following week's activity.
    Features use only past data, so rows from the predicted week are used only for evaluation.
    """
    if week_start.weekday() != 0:
        raise ValueError(f"{week_start} is not a Monday")
    user_weeks = _build_user_week_features(
        within(feed, Period(date.min, week_start + timedelta(13)))
    )
    dataset = materialize(
        user_weeks.filter(F.col("week") <= week_start).withColumn(
            "target", F.when(F.col("week") < week_start, F.col("gone"))
        )
    )
    features = Features(
        [
            *map(
                F.log1p,
                ["active_days", "actions", "days_last_week", "days_before", "tenure"],
            ),
            F.col("likes") / F.col("actions"),
            F.try_divide("weeks_before", "tenure"),
            "last_weekday",
            *AUDIENCES,
        ]
    )
    estimates = fit_predict(
        dataset, ["user_id", "week"], features, logistic_regression(), prior=0.5
    )
    predictions = materialize(
        estimates.filter(F.col("week") == week_start).selectExpr(
            "user_id", "int(active_days) AS active_days", "gone", "estimate AS score"
        )
    )
    return ModelResult(
        "feed_churn", predictions, classifier_quality(predictions, "gone")
    )


def _build_user_week_features(feed: DataFrame) -> DataFrame:
    """Build current and historical activity features and a churn label per active user-week."""
    audience_counts = (
        F.count_if(F.col(column) == value).alias(audience)
        for audience, (column, value) in AUDIENCES.items()
    )
    user_weeks = (
        feed.groupBy("user_id", utc_date().alias("date"))
        .agg(F.count("*").alias("actions"), count_likes(), *audience_counts)
        .groupBy("user_id", F.trunc("date", "week").alias("week"))
        .agg(
            F.count("*").alias("active_days"),
            F.weekday(F.max("date")).alias("last_weekday"),
            *sum_aggregates("actions", "likes"),
            *(
                (F.sum(audience) / F.sum("actions")).alias(audience)
                for audience in AUDIENCES
            ),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    active_prev_week = F.datediff("week", F.lag("week").over(user_window)) == 7
    active_next_week = F.datediff(F.lead("week").over(user_window), "week") == 7
    return user_weeks.withColumns(
        {
            "days_last_week": F.when(
                active_prev_week, F.lag("active_days").over(user_window)
            ).otherwise(0),
            "days_before": F.sum("active_days").over(user_window)
            - F.col("active_days"),
            "weeks_before": F.row_number().over(user_window) - 1,
            "tenure": F.datediff("week", F.min("week").over(user_window)) / 7,
            "gone": F.when(active_next_week, 0).otherwise(1),
        }
    )
