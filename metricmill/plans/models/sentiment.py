"""Classify shop comments as positive or negative with a bag-of-words model.

Each term in the training comments gets a naive Bayes weight. The weights stay in a table and are
joined to the comments, so the vocabulary can be of any size. A logistic regression then calibrates
each comment's summed weights into a probability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.functions.text import words
from metricmill.operators.joins import Lookup
from metricmill.operators.reshape import union_by_name
from metricmill.plans.models.evaluation import ModelResult, build_classifier_result
from metricmill.plans.models.training import (
    Features,
    binary_label,
    fit_predict,
    logistic_regression,
    with_split,
)
from metricmill.storage.workspace import materialize

# Smoothing pseudo-count, in comments, that shrinks rare terms toward the base rate.
PRIOR_COMMENTS = 30

# Weights are summed as integer multiples of this unit so that identical bodies get identical sums.
WEIGHT_UNIT = 1e-9


def count_terms(tokenized: DataFrame) -> DataFrame:
    """Count ``comments`` and ``negatives`` per ``term`` over rows with a non-null ``target``."""
    train_terms = tokenized.filter("target IS NOT NULL").select(
        "target", F.explode("terms").alias("term")
    )
    counts = F.count("*").alias("comments"), F.sum("target").alias("negatives")
    return train_terms.groupBy("term").agg(*counts)


def comment_sentiment(comments: DataFrame) -> ModelResult:
    """Predict the probability that each comment is negative from its full body."""
    key = "comment_id"
    passthrough_cols = [key, "split", "label", "target"]
    split_df = with_split(comments, key, binary_label("is_negative"))
    tokenized = materialize(
        split_df.select(
            *passthrough_cols, F.array_distinct(words("body")).alias("terms")
        )
    )
    vocabulary = Lookup(count_terms(tokenized), ["term"])
    base_rate = vocabulary.table.agg(
        (total("negatives") + 1) / (total("comments") + 2)
    ).first()[0]

    # Calibrate on leave-one-out scores, which exclude each training comment from its term counts.
    negative_count = F.col("negatives")
    comment_count = F.col("comments")
    raw_scores = materialize(
        vocabulary.attach_to(
            tokenized.select(*passthrough_cols, F.explode_outer("terms").alias("term")),
            "left",
        )
        .groupBy(*passthrough_cols)
        .agg(
            _normalized_log_odds(negative_count, comment_count, base_rate).alias(
                "by_all"
            ),
            _normalized_log_odds(
                negative_count - F.col("target"), comment_count - 1, base_rate
            ).alias("by_others"),
        )
    )
    examples = union_by_name(
        raw_scores.filter("target IS NOT NULL").selectExpr(
            key, "target", "by_others AS evidence"
        ),
        raw_scores.selectExpr(key, "split", "label", "by_all AS evidence"),
    )
    features = Features([F.asinh("evidence")])
    predictions = fit_predict(
        examples, [key], features, logistic_regression(), prior=0.5
    )
    return build_classifier_result(
        "comment_sentiment", predictions.filter("target IS NULL"), key
    )


def _normalized_log_odds(
    negatives: Column, comments: Column, base_rate: float
) -> Column:
    """Sum the log-odds of the n known terms relative to the base rate, and divide by sqrt(n)."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability / (1 - probability))

    smoothed_rate = (negatives + PRIOR_COMMENTS * base_rate) / (
        comments + PRIOR_COMMENTS
    )
    quantized_weight = F.rint(
        (log_odds(smoothed_rate) - log_odds(F.lit(base_rate))) / WEIGHT_UNIT
    ).cast("long")
    return (
        total(quantized_weight)
        * WEIGHT_UNIT
        / F.sqrt(F.greatest(F.count_if(comments > 0), F.lit(1)))
    )
