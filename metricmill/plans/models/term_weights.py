"""Negative-sentiment term weights from a logistic regression on TF-IDF over the full vocabulary.

The model is a single table of terms. It is saved as is and joined to texts to score them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.functions.distributions import sigmoid
from metricmill.functions.numeric import total
from metricmill.functions.text import words
from metricmill.operators.joins import Lookup
from metricmill.operators.sparse_logistic import INTERCEPT, fit_sparse_logistic
from metricmill.plans.models.evaluation import ModelResult, classifier_quality, held_out
from metricmill.plans.models.reasons import NUM_REASONS
from metricmill.plans.models.sentiment import comment_sentiment
from metricmill.plans.models.training import SCORE_DECIMALS, binary_label, with_split
from metricmill.plans.studies.comments import inverse_document_frequency, compute_tfidf
from metricmill.storage import files
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, get_shared_dir

NAME = "comment_terms"


def fit_term_weights(texts: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """Fit on labelled texts; return ``df``, ``idf`` and ``weight`` per ``term``, however rare.

    The intercept is stored as the term ``(intercept)``, which is treated as present in every text.
    """
    labelled_df = texts.filter(F.isnotnull(label))
    tfidf = compute_tfidf(labelled_df, key, text).select(key, "term", "weight")
    weights = fit_sparse_logistic(
        labelled_df.select(key, label).toDF("example", "label"),
        tfidf.toDF("example", "feature", "value"),
    ).toDF("term", "df", "weight")
    idf = inverse_document_frequency(weights.agg(F.max("df")).scalar())
    return weights.select("term", "df", idf.alias("idf"), "weight")


def score_texts(weights: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """Return the non-text columns, which must form a unique key, and the probability of label 1.

    Out-of-vocabulary terms are ignored. A model without weights yields a null ``score``.
    """
    return (
        _compute_weighted_terms(weights, texts, text)
        .groupBy(texts.drop(text).columns)
        .agg(_score())
    )


def explain_texts(
    weights: DataFrame, texts: DataFrame, text: str, reasons: int = NUM_REASONS
) -> DataFrame:
    """Score like ``score_texts`` and add ``telling_terms``, the top positively contributing terms.

    Terms are space-separated, largest contribution first, with ties broken by term. The string is
    empty if no term raises the score.
    """
    key_cols = texts.drop(text).columns
    contribution = F.when(F.col("term") != INTERCEPT, F.col("value") * F.col("weight"))
    rank = F.row_number().over(
        Window.partitionBy(key_cols).orderBy(F.desc(contribution), "term")
    )
    top_term = F.when(
        (contribution > 0) & (F.col("_place") <= reasons), F.struct("_place", "term")
    )
    top_terms_str = F.array_join(F.sort_array(F.collect_list(top_term))["term"], " ")
    ranked_terms = _compute_weighted_terms(weights, texts, text).withColumn(
        "_place", rank
    )
    return ranked_terms.groupBy(key_cols).agg(
        _score(), top_terms_str.alias("telling_terms")
    )


def load_term_weights(spark: SparkSession, models_dir: str) -> DataFrame:
    """Load the term weights that ``train_comment_model`` saved under ``models_dir``."""
    if not files.list_names(spark, f"{models_dir}/model_quality/run={NAME}"):
        raise FileNotFoundError(
            f"{models_dir} holds no finished model of comment terms"
        )
    return spark.read.parquet(f"{models_dir}/term_weights/run={NAME}")


def run_comment_triage(
    comments: DataFrame,
    models_dir: str,
    output_dir: str,
    run_id: object,
    reasons: int = NUM_REASONS,
) -> DataFrame:
    """Publish and return explained ``comment_scores`` for unrated comments from the saved model."""
    weights = load_term_weights(comments.sparkSession, models_dir)
    unrated = comments.filter(binary_label("is_negative").isNull())
    texts = unrated.select("comment_id", "posted_at", "body")
    scores = materialize(explain_texts(weights, texts, "body", reasons))
    publish(output_dir, run_id, {"comment_scores": scores})
    return scores


def train_comment_model(comments: DataFrame, output_dir: str) -> DataFrame:
    """Fit and publish ``term_weights``; report holdout metrics against a naive Bayes baseline."""
    spark, key = comments.sparkSession, "comment_id"
    split_df = with_split(comments, key, binary_label("is_negative"))
    get_shared_dir(spark)
    fit = partial(fit_term_weights, split_df, key, "body", "target")
    weights, baseline = run_concurrently(
        spark, [fit, partial(comment_sentiment, comments)]
    )
    publish(output_dir, NAME, {"term_weights": weights})
    scores = materialize(
        score_texts(weights, held_out(split_df).select(key, "label", "body"), "body")
    )
    metrics = classifier_quality(scores.filter("score IS NOT NULL"))
    baseline_metrics = {
        f"naive_bayes_{name}": value for name, value in baseline.quality.items()
    }
    ModelResult(NAME, scores, metrics | baseline_metrics).report(output_dir)
    return weights


def _compute_weighted_terms(
    weights: DataFrame, texts: DataFrame, text: str
) -> DataFrame:
    """Return the unnormalized TF-IDF value per text and distinct term, including the intercept."""
    key_cols = texts.drop(text).columns
    terms = F.explode(F.array_append(words(text), INTERCEPT)).alias("term")
    term_counts = texts.select(*key_cols, terms).groupBy(*key_cols, "term").count()
    weighted_terms = Lookup(weights, ["term"]).attach_to(term_counts, "left")
    return weighted_terms.withColumn("value", F.col("count") * F.col("idf"))


def _score() -> Column:
    is_word = F.col("term") != INTERCEPT
    tfidf = F.col("value")
    l2_norm = F.sqrt(total(tfidf**2, is_word))
    dot_product = F.zeroifnull(
        F.try_divide(total(tfidf * F.col("weight"), is_word), l2_norm)
    )
    margin = F.max(F.when(~is_word, F.col("weight"))) + dot_product
    return F.round(sigmoid(margin), SCORE_DECIMALS).alias("score")
