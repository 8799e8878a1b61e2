"""Evaluate models on held-out data and report their metrics."""

import logging
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.operators.ranking import quantile_bin, rank_distinct_values
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.models.training import TEST
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

logger = logging.getLogger(__name__)

# A metric is ``None`` when it is undefined on the held-out data.
QualityMetrics = dict[str, float | None]


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions for all rows and its evaluation metrics on held-out data."""

    name: str
    predictions: DataFrame
    quality: QualityMetrics

    def report(self, output_dir: str) -> DataFrame:
        """Log the metrics, write them to ``model_quality`` and return the predictions."""
        logger.info("%s: %s", self.name, self.quality)
        spark = self.predictions.sparkSession
        metrics_df = create_literal_df(
            spark, self.quality.items(), "measure string, value double"
        )
        publish(output_dir, self.name, {"model_quality": metrics_df})
        return self.predictions


def held_out(predictions: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return predictions.filter(F.col("split") == TEST)


def compute_metrics(rows: DataFrame, **metrics: Column) -> QualityMetrics:
    """Evaluate the named aggregate expressions and return their values as a dict."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in metrics.items())).first().asDict()
    )


def mean_absolute_error(prediction_col: str, label_col: str = "label") -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return F.avg(F.abs(F.col(prediction_col) - F.col(label_col)))


def root_mean_squared_error(prediction_col: str, label_col: str = "label") -> Column:
    """Return an aggregate expression for RMSE, which weights large errors more heavily."""
    return F.sqrt(F.avg((F.col(prediction_col) - F.col(label_col)) ** 2))


def classifier_quality(rows: DataFrame, label: str = "label") -> QualityMetrics:
    """Compute the ROC AUC of ``score`` and F1 at a threshold of 0.5."""
    predicted = F.col("score") >= 0.5
    actual = F.col(label) == 1
    true_positives = F.count_if(predicted & actual)
    f1 = F.try_divide(2 * true_positives, F.count_if(predicted) + F.count_if(actual))
    metrics = compute_metrics(rows, f1=f1, has_both=F.min(label) < F.max(label))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label, numBins=0
    )
    return {
        "roc_auc": evaluator.evaluate(rows) if metrics["has_both"] else None,
        "f1": metrics["f1"],
    }


def compute_gains_table(rows: DataFrame, bands: int = 10) -> DataFrame:
    """Compute a cumulative gains and lift table from ``score`` and a 0/1 ``label``.

    Rows are split into ``bands`` quantile bins, with the highest scores in band 1. Ties share a
    band, and any bands left empty are omitted. A band's ``mean_score`` is close to its ``rate`` if
    the scores are calibrated. ``reach`` and ``recall`` are the fractions of all rows and of all
    positives scoring at least ``least_score``, and ``lift`` is ``recall / reach``. Rows with a null
    score or label are dropped.
    """
    valid_df = rows.select("score", "label").dropna()
    band_stats = (
        rank_distinct_values(valid_df, [], "score", F.sum("label").alias("positives"))
        .groupBy((bands - quantile_bin(bands)).alias("band"))
        .agg(
            F.min("score").alias("least_score"),
            F.sum("ties").alias("scored"),
            F.sum("positives").alias("positives"),
            (F.sum(F.col("score") * F.col("ties")) / F.sum("ties")).alias("mean_score"),
        )
    )

    def cumulative_share(count_col: str) -> Column:
        running_total = F.sum(count_col).over(Window.orderBy("band"))
        return F.try_divide(running_total, F.sum(count_col).over(Window.partitionBy()))

    rate = F.col("positives") / F.col("scored")
    reach = cumulative_share("scored")
    recall = cumulative_share("positives")
    metrics = {"rate": rate, "reach": reach, "recall": recall, "lift": recall / reach}
    return band_stats.withColumns(metrics)


def build_classifier_result(
    name: str, estimates: DataFrame, key_col: str
) -> ModelResult:
    """Build a binary classifier's result with a ``score`` and a 0/1 ``prediction`` per key."""
    predictions = materialize(
        estimates.selectExpr(
            key_col,
            "split",
            "label",
            "estimate AS score",
            "int(estimate >= 0.5) AS prediction",
        )
    )
    return ModelResult(name, predictions, classifier_quality(held_out(predictions)))
