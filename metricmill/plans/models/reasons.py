"""Per-row explanations of a saved model's scores, for the people who act on them.

A feature's effect is the row's score minus its score with only that feature replaced by its
training mean. The method needs only predictions, so it is model-agnostic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.ranking import top_k
from metricmill.operators.reshape import union_with_label
from metricmill.plans.models.store import ModelStore, Scorer
from metricmill.plans.models.training import find_referenced_columns
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

NUM_REASONS = 3


def compute_feature_effects(scorer: Scorer, df: DataFrame) -> DataFrame:
    """Return the ``score`` and the feature's ``effect`` on it per ``row_id`` and ``feature``.

    Features are named after their source columns, and those with the same source columns are
    grouped. Scoring the ablated rows needs no shuffle. A model without features yields no effects.
    """
    model = scorer.model
    feature_means = {}
    for feature_sql, column_means in model.encoder.averages():
        name = (
            ", ".join(find_referenced_columns([feature_sql], df.columns)) or feature_sql
        )
        feature_means.setdefault(name, {}).update(column_means)

    def with_score(encoded: DataFrame, score_col: str) -> DataFrame:
        return model.predict(encoded).select(
            *encoded.columns, F.expr(scorer.score_sql).alias(score_col)
        )

    replacements = {
        column: F.when(F.col("feature") == name, mean).otherwise(F.col(column))
        for name, column_means in feature_means.items()
        for column, mean in column_means.items()
    }
    encoded = model.encoder.encode(df).select(
        F.col(scorer.key).alias("row_id"), *replacements
    )
    features = F.explode(F.lit(list(feature_means)).cast("array<string>"))
    ablated = (
        with_score(encoded, "score")
        .withColumn("feature", features)
        .withColumns(replacements)
    )
    effect = F.col("score") - F.col("without")
    return with_score(ablated, "without").select(
        "row_id", "score", "feature", effect.alias("effect")
    )


def get_top_reasons(effects: DataFrame, reasons: int = NUM_REASONS) -> DataFrame:
    """Return each row's top nonzero effects, ranked in ``place`` by magnitude, then by name."""
    key_cols = effects.drop("score", "feature", "effect").columns
    return top_k(
        effects.filter("effect != 0"),
        key_cols,
        [F.abs("effect").desc(), "feature"],
        reasons,
    )


def run_explanations(
    scoring_inputs: Mapping[str, DataFrame],
    models_dir: str,
    output_dir: str,
    run_id: object,
    version: int | None = None,
    reasons: int = NUM_REASONS,
) -> DataFrame:
    """Publish ``score_reasons`` and each feature's mean effect, and return ``score_reasons``."""
    spark = next(iter(scoring_inputs.values())).sparkSession
    effects_by_model = {
        name: compute_feature_effects(
            ModelStore(spark, f"{models_dir}/{name}").load(version), df
        )
        for name, df in scoring_inputs.items()
    }
    effects = materialize(union_with_label("model", effects_by_model))
    top_reasons = materialize(get_top_reasons(effects, reasons))
    importance = effects.groupBy("model", "feature").agg(
        F.avg("effect").alias("mean_effect"), F.avg(F.abs("effect")).alias("mean_size")
    )
    publish(
        output_dir,
        run_id,
        {"score_reasons": top_reasons, "feature_importance": importance},
    )
    return top_reasons
