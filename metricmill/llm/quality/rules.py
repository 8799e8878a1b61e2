"""Document quality evaluation using fixed thresholds and per-stratum robust Mahalanobis distance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.common.frames import pack_rows, unpack_rows
from metricmill.llm.quality.mcd import (
    chi_square_quantile,
    fit_mcd,
    shrinkage_metric,
    squared_mahalanobis_distance,
)
from metricmill.llm.quality.statistics import RESOLUTIONS, feature_vector, text_counts
from metricmill.operators.joins import Lookup
from metricmill.storage.workspace import materialize

STRATUM_KEY = ["lang", "source"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents.

    ``tail`` is the probability that a normally distributed sample exceeds the distance threshold.
    A stratum with ``even_peers`` distinct documents is weighted equally with its parent stratum.
    Distances are scaled down for texts shorter than ``steady_words`` to allow for sampling variance.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tail: float = 1e-6
    even_peers: int = 20
    steady_words: int = 100

    def base_failed(self, counts: Column) -> Column:
        """Return whether the text is too short or too repetitive, regardless of its stratum."""
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``distance`` is the Mahalanobis distance from the MCD estimate of documents with the same
    ``lang`` and ``source`` that pass the fixed thresholds. Smaller groups are shrunk more strongly
    towards the language estimate, which is in turn shrunk towards the corpus estimate. ``distance``
    is null only if no document passes.

    Null or empty text has no words and is rejected. A null language or source forms its own group.
    Texts are never truncated. Duplicate rows are each evaluated but count only once during fitting,
    where ties are broken in favour of the smaller vector. Empty input returns no rows.
    ``doc_id`` is only passed through, and other columns are ignored.
    """
    counts_df = _compute_text_counts(docs)
    return _apply_rules(counts_df, _fit(counts_df, rules), rules).select(
        "doc_id", "counts.*", "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Text counts are recomputed within each partition, which is cheaper than shuffling the texts.
    """
    estimates = _fit(_compute_text_counts(docs), rules)
    counts_df = pack_rows(docs, *STRATUM_KEY, text_counts("text").alias("counts"))
    return unpack_rows(_apply_rules(counts_df, estimates, rules).filter("kept"))


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", *STRATUM_KEY, text_counts("text").alias("counts"))
    )


def _fit(counts_df: DataFrame, rules: QualityRules) -> Lookup:
    """Fit an MCD estimate per language and source, shrunk towards those of its parent strata."""
    strata = F.array(
        F.lit(0).cast("long"),
        *(
            F.xxhash64(F.lit(depth), F.to_json(F.struct(*STRATUM_KEY[:depth])))
            for depth in (1, 2)
        ),
    )
    counts = F.col("counts")
    points = counts_df.filter(~rules.base_failed(counts)).select(
        F.explode(strata).alias("stratum"), feature_vector(counts).alias("vector")
    )
    estimates = Lookup(fit_mcd(points, RESOLUTIONS), ["stratum"])
    groups = counts_df.select(*STRATUM_KEY).distinct()
    group_strata = groups.select(
        *STRATUM_KEY, F.posexplode(strata).alias("depth", "stratum")
    )
    hierarchy = F.sort_array(
        F.collect_list(F.struct("depth", "size", "centre", "scatter"))
    )
    hierarchies = (
        estimates.attach_to(group_strata)
        .groupBy(*STRATUM_KEY)
        .agg(hierarchy.alias("nested"))
    )
    metrics = hierarchies.withColumn(
        "metric", shrinkage_metric(F.col("nested"), rules.even_peers)
    )
    return Lookup(metrics.select(*STRATUM_KEY, "metric.*"), STRATUM_KEY)


def _apply_rules(
    counts_df: DataFrame, estimates: Lookup, rules: QualityRules
) -> DataFrame:
    counts = F.col("counts")
    threshold = chi_square_quantile(1 - rules.tail, len(RESOLUTIONS)) ** 0.5
    length_factor = F.least(counts["n_words"] / rules.steady_words, F.lit(1.0))
    return (
        estimates.attach_to(counts_df, "left")
        .withColumns(
            {"vector": feature_vector(counts), "base_failed": rules.base_failed(counts)}
        )
        .withColumn(
            "distance",
            F.sqrt(squared_mahalanobis_distance(len(RESOLUTIONS)) * length_factor),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= threshold),
        )
    )
