"""Paired significance tests that compare a new model with an old one on the same rows.

The input has a ``label`` and the scores ``old`` and ``new``; rows missing any of these are dropped.
Each test returns one row with the sample size ``judged``, the models' metrics ``old`` and ``new``,
the ``gain`` (positive if the new model is better), its ``std_error`` and a two-sided ``p_value``.
Pairing removes shared sampling noise, so it detects far smaller gains than an unpaired test.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.distributions import normal_two_sided_p, t_two_sided_p
from metricmill.functions.numeric import FINE_EPSILON, finite, snap_to_zero, total
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import with_running_totals
from metricmill.storage.workspace import materialize

SIDES = ("old", "new")


def compare_errors(rows: DataFrame) -> DataFrame:
    """Run a paired t-test on absolute errors. The p-value is null if the gains are constant."""
    old_error, new_error = (F.abs(F.col(side) - F.col("label")) for side in SIDES)
    stats_df = _drop_incomplete_rows(rows).agg(
        F.count("*").alias("judged"),
        F.avg(old_error).alias("old"),
        F.avg(new_error).alias("new"),
        F.avg(old_error - new_error).alias("gain"),
        F.sqrt(F.try_divide(F.var_samp(old_error - new_error), F.count("*"))).alias(
            "std_error"
        ),
    )
    return stats_df.withColumn(
        "p_value", t_two_sided_p(_z_score(), F.col("judged") - 1)
    )


def compare_roc_areas(rows: DataFrame) -> DataFrame:
    """Compare ROC AUCs for 0/1 labels with the test of DeLong, DeLong and Clarke-Pearson (1988).

    A row's placement value is the fraction of the opposite class that a model ranks correctly
    against it, with ties counting half. Computing it from running totals avoids a cross join. The
    AUCs are null unless both classes occur, and ``std_error`` unless each occurs at least twice.
    """
    labelled_df = _drop_incomplete_rows(rows).filter("label IN (0, 1)")
    counts_df = materialize(labelled_df.groupBy("label", *SIDES).count())
    placement_lookup = _compute_placement_values(counts_df)
    for side in SIDES:
        keyed_df = counts_df.withColumns({"side": F.lit(side), "score": F.col(side)})
        joined_df = placement_lookup.attach_to(keyed_df).withColumn(
            side, F.col("placement")
        )
        counts_df = joined_df.select(counts_df.columns)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    gain = F.col("new") - F.col("old")
    gains_differ = F.max(gain) - F.min(gain) > FINE_EPSILON
    gain_variance = F.when(
        gains_differ, F.abs(weighted_mean(gain**2) - weighted_mean(gain) ** 2)
    ).otherwise(0.0)
    class_stats_df = counts_df.groupBy("label").agg(
        F.sum("count").alias("size"),
        *(weighted_mean(F.col(side)).alias(side) for side in SIDES),
        F.try_divide(gain_variance, F.sum("count") - 1).alias("variance"),
    )
    # The mean placement value of either class equals the AUC.
    stats_df = class_stats_df.agg(
        total("size").alias("judged"),
        *(F.avg(side).alias(side) for side in SIDES),
        snap_to_zero(F.avg(gain), FINE_EPSILON).alias("gain"),
        F.when(F.count("variance") == 2, F.sqrt(F.sum("variance"))).alias("std_error"),
    )
    return stats_df.withColumn("p_value", normal_two_sided_p(F.abs(_z_score())))


def _compute_placement_values(counts_df: DataFrame) -> Lookup:
    """Build a lookup of placement values keyed by ``side``, ``label`` and ``score``."""
    scores_df = counts_df.withColumnRenamed("label", "held").unpivot(
        ["held", "count"], list(SIDES), "side", "score"
    )
    opposite_counts_df = (
        scores_df.withColumn("label", F.explode(F.lit([0.0, 1.0])))
        .groupBy("side", "label", "score")
        .agg(total("count", F.col("held") != F.col("label")).alias("rivals"))
    )
    ranked_df = with_running_totals(
        opposite_counts_df, ["side", "label"], ["score"], F.col("rivals")
    )
    fraction_below = F.try_divide(
        F.col("total_before") + F.col("rivals") / 2, F.col("group_total")
    )
    placement = F.when(F.col("label") == 1, fraction_below).otherwise(
        1 - fraction_below
    )
    join_keys = ["side", "label", "score"]
    return Lookup(ranked_df.select(*join_keys, placement.alias("placement")), join_keys)


def _drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(finite(name).alias(name) for name in ("label", *SIDES))
    ).dropna()


def _z_score() -> Column:
    return F.try_divide("gain", "std_error")
