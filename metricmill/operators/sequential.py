"""A sequential two-sample test that stays valid over any number of interim analyses (looks).

This is the mixture sequential probability ratio test (Johari, Koomen, Pekelis and Walsh, 2017).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import FINE_EPSILON, row_sum, snap_to_zero
from metricmill.operators.joins import Lookup, join_on
from metricmill.operators.ratios import Ratio
from metricmill.operators.significance import (
    ALPHA,
    ARMS,
    SIZE_COLUMNS,
    weighted_welch_test,
)


def cumulative_moments_by_look(
    increments: DataFrame, ratio: Ratio, by: Sequence[str], unit_col: str, look_col: str
) -> DataFrame:
    """Compute each arm's moments of the cumulative per-unit ratios, for each test and look.

    ``increments`` has one row per test, ``arm``, unit and look at which the unit's counters
    increased; it is read twice. A unit's ratio is carried forward until its next increment. Units
    with the same ratio and look range are aggregated first, so fewer rows are exploded by look.
    """
    test_window = Window.partitionBy(*by)
    index_cols = {
        "_from": F.row_number().over(test_window.orderBy(look_col)),
        "_looks": F.count("*").over(test_window),
    }
    looks = Lookup(
        increments.select(*by, look_col).distinct().withColumns(index_cols),
        [*by, look_col],
    )
    unit_window = Window.partitionBy(*by, "arm", unit_col).orderBy("_from")
    intervals = looks.attach_to(increments).select(
        *by,
        "arm",
        "_from",
        F.coalesce(F.lead("_from").over(unit_window) - 1, "_looks").alias("_through"),
        F.try_divide(*(F.sum(name).over(unit_window) for name in ratio.counters)).alias(
            "_value"
        ),
    )
    interval_counts = intervals.groupBy(intervals.columns).agg(
        F.count("*").alias("_units")
    )
    exploded_df = interval_counts.withColumn(
        "_from", F.explode(F.sequence("_from", "_through"))
    )
    moments = weighted_welch_test(exploded_df, "_value", "_units", [*by, "_from"])
    return join_on(moments, looks.table, [*by, "_from"]).drop(*index_cols)


def sequential_test(
    moments: DataFrame,
    by: Sequence[str],
    look_col: str,
    prior_variance: float,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return sample sizes, ``difference``, ``log_ratio``, ``p_value`` and ``can_stop`` per look.

    The likelihood ratio compares a normal prior on the effect with the null hypothesis of no
    effect; the test is most sensitive to effects near the prior's standard deviation. The ratio is
    null if an arm has fewer than two values or both arms are constant. The p-value never increases,
    and the false positive rate across all looks is at most ``alpha``, unless the arms are tiny.
    """
    if prior_variance <= 0:
        raise ValueError("the prior variance of the effect must be positive")
    sampling_var = F.nullifzero(
        row_sum(F.try_divide(f"var_{arm}", f"n_{arm}") for arm in ARMS)
    )
    marginal_var = sampling_var + prior_variance
    difference = snap_to_zero(
        F.col("mean_control") - F.col("mean_treatment"), FINE_EPSILON
    )
    log_ratio = F.log(
        sampling_var / marginal_var
    ) / 2 + difference**2 * prior_variance / (2 * sampling_var * marginal_var)
    max_log_ratio = F.max("log_ratio").over(Window.partitionBy(*by).orderBy(look_col))
    return (
        moments.withColumns({"difference": difference, "log_ratio": log_ratio})
        .select(*by, look_col, *SIZE_COLUMNS, "difference", "log_ratio")
        .withColumn("p_value", F.exp(-F.greatest(max_log_ratio, F.lit(0.0))))
        .withColumn("can_stop", F.col("p_value") <= alpha)
    )
