"""Variance reduction for user CTR: smoothing, linearization and bucketing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.operators.ratios import bucket_ratios
from metricmill.operators.significance import ARMS, CONTROL, SIZE_COLUMNS, welch_test
from metricmill.plans.experiments.units import (
    CTR,
    PAIR_KEY,
    GroupPair,
    assign_arms,
    filter_groups,
)

SMOOTHING_VIEWS = 5
BUCKETS = 50
BUCKET_QUANTILE = 0.9


def smooth_ctr(
    units: DataFrame, groups: Sequence[int], strength: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Add ``smoothed_ctr``: CTR shrunk towards ``arm_ctr``, the pooled CTR of the unit's arm."""
    filtered_units = filter_groups(units, groups)
    # Safe to broadcast: at most one row per requested group.
    arm_ctrs = F.broadcast(
        filtered_units.groupBy("exp_group").agg(CTR.pooled().alias("arm_ctr"))
    )
    smoothed = CTR.smoothed(F.col("arm_ctr"), strength)
    return filtered_units.join(arm_ctrs, "exp_group").withColumn(
        "smoothed_ctr", smoothed
    )


def linearize_likes(
    units: DataFrame, pairs: Sequence[GroupPair], per_date: str | None = None
) -> DataFrame:
    """Assign units to group pairs and add ``linearized_likes = likes - control_ctr * views``.

    ``control_ctr`` is the pooled CTR of the pair's control arm. If ``per_date`` names a date
    column, the control CTR is computed separately for each date.
    """
    keys = [*PAIR_KEY, per_date] if per_date else list(PAIR_KEY)
    paired_units = assign_arms(units, pairs)
    control_aggs = {
        f"control_{name}": total(name, F.col("arm") == CONTROL) for name in CTR.counters
    }
    control_totals = paired_units.groupBy(keys).agg(
        *(expr.alias(name) for name, expr in control_aggs.items())
    )
    derived_cols = {
        "control_ctr": F.try_divide(*control_aggs),
        "linearized_likes": CTR.linearized(*map(F.col, control_aggs)),
    }
    # Safe to broadcast: at most one row per requested pair and calendar date.
    return (
        paired_units.join(F.broadcast(control_totals), keys)
        .withColumns(derived_cols)
        .drop(*control_aggs)
    )


def linearized_tests(linearized_units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test on linearized likes and report each arm's pooled CTR.

    Sample sizes include all units, even those with a null value because the control arm has no
    views.
    """
    pooled_ctrs = {f"{arm}_ctr": CTR.pooled(F.col("arm") == arm) for arm in ARMS}
    unit_counts = {f"units_{arm}": F.count_if(F.col("arm") == arm) for arm in ARMS}
    sample_sizes = (
        F.col(name).alias(size_col) for name, size_col in zip(unit_counts, SIZE_COLUMNS)
    )
    results = welch_test(
        linearized_units, "linearized_likes", by, **pooled_ctrs, **unit_counts
    )
    return results.select(*by, *sample_sizes, *pooled_ctrs, "t_stat", "p_value")


def bucketize(units: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Compute pooled ``bucket_ctr`` and ``ctr9`` (0.9 quantile) per arm and user hash bucket."""
    summary = bucket_ratios(
        units, CTR, ["exp_group"], "user_id", num_buckets, BUCKET_QUANTILE
    )
    return summary.withColumnsRenamed(
        {"num_units": "num_users", "pooled": "bucket_ctr", "quantile": "ctr9"}
    )
