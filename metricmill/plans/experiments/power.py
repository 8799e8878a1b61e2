"""Simulation-based power analysis for choosing a CTR test before an experiment.

Untreated users are repeatedly re-randomized, and the simulated treatment arm's likes are reduced by
a known percentage. At zero loss, the rejection rate estimates the test's false positive rate;
otherwise it estimates its power.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.operators.joins import Lookup
from metricmill.operators.reshape import unpivot_metrics, union_by_name
from metricmill.operators.significance import (
    ALPHA,
    ARMS,
    CONTROL,
    mann_whitney_test,
    weighted_welch_test,
)
from metricmill.operators.thinning import simulate_thinned_splits
from metricmill.periods import Period, within
from metricmill.plans.experiments.transforms import SMOOTHING_VIEWS
from metricmill.plans.experiments.units import (
    CTR,
    GroupPair,
    filter_groups,
    format_run_label,
    user_ctr,
    with_ctr,
)
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, materialize_to_storage

LOSSES_PCT = (0, 5, 20)
REPLICATES = 1000

TRIAL_KEY = ("loss_pct", "replicate")


def run_power_analysis(
    feed: DataFrame,
    period: Period,
    pair: GroupPair,
    output_dir: str,
    losses_pct: Sequence[int] = LOSSES_PCT,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return the rejection rate across replicates for each loss percentage and ``method``.

    Uses all units with views from both arms. An undefined test counts as not rejected. Writes
    per-replicate p-values to ``power_replicates`` and the result to ``power_summary``.
    """
    units = materialize(
        user_ctr(filter_groups(within(feed, period), pair)).filter("views > 0")
    )
    splits = simulate_thinned_splits(
        units, "likes", ["views"], losses_pct, replicates, seed
    )
    trial_placeholders = feed.sparkSession.range(1, replicates + 1).select(
        F.explode(F.lit(sorted(set(losses_pct)))).alias("loss_pct"),
        F.col("id").cast("int").alias("replicate"),
    )
    p_values = materialize(
        run_trial_tests(
            union_by_name(materialize_to_storage(splits, "splits"), trial_placeholders)
        )
    )
    summary = p_values.groupBy("loss_pct", "method").agg(
        F.lit(units.count()).cast("bigint").alias("num_units"),
        (F.count_if(F.col("p_value") <= ALPHA) / replicates).alias("rejected_share"),
    )
    tables = {"power_replicates": p_values, "power_summary": summary}
    publish(output_dir, format_run_label(period, [pair], seed), tables)
    return summary


def run_trial_tests(splits: DataFrame) -> DataFrame:
    """Compute the ``p_value`` per trial and ``method``, using ``units`` as a frequency weight."""
    metrics = ["ctr", "smoothed", "linearized"]
    metric_values = unpivot_metrics(
        _with_metrics(splits), [*TRIAL_KEY, "arm", "units"], metrics
    )
    welch_results = weighted_welch_test(
        metric_values, "value", "units", [*TRIAL_KEY, "metric"]
    )
    mann_whitney_results = mann_whitney_test(
        with_ctr(splits), "ctr", TRIAL_KEY, weight="units"
    )
    return union_by_name(
        welch_results.select(
            *TRIAL_KEY, F.concat("metric", F.lit("_welch")).alias("method"), "p_value"
        ),
        mann_whitney_results.select(
            *TRIAL_KEY, F.lit("ctr_mann_whitney").alias("method"), "p_value"
        ),
    )


def _with_metrics(splits: DataFrame) -> DataFrame:
    """Add raw CTR, smoothed CTR and linearized likes columns.

    Each metric is a single ratio of integers, so rounding adds no variance to a constant sample.
    """
    totals = splits.groupBy(*TRIAL_KEY).agg(
        *(
            total(F.col(name) * F.col("units"), F.col("arm") == arm).alias(
                f"{arm}_{name}"
            )
            for arm in ARMS
            for name in CTR.counters
        )
    )
    arm_likes, arm_views = (
        F.when(F.col("arm") == CONTROL, F.col(f"control_{name}"))
        .otherwise(F.col(f"treatment_{name}"))
        .cast("double")
        for name in CTR.counters
    )
    metrics = {
        "ctr": CTR.per_row(),
        "smoothed": F.try_divide(
            F.col("likes") * arm_views + SMOOTHING_VIEWS * arm_likes,
            (F.col("views") + SMOOTHING_VIEWS) * arm_views,
        ),
        "linearized": CTR.linearized(F.col("control_likes"), F.col("control_views")),
    }
    return Lookup(totals, TRIAL_KEY).attach_to(splits).withColumns(metrics)
