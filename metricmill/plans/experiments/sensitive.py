"""CUPED variance reduction and daily sequential testing to shorten registered experiments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.adjustment import cuped_test
from metricmill.operators.reshape import union_by_name
from metricmill.operators.sequential import cumulative_moments_by_look, sequential_test
from metricmill.plans.experiments.registered import (
    PRE_PERIOD_CTR,
    daily_unit_counts,
    units_with_pre_period,
)
from metricmill.plans.experiments.units import CTR
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, materialize_all

EXPERIMENT_KEY = ["experiment_id"]

PRE_PERIOD_DAYS = 7

# Treatments are expected to change mean CTR by about three percentage points.
EFFECT_VARIANCE = 0.0009


def cuped_ctr_tests(
    feed: DataFrame, experiments: DataFrame, pre_period_days: int = PRE_PERIOD_DAYS
) -> DataFrame:
    """Test each experiment's pooled CTR, CUPED-adjusted using each user's pre-period activity."""
    units = units_with_pre_period(feed, experiments, pre_period_days)
    return cuped_test(
        union_by_name(units, experiments.select(EXPERIMENT_KEY)),
        CTR,
        PRE_PERIOD_CTR,
        EXPERIMENT_KEY,
    )


def daily_sequential_tests(
    feed: DataFrame, experiments: DataFrame, effect_variance: float = EFFECT_VARIANCE
) -> DataFrame:
    """Run a sequential test on user CTR at the end of each day on which an experiment has data."""
    daily_counts = materialize(
        daily_unit_counts(feed, experiments).withColumnRenamed("date", "look_date")
    )
    moments = cumulative_moments_by_look(
        daily_counts, CTR, EXPERIMENT_KEY, "user_id", "look_date"
    )
    return sequential_test(moments, EXPERIMENT_KEY, "look_date", effect_variance)


def run_early_stopping_review(
    feed: DataFrame, experiments: DataFrame, run_date: date, output_dir: str
) -> DataFrame:
    """Publish the sequential and CUPED results and summarize potential savings per experiment.

    ``stop_date`` is the first date that met the stopping rule, and ``days_saved`` counts the days
    from then to the last date with data. ``variance_removed`` is the relative variance reduction
    from CUPED, which equals the possible reduction in sample size at the same power.
    """
    sequential_results, cuped_results = materialize_all(
        daily_sequential_tests(feed, experiments), cuped_ctr_tests(feed, experiments)
    )
    publish(
        output_dir,
        run_date,
        {"daily_looks": sequential_results, "adjusted_tests": cuped_results},
    )
    stop_date = F.min(F.when(F.col("can_stop"), F.col("look_date")))
    stopping_summary = sequential_results.groupBy(EXPERIMENT_KEY).agg(
        stop_date.alias("stop_date"),
        F.datediff(F.max("look_date"), stop_date).alias("days_saved"),
    )
    variance_reduction = 1 - F.try_divide("std_error", "raw_std_error") ** 2
    return cuped_results.select(
        *EXPERIMENT_KEY, variance_reduction.alias("variance_removed")
    ).join(stopping_summary, EXPERIMENT_KEY, "left")
