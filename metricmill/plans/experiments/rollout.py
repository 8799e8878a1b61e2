"""Rollout decisions for registered experiments, from pre-period balance and treatment effect."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.operators.joins import Lookup
from metricmill.operators.significance import ALPHA, CONTROL, SIZE_COLUMNS, welch_test
from metricmill.periods import filter_before_date
from metricmill.plans.experiments.registered import units_before_and_during
from metricmill.plans.experiments.transforms import linearized_tests
from metricmill.plans.experiments.units import CTR
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

SPLIT_CHECK_DAYS = 7


def run_rollout_review(
    feed: DataFrame, experiments: DataFrame, run_date: date, output_dir: str
) -> DataFrame:
    """Return one ``decision`` per experiment, using rows dated before ``run_date``.

    ``split_p`` tests user CTR in the week before the start, when the arms should not differ.
    ``effect_p`` tests linearized likes during the experiment. Decisions are written to
    ``rollout_decisions`` with the experiment metadata, arm sizes and both t-statistics.
    """
    pre_period_units, experiment_units = units_before_and_during(
        filter_before_date(feed, run_date), experiments, SPLIT_CHECK_DAYS
    )
    decisions = materialize(
        experiments.join(
            _run_pre_period_tests(pre_period_units), "experiment_id", "left"
        )
        .join(_run_effect_tests(materialize(experiment_units)), "experiment_id", "left")
        .withColumn("decision", _rollout_decision(run_date))
    )
    publish(output_dir, str(run_date), {"rollout_decisions": decisions})
    return decisions.select(
        "experiment_id",
        "control_ctr",
        "treatment_ctr",
        "split_p",
        "effect_p",
        "decision",
    )


def _run_pre_period_tests(units: DataFrame) -> DataFrame:
    size_exprs = (f"{size} AS split_{size}" for size in SIZE_COLUMNS)
    tests = welch_test(units, "ctr", ["experiment_id"])
    return tests.selectExpr(
        "experiment_id", *size_exprs, "t_stat AS split_t", "p_value AS split_p"
    )


def _run_effect_tests(units: DataFrame) -> DataFrame:
    """Test the treatment effect on linearized likes for each experiment.

    CTR is undefined for an arm with no views, in which case ``effect_t`` and ``effect_p`` are null.
    """
    key = ["experiment_id"]
    control_totals = (
        total(name, F.col("arm") == CONTROL).alias(f"base_{name}")
        for name in CTR.counters
    )
    linearized = (
        Lookup(units.groupBy(key).agg(*control_totals), key)
        .attach_to(units)
        .withColumn(
            "linearized_likes", CTR.linearized(F.col("base_likes"), F.col("base_views"))
        )
    )
    treatment_has_views = F.isnotnull("treatment_ctr")
    return linearized_tests(linearized, key).select(
        *key,
        *SIZE_COLUMNS,
        "control_ctr",
        "treatment_ctr",
        F.when(treatment_has_views, F.col("t_stat")).alias("effect_t"),
        F.when(treatment_has_views, F.col("p_value")).alias("effect_p"),
    )


def _rollout_decision(run_date: date) -> Column:
    split_p = F.col("split_p")
    effect_p = F.col("effect_p")
    return (
        F.when(F.col("end_date") >= str(run_date), "unfinished")
        .when(split_p.isNull() | effect_p.isNull(), "no_data")
        .when(split_p <= ALPHA, "arms_differed")
        .when(effect_p > ALPHA, "inconclusive")
        .when(F.col("treatment_ctr") > F.col("control_ctr"), "roll_out")
        .otherwise("keep_control")
    )
