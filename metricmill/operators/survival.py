"""Survival analysis for right-censored data.

Subjects are first aggregated by group and duration. Durations are discrete (e.g. whole days), so
all window functions run over a small life table regardless of the number of subjects.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.distributions import chi_square_1df_p
from metricmill.functions.numeric import sum_aggregates, total
from metricmill.operators.significance import ALPHA


def build_life_table(
    subjects: DataFrame, by: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Count the ``lost``, ``censored`` and ``at_risk`` subjects per group and duration.

    A subject censored at a given duration still counts as at risk at that duration.
    """
    exit_counts = subjects.groupBy(*by, duration_col).agg(
        F.count_if(event_col).alias("lost"),
        F.count_if(~F.col(event_col)).alias("censored"),
    )
    risk_set_window = Window.partitionBy(*by).orderBy(F.desc(duration_col))
    at_risk = F.sum(F.col("lost") + F.col("censored")).over(risk_set_window)
    return exit_counts.select(
        *by, duration_col, at_risk.alias("at_risk"), "lost", "censored"
    )


def kaplan_meier(
    life_table: DataFrame, by: Sequence[str], duration_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Add the Kaplan-Meier ``survival`` estimate, ``ci_low`` and ``ci_high`` to a life table.

    The interval uses Greenwood's formula on the log-log scale and is null where survival is 0 or 1.
    """
    cumulative_window = Window.partitionBy(*by).orderBy(duration_col)
    at_risk = F.col("at_risk").cast("double")
    lost = F.col("lost")
    survival = F.col("survival")
    variance = F.sum(F.try_divide(lost, at_risk * (at_risk - lost))).over(
        cumulative_window
    )
    ci_exponent = F.exp(
        F.try_divide(
            NormalDist().inv_cdf(alpha / 2) * F.sqrt(variance), F.log(survival)
        )
    )
    curves = life_table.withColumn(
        "survival", F.product(1 - lost / at_risk).over(cumulative_window)
    )
    return curves.withColumns(
        {"ci_low": survival**ci_exponent, "ci_high": survival ** (1 / ci_exponent)}
    )


def summarize_lifetimes(
    curves: DataFrame, by: Sequence[str], duration_col: str, horizon: int
) -> DataFrame:
    """Return ``subjects``, ``lost``, ``median`` and ``restricted_mean`` for each survival curve.

    The median is null if survival stays above 0.5. The restricted mean truncates lifetimes at
    ``horizon``; a curve that ends earlier has its last value carried forward.
    """
    previous_survival = F.lag("survival", 1, 1.0).over(
        Window.partitionBy(*by).orderBy(duration_col)
    )
    time_to_horizon = F.greatest(horizon - F.col(duration_col), F.lit(0))
    reached_median = F.round("survival", 12) <= 0.5
    return (
        curves.withColumn("_fall", previous_survival - F.col("survival"))
        .groupBy(*by)
        .agg(
            F.max("at_risk").alias("subjects"),
            *sum_aggregates("lost"),
            F.min(F.when(reached_median, F.col(duration_col))).alias("median"),
            (horizon - F.sum(F.col("_fall") * time_to_horizon)).alias(
                "restricted_mean"
            ),
        )
    )


def log_rank_test(
    life_table: DataFrame,
    group_col: str,
    first_group: object,
    duration_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the log-rank ``chi2`` and ``p_value`` comparing ``first_group`` with all other groups.

    Ties use the hypergeometric variance. Both results are null if the variance is 0, for example
    when either side is empty or no events occur.
    """
    is_first_group = F.col(group_col) == first_group
    exits = F.col("lost") + F.col("censored")
    risk_set_window = Window.partitionBy(*by).orderBy(F.desc(duration_col))
    risk_sets = life_table.groupBy(*by, duration_col).agg(
        *sum_aggregates("lost"),
        total("lost", is_first_group).alias("first_lost"),
        F.sum(F.sum(exits)).over(risk_set_window).alias("at_risk"),
        F.sum(total(exits, is_first_group))
        .over(risk_set_window)
        .alias("first_at_risk"),
    )
    lost, at_risk = F.col("lost"), F.col("at_risk")
    share = F.col("first_at_risk") / at_risk
    excess_events = F.sum(F.col("first_lost") - lost * share)
    variance = F.sum(
        lost * share * (1 - share) * F.try_divide(at_risk - lost, at_risk - 1)
    )
    results = risk_sets.groupBy(*by).agg(
        F.try_divide(excess_events**2, variance).alias("chi2")
    )
    return results.withColumn("p_value", chi_square_1df_p(F.col("chi2")))
