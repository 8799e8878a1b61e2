"""Survival analysis of paid and organic users, treating still-active users as right-censored."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.hazards import fit_hazard_ratios
from metricmill.operators.survival import (
    kaplan_meier,
    build_life_table,
    summarize_lifetimes,
    log_rank_test,
)
from metricmill.plans.audience.lifecycle import user_lifespans
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

PAID, ORGANIC = "ads", "organic"

# The restricted mean survival time covers each user's first four weeks.
HORIZON_DAYS = 28

# The reference group is organic Android users of gender 0, aged 25 to 34.
COVARIATES = {
    "paid": f"source = '{PAID}'",
    "ios": "os = 'iOS'",
    "gender_1": "gender = 1",
    "under_25": "age BETWEEN 1 AND 24",
    "over_34": "age BETWEEN 35 AND 120",
    "incomplete_profile": (
        "(os IN ('iOS', 'Android') AND gender IN (0, 1) AND age BETWEEN 1 AND 120) IS NOT TRUE"
    ),
}


def user_survival_times(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return the survival time ``day_n`` of each paid or organic user acquired by the cutoff.

    Users seen after the cutoff are censored at the cutoff, with ``is_lost`` set to false. The log
    must extend far enough past the cutoff for active users to appear, or they count as churned.
    """
    users = user_lifespans(feed).filter(F.col("source").isin(PAID, ORGANIC))
    return users.filter(F.col("first_date") <= cutoff).withColumns(
        {
            "day_n": F.datediff(F.least("last_date", F.lit(cutoff)), "first_date"),
            "is_lost": F.col("last_date") <= cutoff,
        }
    )


def run_survival_analysis(feed: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Return each source's survival curve, with the paid vs. organic log-rank test on every row.

    Also publishes the curves with their confidence bands and a lifetime summary for each source.
    """
    life_table = materialize(
        build_life_table(
            user_survival_times(feed, cutoff), ["source"], "day_n", "is_lost"
        )
    )
    curves = kaplan_meier(life_table, ["source"], "day_n")
    summary = summarize_lifetimes(curves, ["source"], "day_n", HORIZON_DAYS)
    publish(output_dir, cutoff, {"survival_curves": curves, "lifetimes": summary})
    test_result = log_rank_test(life_table, "source", PAID, "day_n").first().asDict()
    test_columns = {
        name: F.lit(value).cast("double") for name, value in test_result.items()
    }
    return curves.drop("ci_low", "ci_high").withColumns(test_columns)


def cohort_lifetimes(feed: DataFrame, cutoff: date) -> DataFrame:
    """Summarize lifetimes by cohort week and source, with a per-week log-rank test between sources.

    Testing within a week compares its ad campaigns against users with the same follow-up time.
    """
    survival_times = user_survival_times(feed, cutoff).withColumn(
        "cohort_week", F.trunc("first_date", "week")
    )
    keys = ["cohort_week", "source"]
    life_table = materialize(build_life_table(survival_times, keys, "day_n", "is_lost"))
    summary = summarize_lifetimes(
        kaplan_meier(life_table, keys, "day_n"), keys, "day_n", HORIZON_DAYS
    )
    return summary.join(
        log_rank_test(life_table, "source", PAID, "day_n", keys[:1]), keys[:1]
    )


def survival_times_with_covariates(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return ``user_survival_times`` with ``cohort_week`` and indicators for the ``COVARIATES``.

    Covariates come from the first visit to avoid survivorship bias, since only retained users
    report later values. Timestamp ties are broken by the lowest OS, gender and age, nulls first.
    """
    profile_cols = ("os", "gender", "age")
    time_bounds = F.array(F.min("time"), F.max("time")).alias("ends")
    visits = materialize(
        feed.groupBy("user_id", "source", *profile_cols).agg(time_bounds)
    )
    first_visit = F.min(F.struct(F.col("ends")[0], *profile_cols))
    profiles = visits.groupBy("user_id").agg(
        *(first_visit[name].alias(name) for name in profile_cols)
    )
    survival_times = user_survival_times(
        visits.withColumn("time", F.explode("ends")), cutoff
    )
    flags = (F.expr(f"({sql}) IS TRUE AS {name}") for name, sql in COVARIATES.items())
    week = F.trunc("first_date", "week").alias("cohort_week")
    return survival_times.join(profiles, "user_id").select(
        *survival_times.columns, week, *flags
    )


def fit_churn_hazard_ratios(feed: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the adjusted churn hazard ratio of each covariate, stratified by cohort week.

    This separates a campaign's own effect on churn from confounders, such as targeting an age
    group with high churn.
    """
    survival_times = survival_times_with_covariates(feed, cutoff)
    ratios = fit_hazard_ratios(
        survival_times, "day_n", "is_lost", list(COVARIATES), ["cohort_week"]
    )
    return ratios.withColumnRenamed("covariate", "trait")
