"""Experiment diagnostics: segment breakdowns, daily trends and pre-period comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import utc_date, week_start
from metricmill.operators.mixture import fit_binomial_mixture
from metricmill.operators.ranking import exact_quantile, rank_distinct_values
from metricmill.operators.reshape import (
    SLICE_COLUMNS,
    unpivot_dimensions,
    union_by_name,
)
from metricmill.operators.significance import (
    ALPHA,
    ARMS,
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    moment_aggregates,
    student_from_moments,
    welch_test,
)
from metricmill.periods import Period, within
from metricmill.plans.experiments.transforms import linearize_likes, linearized_tests
from metricmill.plans.experiments.units import (
    CTR,
    PAIR_KEY,
    GroupPair,
    assign_arms,
    create_pairs_df,
    user_ctr,
    with_ctr,
)

SEGMENT_DIMENSIONS = ("os", "source", "gender", "country")
QUANTILE_LEVELS = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def segment_tests(
    feed: DataFrame,
    pairs: Sequence[GroupPair],
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Run Welch's t-test on user CTR per pair and segment, without multiple-testing correction."""
    unit_key = ["exp_group", "user_id"]
    unpivoted = unpivot_dimensions(
        user_ctr(feed, *dimensions), [*unit_key, *CTR.counters], dimensions
    )
    units = with_ctr(
        unpivoted.groupBy(*SLICE_COLUMNS, *unit_key).agg(*sum_aggregates(*CTR.counters))
    ).filter("views > 0")
    key = [*PAIR_KEY, *SLICE_COLUMNS]
    tests = welch_test(assign_arms(units, pairs), "ctr", key)
    return tests.select(*key, *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "df", "p_value")


def weekly_pair_tests(feed: DataFrame) -> DataFrame:
    """Run Student's t-test on user CTR for each pair of arms in each week.

    Users are aggregated to three moments per week and arm; only those aggregates are self-joined.
    """
    units = user_ctr(
        feed.filter("exp_group IS NOT NULL"), week_start().alias("week_start")
    )
    moments_a, moments_b = (
        units.filter("views > 0")
        .groupBy("week_start", "exp_group")
        .agg(*moment_aggregates(F.col("ctr"), arm))
        .withColumnRenamed("exp_group", group_col)
        for arm, group_col in zip(ARMS, ("group_a", "group_b"))
    )
    return student_from_moments(
        moments_a.join(moments_b, "week_start").filter("group_a < group_b")
    ).select(
        "week_start",
        "group_a",
        "group_b",
        F.col("n_control").alias("n_a"),
        F.col("n_treatment").alias("n_b"),
        "t_stat",
        "p_value",
        (F.col("p_value") <= ALPHA).alias("rejected"),
    )


def cumulative_tests(
    feed: DataFrame, period: Period, pairs: Sequence[GroupPair]
) -> DataFrame:
    """Test cumulative linearized likes as of the end of each day in the period.

    The p-values are not corrected for repeated testing (peeking).
    """
    cumulative_counts = (
        user_ctr(within(feed, period), utc_date().alias("date"))
        .transform(_explode_through_dates, period.last)
        .groupBy("through_date", "exp_group", "user_id")
        .agg(*sum_aggregates(*CTR.counters))
    )
    pair_placeholders = create_pairs_df(feed.sparkSession, pairs).withColumn(
        "date", F.lit(period.first)
    )
    units = union_by_name(
        linearize_likes(cumulative_counts, pairs, per_date="through_date"),
        _explode_through_dates(pair_placeholders, period.last),
    )
    return linearized_tests(units, [*PAIR_KEY, "through_date"])


def _explode_through_dates(rows: DataFrame, last: date) -> DataFrame:
    """Explode each row into one per ``through_date`` from its ``date`` to ``last``, inclusive."""
    day_offset = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "date")))
    exploded = rows.withColumn("days_on", day_offset)
    return exploded.withColumn("through_date", F.date_add("date", "days_on"))


def before_after_tests(
    feed: DataFrame, before: Period, after: Period, pairs: Sequence[GroupPair]
) -> DataFrame:
    """Run Welch's t-test on each user's CTR change, which controls for baseline differences."""
    span = Period(min(before.first, after.first), max(before.last, after.last))
    in_before = before.holds().alias("in_before")
    in_after = after.holds().alias("in_after")
    ctr_change = CTR.change(F.col("in_before"), F.col("in_after"))
    units = (
        user_ctr(within(feed, span), in_before, in_after)
        .groupBy("exp_group", "user_id")
        .agg(ctr_change.alias("change"))
    )
    pair_units = union_by_name(
        assign_arms(units, pairs), create_pairs_df(feed.sparkSession, pairs)
    )
    change_cols = (F.col(f"mean_{arm}").alias(f"change_{arm}") for arm in ARMS)
    tests = welch_test(pair_units, "change", PAIR_KEY)
    return tests.select(*PAIR_KEY, *SIZE_COLUMNS, *change_cols, "t_stat", "p_value")


def daily_ctr_quantiles(feed: DataFrame) -> DataFrame:
    """Compute exact quantiles of user CTR per date and arm, without interpolation."""
    key = ["date", "exp_group"]
    units = user_ctr(feed, utc_date().alias("date")).filter("views > 0")
    quantiles = (
        exact_quantile("ctr", level).alias(name)
        for name, level in QUANTILE_LEVELS.items()
    )
    ranked = rank_distinct_values(units, key, "ctr")
    return ranked.groupBy(key).agg(F.sum("ties").alias("num_users"), *quantiles)


def fit_ctr_mixture(units: DataFrame) -> DataFrame:
    """Fit a binomial mixture with a low-CTR and a high-CTR component to each arm's users.

    A treatment that raises CTR for some users and lowers it for others barely changes the mean,
    but raises ``log_likelihood`` far above ``single_log_likelihood``.
    """
    binomial_counts = units.filter(
        "exp_group IS NOT NULL AND views > 0 AND likes <= views"
    ).selectExpr("exp_group", "likes AS successes", "views - likes AS failures")
    return fit_binomial_mixture(binomial_counts, ["exp_group"]).withColumnsRenamed(
        {
            "num_units": "num_users",
            "low": "low_ctr",
            "high": "high_ctr",
            "share": "low_share",
        }
    )
