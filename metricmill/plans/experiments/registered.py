"""Batch analyses of all registered experiments, built on daily per-user feed aggregates."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.actions import count_likes, count_views
from metricmill.functions.distributions import chi_square_1df_p
from metricmill.functions.numeric import sum_aggregates, total
from metricmill.functions.times import utc_date
from metricmill.operators.joins import Lookup
from metricmill.operators.ratios import Ratio
from metricmill.operators.resampling import poisson_bootstrap
from metricmill.operators.reshape import (
    unpivot_metrics,
    explode_variants,
    union_by_name,
)
from metricmill.operators.significance import (
    ALPHA,
    ARMS,
    CONTROL,
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    TREATMENT,
    mann_whitney_test,
    welch_test,
)
from metricmill.periods import Period, within
from metricmill.plans.experiments.units import CTR, with_ctr
from metricmill.storage.workspace import materialize

BOOTSTRAP_REPLICATES = 2000
RETURN_DAYS = 7

UNIT_KEY = ("experiment_id", "arm", "user_id")
PERIOD_COLUMNS = ("start_date", "end_date")
PRE_PERIOD_CTR = Ratio("earlier_likes", "earlier_views")

# Experiments that span more days than this are treated as open-ended.
MAX_PLANNED_DAYS = 1000


class ExperimentSchedule:
    """The experiments' active dates, computed once and reused across feed batches."""

    def __init__(self, experiments: DataFrame, span: Period | None) -> None:
        self.experiments, self.span = experiments, span
        self.is_open_ended = (
            bool(span) and (span.last - span.first).days > MAX_PLANNED_DAYS
        )

    @classmethod
    def of(cls, experiments: DataFrame) -> Self:
        """Create a schedule whose ``span`` covers the experiment dates with no padding."""
        return cls(experiments, _covering_period(experiments))

    def arm_days(self, daily_feed: DataFrame) -> Lookup:
        """Return an arm lookup keyed by ``exp_group`` and ``date``.

        Open-ended schedules are first clipped to the feed's date range.
        """
        if not self.is_open_ended:
            return self._planned_days
        start, end = map(F.unix_date, PERIOD_COLUMNS)
        first, last = daily_feed.agg(
            *(F.unix_date(agg_fn("date")) for agg_fn in (F.min, F.max))
        ).first()
        return self._days(
            F.greatest(start, F.lit(first or 0)), F.least(end, F.lit(last or 0))
        )

    @cached_property
    def _planned_days(self) -> Lookup:
        return self._days(*map(F.unix_date, PERIOD_COLUMNS))

    def _days(self, start: Column, end: Column) -> Lookup:
        dates = F.explode(
            F.transform(F.sequence(start, end), lambda n: F.date_from_unix_date(n))
        )
        arm_days = (
            experiment_arms(self.experiments)
            .filter(start <= end)
            .withColumn("date", dates)
        )
        return Lookup(arm_days, ["exp_group", "date"])


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """Explode each experiment into two rows, one per ``arm`` with its ``exp_group``."""
    arms = explode_variants(
        *({"arm": F.lit(arm), "exp_group": f"{arm}_group"} for arm in ARMS)
    )
    return experiments.select("experiment_id", *PERIOD_COLUMNS, arms)


def experiment_units(
    feed: DataFrame, experiments: DataFrame | ExperimentSchedule
) -> DataFrame:
    """Compute likes, views and CTR per experiment, arm and user.

    A row counts towards every experiment that matches its group and date. To process the feed in
    batches, pass the same ``ExperimentSchedule`` with each batch.
    """
    schedule = (
        experiments
        if isinstance(experiments, ExperimentSchedule)
        else ExperimentSchedule.of(experiments)
    )
    return with_ctr(
        _aggregate_units(_aggregate_daily_feed(feed, schedule.span), schedule).drop(
            *PERIOD_COLUMNS
        )
    )


def daily_unit_counts(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count likes and views per experiment, arm and user for each ``date`` with activity."""
    span = _covering_period(experiments)
    daily_counts = _join_schedule(
        _aggregate_daily_feed(feed, span), ExperimentSchedule(experiments, span)
    )
    return daily_counts.select(*UNIT_KEY, "date", *CTR.counters)


def units_with_pre_period(
    feed: DataFrame, experiments: DataFrame, pre_period_days: int
) -> DataFrame:
    """Return each unit's likes and views with the user's pre-period totals across all arms."""
    span = _covering_period(experiments, days_before=pre_period_days)
    daily_feed = materialize(_aggregate_daily_feed(feed, span))
    user_history = daily_feed.groupBy("user_id", "date").agg(
        *(
            F.sum(name).alias(alias)
            for name, alias in zip(CTR.counters, PRE_PERIOD_CTR.counters)
        )
    )
    in_pre_period = F.datediff("start_date", "date").between(1, pre_period_days)
    return (
        _aggregate_units(daily_feed, ExperimentSchedule(experiments, span))
        .join(user_history.hint("merge"), "user_id")
        .groupBy(*UNIT_KEY, *CTR.counters)
        .agg(
            *(
                total(name, in_pre_period).alias(name)
                for name in PRE_PERIOD_CTR.counters
            )
        )
    )


def units_before_and_during(
    feed: DataFrame, experiments: DataFrame, pre_period_days: int
) -> tuple[DataFrame, ...]:
    """Return ``experiment_units`` for the pre-period and experiment period from one feed scan."""
    pre_period_start = F.greatest(
        F.date_sub("start_date", pre_period_days), F.lit(str(date.min)).cast("date")
    )
    pre_period_end = F.date_sub("start_date", 1)
    phases = (
        experiments.withColumns(
            {"start_date": pre_period_start, "end_date": pre_period_end}
        ),
        experiments,
    )
    span = _covering_period(union_by_name(*phases))
    daily_feed = materialize(_aggregate_daily_feed(feed, span))
    units_by_phase = (
        _aggregate_units(daily_feed, ExperimentSchedule(phase, span))
        for phase in phases
    )
    return tuple(with_ctr(units.drop(*PERIOD_COLUMNS)) for units in units_by_phase)


def _aggregate_daily_feed(feed: DataFrame, period: Period | None) -> DataFrame:
    grouped = within(feed, period).groupBy(
        "user_id", "exp_group", utc_date().alias("date")
    )
    return grouped.agg(count_likes(), count_views())


def _join_schedule(daily_feed: DataFrame, schedule: ExperimentSchedule) -> DataFrame:
    """Join each daily user row to every experiment active for its group on that date."""
    return schedule.arm_days(daily_feed).attach_to(daily_feed)


def _aggregate_units(daily_feed: DataFrame, schedule: ExperimentSchedule) -> DataFrame:
    daily_counts = _join_schedule(daily_feed, schedule)
    return daily_counts.groupBy(*UNIT_KEY, "exp_group", *PERIOD_COLUMNS).agg(
        *sum_aggregates(*CTR.counters)
    )


def arm_summary(units: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute sample size, totals, and mean and pooled CTR per arm.

    Rows with a null ``user_id`` are placeholders that keep empty arms in the result.
    """
    return units.groupBy(*group_cols).agg(
        F.count("user_id").alias("num_users"),
        F.count("ctr").alias("users_with_views"),
        total("likes").alias("likes"),
        total("views").alias("views"),
        F.avg("ctr").alias("mean_ctr"),
        CTR.pooled().alias("pooled_ctr"),
    )


def summarize_arms(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute ``arm_summary`` for both arms of every experiment, including arms with no data."""
    key = ["experiment_id", "arm"]
    return arm_summary(
        union_by_name(units, experiment_arms(experiments).select(key)), key
    )


def check_balance(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return arm sizes, user overlap and a 50/50 sample ratio mismatch test per experiment."""
    arm_membership = units.groupBy("experiment_id", "user_id").agg(
        *(F.bool_or(F.col("arm") == arm).alias(arm) for arm in ARMS)
    )
    control = F.col("control_users")
    treatment = F.col("treatment_users")
    return (
        _include_all_experiments(experiments, arm_membership)
        .groupBy("experiment_id")
        .agg(
            *(F.count_if(arm).alias(f"{arm}_users") for arm in ARMS),
            F.count_if(F.col(CONTROL) & F.col(TREATMENT)).alias("users_in_both"),
        )
        .withColumn(
            "chi2", F.try_divide((control - treatment) ** 2, control + treatment)
        )
        .withColumn("p_value", chi_square_1df_p(F.col("chi2")))
        .withColumn("is_balanced", F.col("p_value") > ALPHA)
    )


def ctr_tests(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR for each experiment."""
    tests = welch_test(
        _include_all_experiments(experiments, units), "ctr", ["experiment_id"]
    )
    return tests.select(
        "experiment_id", *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def rank_tests(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Mann-Whitney tests on per-user likes, views and CTR for each experiment."""
    metric_values = unpivot_metrics(
        _include_all_experiments(experiments, units),
        ["experiment_id", "arm"],
        ["likes", "views", "ctr"],
    )
    return mann_whitney_test(metric_values, "value", ["experiment_id", "metric"])


def build_scorecard(
    feed: DataFrame, messages: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Run Welch's t-tests on feed usage, messages sent and next-week feed retention.

    Events are aggregated per user and day before the join to limit skew from highly active users.
    """
    span = _covering_period(experiments, days_after=RETURN_DAYS)
    daily_feed = materialize(_aggregate_daily_feed(feed, span))
    daily_activity = (
        union_by_name(
            daily_feed.select("user_id", "date", F.lit(True).alias("in_feed")),
            within(messages, span).select(
                "user_id", utc_date().alias("date"), "receiver_id"
            ),
        )
        .groupBy("user_id", "date")
        .agg(
            F.bool_or("in_feed").alias("in_feed"), F.count("receiver_id").alias("sent")
        )
    )
    day = F.col("date")
    start = F.col("start_date")
    end = F.col("end_date")
    is_retained = F.col("in_feed") & F.datediff(day, end).between(1, RETURN_DAYS)
    outcomes = (
        _aggregate_units(daily_feed, ExperimentSchedule(experiments, span))
        .join(daily_activity.hint("merge"), "user_id")
        .groupBy(*UNIT_KEY, *CTR.counters)
        .agg(
            total("sent", day.between(start, end)).alias("messages"),
            F.max(F.when(is_retained, 1).otherwise(0)).alias("returned"),
        )
    )
    metric_values = unpivot_metrics(
        _include_all_experiments(experiments, with_ctr(outcomes)),
        ["experiment_id", "arm"],
        ["likes", "views", "ctr", "messages", "returned"],
    )
    key = ["experiment_id", "metric"]
    return welch_test(metric_values, "value", key).select(
        *key, *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def ctr_difference(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute treatment minus control pooled CTR for groups where both arms have views."""
    treatment, control = (
        CTR.pooled(F.col("arm") == arm) for arm in (TREATMENT, CONTROL)
    )
    differences = df.groupBy(*group_cols).agg((treatment - control).alias("difference"))
    return differences.filter("difference IS NOT NULL")


def bootstrap_difference_intervals(
    units: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute each experiment's pooled CTR difference and its 95% Poisson bootstrap CI."""
    key = ["experiment_id"]
    resampled = poisson_bootstrap(units, [*key, "arm"], CTR.counters, replicates, seed)
    observed_diff = F.max(F.when(F.col("replicate") == 0, F.col("difference")))
    bootstrap_diff = F.when(F.col("replicate") > 0, F.col("difference"))
    return (
        ctr_difference(resampled, [*key, "replicate"])
        .groupBy(key)
        .agg(
            observed_diff.alias("difference"),
            F.percentile(bootstrap_diff, ALPHA / 2).alias("ci_low"),
            F.percentile(bootstrap_diff, 1 - ALPHA / 2).alias("ci_high"),
            F.avg((bootstrap_diff > 0).cast("double")).alias("share_positive"),
        )
    )


def _covering_period(
    periods: DataFrame, days_after: int = 0, days_before: int = 0
) -> Period | None:
    """Return the date range covering all periods plus any padding, or None if there are none."""
    first, last = periods.agg(F.min("start_date"), F.max("end_date")).first()
    if first is None:
        return None
    last = max(first, last + min(timedelta(days_after), date.max - last))
    return Period(first - min(timedelta(days_before), first - date.min), last)


def _include_all_experiments(experiments: DataFrame, units: DataFrame) -> DataFrame:
    return union_by_name(units, experiments.select("experiment_id"))
