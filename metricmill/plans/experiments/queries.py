"""Predefined experiment queries. Auxiliary tables are written to a new shared scratch directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.shapes import density_curve, histogram
from metricmill.periods import Period, within
from metricmill.plans.defaults import (
    AA_PAIR,
    AA_WEEK,
    AB_PAIR,
    EXPERIMENT_PAIRS,
    EXPERIMENT_WEEK,
    RUN_DATE,
    SEED,
)
from metricmill.plans.experiments import (
    aa_test,
    ab_test,
    diagnostics,
    registered,
    transforms,
)
from metricmill.plans.experiments.power import run_power_analysis
from metricmill.plans.experiments.rollout import run_rollout_review
from metricmill.plans.experiments.sensitive import (
    cuped_ctr_tests,
    daily_sequential_tests,
    run_early_stopping_review,
)
from metricmill.plans.experiments.units import GroupPair, filter_groups, user_ctr
from metricmill.sources.schemas import EXPERIMENTS
from metricmill.sources.tables import read_feed, read_logs, read_table
from metricmill.storage.workspace import new_scratch_dir


def _units(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return user_ctr(within(read_feed(spark, data_dir), period))


def _read_units_and_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return (
        registered.experiment_units(read_feed(spark, data_dir), experiments),
        experiments,
    )


def aa_test_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user randomization with the rejection rate of 10,000 subsampled A/A t-tests."""
    output_dir = new_scratch_dir(spark, "aa-test")
    return aa_test.run_aa_test(
        read_feed(spark, data_dir), AA_WEEK, AA_PAIR, output_dir, seed=SEED
    )


def aa_replicate_tests(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    pair: GroupPair = AA_PAIR,
    seed: int = SEED,
) -> DataFrame:
    """Return the result of each of the 10,000 subsampled A/A t-tests."""
    sampler = aa_test.Subsampler.of(within(read_feed(spark, data_dir), period), pair)
    return sampler.replicate_tests(aa_test.REPLICATES, seed)


def arm_user_sample(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    pair: GroupPair = AA_PAIR,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible, equal-sized random sample of users from each A/A arm."""
    sampler = aa_test.Subsampler.of(within(read_feed(spark, data_dir), period), pair)
    return sampler.sample(seed)


def experiment_power_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each CTR test's false positive rate and power to detect a known drop in likes."""
    feed = read_feed(spark, data_dir)
    output_dir = new_scratch_dir(spark, "power-analysis")
    return run_power_analysis(feed, AA_WEEK, AA_PAIR, output_dir, seed=SEED)


def ab_test_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/B analysis: t-tests and rank tests on raw, smoothed and bucketed CTR."""
    feed = read_feed(spark, data_dir)
    output_dir = new_scratch_dir(spark, "ab-test")
    return ab_test.run_ab_test(feed, EXPERIMENT_WEEK, AB_PAIR, output_dir, seed=SEED)


def linearized_likes_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sensitivity of tests on linearized likes and raw CTR for two experiments."""
    feed = read_feed(spark, data_dir)
    output_dir = new_scratch_dir(spark, "linearized-test")
    return ab_test.run_linearized_test(
        feed, EXPERIMENT_WEEK, EXPERIMENT_PAIRS, output_dir
    )


def smoothed_user_ctr(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pair: GroupPair = AB_PAIR,
) -> DataFrame:
    """Shrink each user's CTR towards their arm's CTR to reduce noise from users with few views."""
    return transforms.smooth_ctr(_units(spark, data_dir, period), pair).drop("ctr")


def linearized_user_likes(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[GroupPair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Compute each user's linearized likes: actual likes minus those expected at control CTR."""
    return transforms.linearize_likes(_units(spark, data_dir, period), pairs).select(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        "control_ctr",
        "linearized_likes",
    )


def bucket_ctr_transform(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pair: GroupPair = AB_PAIR,
) -> DataFrame:
    """Compute pooled CTR and the 0.9 quantile of user CTR for 50 user hash buckets per arm."""
    return transforms.bucketize(filter_groups(_units(spark, data_dir, period), pair))


def poisson_bootstrap_ctr(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pair: GroupPair = AB_PAIR,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap the sampling distribution of each arm's pooled CTR with 2,000 replicates."""
    replicates = ab_test.bootstrap_ctr(
        filter_groups(_units(spark, data_dir, period), pair), seed
    )
    return replicates.withColumnsRenamed(
        {"likes": "weighted_likes", "views": "weighted_views"}
    )


def bootstrap_difference_histogram(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pair: GroupPair = AB_PAIR,
    seed: int = SEED,
) -> DataFrame:
    """Bin the 2,000 bootstrap differences in pooled CTR to show the direction of the effect."""
    replicates = ab_test.bootstrap_ctr(
        filter_groups(_units(spark, data_dir, period), pair), seed
    )
    return ab_test.ctr_difference_histogram(replicates, pair)


def user_ctr_histogram(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pair: GroupPair = AB_PAIR,
) -> DataFrame:
    """Build user CTR histograms for control and treatment with shared, automatically sized bins."""
    units = filter_groups(_units(spark, data_dir, period), pair).selectExpr(
        "*", "'ctr' AS metric"
    )
    bins = histogram(units, "ctr", ["metric"], ["exp_group"])
    return bins.selectExpr(
        "exp_group", "int(bin) AS bin", "bin_low", "bin_high", "count AS num_users"
    )


def user_ctr_density(
    spark: SparkSession, data_dir: str, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Estimate a smooth density curve of user CTR for each arm."""
    units = _units(spark, data_dir, period).filter("exp_group IS NOT NULL")
    return density_curve(units, "ctr", ["exp_group"])


def user_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of user CTR per day and arm."""
    return diagnostics.daily_ctr_quantiles(read_feed(spark, data_dir))


def ctr_two_peak_fit(
    spark: SparkSession, data_dir: str, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Fit a binomial mixture with a low-CTR and a high-CTR component to each arm's users."""
    return diagnostics.fit_ctr_mixture(_units(spark, data_dir, period))


def segment_welch_tests(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[GroupPair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Test the treatment effect on user CTR in each OS, source, gender and country segment."""
    feed = within(read_feed(spark, data_dir), period)
    return diagnostics.segment_tests(feed, pairs)


def weekly_arm_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor randomization with weekly pairwise tests of user CTR between arms."""
    return diagnostics.weekly_pair_tests(read_feed(spark, data_dir))


def experiment_cumulative_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[GroupPair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Test cumulative linearized likes as of the end of each day."""
    feed = read_feed(spark, data_dir)
    return diagnostics.cumulative_tests(feed, period, pairs)


def experiment_before_after(
    spark: SparkSession,
    data_dir: str,
    before: Period = AA_WEEK,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[GroupPair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Compare the arms on each user's CTR change from the A/A week to the experiment week."""
    feed = read_feed(spark, data_dir)
    return diagnostics.before_after_tests(feed, before, period, pairs)


def experiment_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and CTR per arm and user for each registered experiment."""
    units, _ = _read_units_and_experiments(spark, data_dir)
    return units


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample size, mean user CTR and pooled CTR per arm for each registered experiment."""
    return registered.summarize_arms(*_read_units_and_experiments(spark, data_dir))


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch and users in both arms."""
    return registered.check_balance(*_read_units_and_experiments(spark, data_dir))


def experiment_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney tests on CTR, likes and views for each registered experiment."""
    return registered.rank_tests(*_read_units_and_experiments(spark, data_dir))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each registered experiment's effect on feed usage, messaging and next-week retention."""
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return registered.build_scorecard(*read_logs(spark, data_dir), experiments)


def bootstrap_difference_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap CI for the pooled CTR difference of each registered experiment."""
    return registered.bootstrap_difference_intervals(
        experiment_user_ctr(spark, data_dir), seed
    )


def experiment_rollout_decision(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Decide each registered experiment's rollout from its pre-period and effect tests."""
    feed = read_feed(spark, data_dir)
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return run_rollout_review(
        feed, experiments, run_date, new_scratch_dir(spark, "rollout")
    )


def experiment_cuped_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each registered experiment's pooled CTR, CUPED-adjusted using the previous week."""
    return cuped_ctr_tests(
        read_feed(spark, data_dir), read_table(spark, data_dir, EXPERIMENTS)
    )


def experiment_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily sequential test of user CTR per registered experiment, valid under peeking."""
    return daily_sequential_tests(
        read_feed(spark, data_dir), read_table(spark, data_dir, EXPERIMENTS)
    )


def experiment_early_review(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the days saved by early stopping and sample size saved by CUPED per experiment."""
    feed = read_feed(spark, data_dir)
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return run_early_stopping_review(
        feed, experiments, run_date, new_scratch_dir(spark, "early-review")
    )
