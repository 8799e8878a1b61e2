"""Tests for experiment analyses that use hashing or random sampling."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from metricmill import ValidationError
from metricmill.plans.defaults import AA_PAIR, AA_WEEK, AB_PAIR, EXPERIMENT_WEEK
from metricmill.plans.experiments import queries
from metricmill.plans.experiments.aa_test import Subsampler, run_aa_test
from metricmill.plans.experiments.ab_test import run_ab_test, run_linearized_test
from metricmill.sources.schemas import FEED
from metricmill.sources.tables import read_feed
from tests import brute_force
from tests.brute_force import ctrs, pooled_ctr
from tests.compare import collect_rows, read_stored_rows
from tests.tables import make_event, frame


def aggregate_by_bucket(users):
    buckets = defaultdict(list)
    for user in users:
        buckets[brute_force.bucket_of(user["user_id"])].append(user)
    return buckets


def make_feed_df(spark, arms):
    """Build feed events in the experiment week from each arm's per-user (likes, views)."""
    rows = [
        make_event(user_id, "2023-03-03", action, exp_group=group)
        for group, users in arms.items()
        for user_id, (likes, views) in enumerate(users)
        for action in ["like"] * likes + ["view"] * views
    ]
    return frame(spark, FEED, rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_bucket_transform_computes_pooled_and_p90_ctr(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = set()
    for group in AB_PAIR:
        for bucket, users in aggregate_by_bucket(
            brute_force.units(data_dir, EXPERIMENT_WEEK, group)
        ).items():
            sorted_ctrs = sorted(ctrs(users)) or [None]
            totals = (sum(user[name] for user in users) for name in ("likes", "views"))
            p90 = sorted_ctrs[len(sorted_ctrs) * 9 // 10]
            expected.add((group, bucket, len(users), *totals, pooled_ctr(users), p90))
    assert (
        set(map(tuple, queries.bucket_ctr_transform(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ab_analysis_runs_six_tests_and_writes_supporting_tables(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    result = collect_rows(
        run_ab_test(read_feed(spark, data_dir), EXPERIMENT_WEEK, AB_PAIR, output)
    )

    def compute_metrics(users):
        prior = pooled_ctr(users)
        bucket_ctrs = (
            pooled_ctr(members) for members in aggregate_by_bucket(users).values()
        )
        return {
            "ctr": ctrs(users),
            "smoothed": [
                (user["likes"] + 5 * prior) / (user["views"] + 5) for user in users
            ],
            "bucket": [value for value in bucket_ctrs if value is not None],
        }

    arms = [brute_force.units(data_dir, EXPERIMENT_WEEK, group) for group in AB_PAIR]
    assert len({(row["metric"], row["test"]) for row in result}) == len(result) == 6
    for row in result:
        control, treatment = (compute_metrics(users)[row["metric"]] for users in arms)
        assert (row["n_control"], row["n_treatment"]) == (len(control), len(treatment))
        expected = getattr(brute_force, row["test"])(control, treatment)
        assert (row["statistic"], row["p_value"]) == pytest.approx(expected)

    ctr_by_arm = {
        row["exp_group"]: row["pooled_ctr"]
        for row in read_stored_rows(output, "ab_arms")
    }
    assert ctr_by_arm == dict(zip(AB_PAIR, map(pooled_ctr, arms)))
    differences = [
        row["difference"]
        for row in read_stored_rows(output, "ab_bootstrap_differences")
    ]
    assert len(differences) == len(read_stored_rows(output, "ab_bootstrap")) / 2 == 2000
    assert np.median(differences) == pytest.approx(
        ctr_by_arm[2] - ctr_by_arm[1], abs=np.std(differences)
    )
    assert [
        row["descriptive"] for row in read_stored_rows(output, "ab_bootstrap_rank_test")
    ] == [True]
    bins = read_stored_rows(output, "ab_histograms")
    histogram_metrics = {row["metric"] for row in bins}
    assert histogram_metrics == {
        "ctr",
        "smoothed",
        "bucket",
        "bootstrap",
        "bootstrap_difference",
    }
    assert (
        sum(row["count"] for row in bins if row["metric"] == "bootstrap_difference")
        == 2000
    )


def test_ab_analysis_returns_six_rows_for_empty_input(spark, output):
    result_df = run_ab_test(make_feed_df(spark, {}), EXPERIMENT_WEEK, AB_PAIR, output)
    assert [row[2:] for row in result_df.collect()] == [(0, 0, None, None)] * 6


def test_linearized_tests_share_a_control_and_count_units_without_views(spark, output):
    feed_df = make_feed_df(
        spark, {0: [(1, 2), (1, 8)], 1: [(3, 5), (0, 5)], 2: [(1, 0), (2, 0), (1, 0)]}
    )
    result_df = run_linearized_test(
        feed_df, EXPERIMENT_WEEK, [(0, 1), (0, 2), (2, 1)], output
    )
    with_views, no_treatment_views, no_control_views = sorted(
        result_df.collect(), key=lambda row: row[:2]
    )

    expected = brute_force.welch([0.6, -0.6], [2.0, -1.0])
    assert (with_views["linearized_t"], with_views["linearized_p"]) == pytest.approx(
        expected
    )
    assert (no_treatment_views["control_ctr"], no_treatment_views["ctr_p"]) == (
        0.2,
        None,
    )
    assert tuple(no_control_views) == (2, 1, 3, 2, *[None] * 6)
    histogram_metrics = {
        row["metric"] for row in read_stored_rows(output, "linearized_histograms")
    }
    assert histogram_metrics == {"linearized_likes", "ctr"}


def test_aa_rejection_rate_matches_local_simulation(spark, sample_dir, output):
    (result,) = collect_rows(
        run_aa_test(read_feed(spark, sample_dir), AA_WEEK, AA_PAIR, output, 31)
    )
    a, b = (ctrs(brute_force.units(sample_dir, AA_WEEK, group)) for group in AA_PAIR)
    assert (result["users_a"], result["users_b"], result["sample_size"]) == (
        len(a),
        len(b),
        31,
    )
    assert (result["t_stat"], result["p_value"]) == pytest.approx(
        brute_force.welch(a, b)
    )

    rng = np.random.default_rng(0)
    x, y = (
        rng.permuted(np.tile(sorted(arm), (40_000, 1)), axis=1)[:, :31]
        for arm in (a, b)
    )
    t_stats = (x.mean(1) - y.mean(1)) / np.sqrt(
        (x.var(1, ddof=1) + y.var(1, ddof=1)) / 31
    )
    # With about 60 degrees of freedom, the critical value for p = 0.05 is t = 2.00.
    assert result["rejected_pct"] == pytest.approx(
        100 * np.mean(np.abs(t_stats) > 2.005), abs=0.8
    )

    p_values = [row["p_value"] for row in read_stored_rows(output, "aa_p_values")]
    assert result["rejected_pct"] == pytest.approx(
        sum(p <= 0.05 for p in p_values) / 100
    )
    histogram_total = sum(
        row["count"] for row in read_stored_rows(output, "aa_histogram")
    )
    assert histogram_total == len(p_values) == 10_000
    assert len(read_stored_rows(output, "aa_density")) == 200


def test_aa_analysis_detects_biased_split(spark, output):
    arms = {
        2: [(n % 3, 10) for n in range(40)],
        3: [(4 + n % 3, 10) for n in range(50)],
    }
    result_df = run_aa_test(
        make_feed_df(spark, arms), EXPERIMENT_WEEK, AA_PAIR, output, replicates=50
    )
    assert result_df.select("sample_size", "replicates", "rejected_pct").first() == (
        20,
        50,
        100.0,
    )


def test_aa_sample_size_is_zero_with_too_few_users(spark, output):
    result_df = run_aa_test(
        make_feed_df(spark, {2: [(1, 2)] * 9}), EXPERIMENT_WEEK, AA_PAIR, output
    )
    assert result_df.collect() == [(9, 0, None, None, 0, 10_000, 0.0)]


def test_undersized_samples_raise_validation_error(spark):
    sampler = Subsampler.of(
        make_feed_df(spark, dict.fromkeys(AA_PAIR, [(1, 2)] * 8)), AA_PAIR
    )
    miscounted_sampler = replace(sampler, populations={"control": 8, "treatment": 16})
    with pytest.raises(ValidationError, match="4 distinct users"):
        miscounted_sampler.replicate_tests(replicates=20, seed=0)


def test_replicate_means_match_sampling_without_replacement(spark, sample_dir):
    replicates = collect_rows(queries.aa_replicate_tests(spark, sample_dir))
    assert sorted(row["replicate"] for row in replicates) == list(range(1, 10_001))
    for group, column in zip(AA_PAIR, ("mean_a", "mean_b")):
        values = ctrs(brute_force.units(sample_dir, AA_WEEK, group))
        std_error = np.std(values, ddof=1) * np.sqrt(
            1 / replicates[0]["sample_size"] - 1 / len(values)
        )
        means = [row[column] for row in replicates]
        assert np.mean(means) == pytest.approx(np.mean(values), abs=0.05 * std_error)
        assert np.std(means) == pytest.approx(std_error, rel=0.05)


def test_user_sample_contains_distinct_users_from_each_arm(spark, awkward_dir):
    sample = collect_rows(queries.arm_user_sample(spark, awkward_dir))
    arms = {group: brute_force.units(awkward_dir, AA_WEEK, group) for group in AA_PAIR}
    sample_size = min(len(ctrs(users)) for users in arms.values()) // 2
    for group, users in arms.items():
        arm_sample = [row for row in sample if row["exp_group"] == group]
        assert sorted(row["draw"] for row in arm_sample) == list(
            range(1, sample_size + 1)
        )
        sampled_users = {
            (row["user_id"], row["likes"], row["views"]) for row in arm_sample
        }
        assert len(sampled_users) == sample_size > 0
        assert sampled_users <= {
            tuple(user.values()) for user in users if user["views"]
        }


def compute_local_bootstrap_ctrs(data_dir, group, replicates=20_000):
    arm = brute_force.units(data_dir, EXPERIMENT_WEEK, group)
    user_counts = sorted((user["likes"], user["views"]) for user in arm)
    likes, views = (
        np.random.default_rng(group).poisson(1, (replicates, len(user_counts)))
        @ user_counts
    ).T
    return likes / views


def test_bootstrap_ctr_distribution_matches_per_user_poisson_bootstrap(
    spark, sample_dir
):
    replicates = collect_rows(queries.poisson_bootstrap_ctr(spark, sample_dir))
    for group in AB_PAIR:
        actual = [row["ctr"] for row in replicates if row["exp_group"] == group]
        expected = compute_local_bootstrap_ctrs(sample_dir, group)
        assert len(actual) == 2000
        assert np.mean(actual) == pytest.approx(
            expected.mean(), abs=0.1 * expected.std()
        )
        assert np.std(actual) == pytest.approx(expected.std(), rel=0.08)


def test_bootstrap_interval_matches_local_bootstrap(spark, sample_dir):
    intervals_df = queries.bootstrap_difference_interval(spark, sample_dir)
    experiments_df = spark.read.parquet(f"{sample_dir}/experiments.parquet")
    row = (
        intervals_df.join(experiments_df, "experiment_id")
        .filter(f"start_date = '{EXPERIMENT_WEEK.first}' AND control_group = 1")
        .first()
    )
    differences = compute_local_bootstrap_ctrs(
        sample_dir, 2
    ) - compute_local_bootstrap_ctrs(sample_dir, 1)
    assert 0.01 < np.mean(differences < row["ci_low"]) < 0.045
    assert 0.01 < np.mean(differences > row["ci_high"]) < 0.045
    assert row["share_positive"] == pytest.approx(np.mean(differences > 0), abs=0.05)
    control, treatment = (
        brute_force.units(sample_dir, EXPERIMENT_WEEK, arm) for arm in AB_PAIR
    )
    assert row["difference"] == pytest.approx(
        pooled_ctr(treatment) - pooled_ctr(control)
    )
