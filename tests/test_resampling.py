"""Tests for the distribution and seeded reproducibility of the resampling operators."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from metricmill.operators.resampling import (
    stratified_sample,
    poisson_bootstrap,
    draw_repeated_samples,
)
from metricmill.operators.reshape import create_literal_df

UNITS = [(arm, unit, unit % 3, unit % 7) for arm in "ab" for unit in range(120)]
ARM_SIZES = {"a": 120, "b": 120}

SAMPLERS = {
    "sample": lambda df, seed: stratified_sample(df, ["arm"], "unit", 30, seed),
    "subsamples": lambda df, seed: draw_repeated_samples(
        df, "arm", "unit", ARM_SIZES, 9, 20, seed
    ),
    "bootstrap": lambda df, seed: poisson_bootstrap(
        df, ["arm"], ["likes", "views"], 20, seed
    ),
}


@pytest.fixture
def units(spark):
    return create_literal_df(
        spark, UNITS, "arm string, unit long, likes long, views long"
    )


@pytest.mark.parametrize("kind", SAMPLERS)
def test_sampling_depends_on_seed_not_row_order(units, kind):
    reordered_df = units.repartition(7).sortWithinPartitions(F.desc("unit"))
    baseline, same_seed, different_seed = (
        sorted(SAMPLERS[kind](df, seed).collect())
        for df, seed in ((units, 1), (reordered_df, 1), (units, -2))
    )
    assert baseline == same_seed
    assert baseline != different_seed


@pytest.mark.parametrize("kind", SAMPLERS)
def test_sampling_is_deterministic_across_task_retries(units, kind):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the task was lost")

    flaky_df = units.repartition(3, "unit").mapInArrow(
        fail_on_first_attempt, units.schema
    )
    assert sorted(SAMPLERS[kind](flaky_df, 1).collect()) == sorted(
        SAMPLERS[kind](units, 1).collect()
    )


def test_repeated_samples_are_uniform_and_independent_across_arms(units):
    replicates = 7200
    subset_df = units.filter("unit < 4")
    samples_df = draw_repeated_samples(
        subset_df, "arm", "unit", {"a": 4, "b": 4}, 2, replicates, 5
    )
    samples = defaultdict(set)
    for row in samples_df.collect():
        samples[row["replicate"]].add((row["arm"], row["unit"]))
    outcomes = Counter(frozenset(sample) for sample in samples.values())

    a, b = (
        itertools.combinations([(arm, unit) for unit in range(4)], 2) for arm in "ab"
    )
    assert outcomes.keys() == {frozenset(x + y) for x, y in itertools.product(a, b)}
    expected = replicates / 36
    assert max(abs(count - expected) for count in outcomes.values()) < 4 * expected**0.5


def test_rejects_sample_size_larger_than_stratum(units):
    with pytest.raises(ValueError, match="cannot draw 121"):
        draw_repeated_samples(units, "arm", "unit", ARM_SIZES, 121, 1, 0)


def test_bootstrap_sums_match_moments_of_per_unit_poisson_weights(units):
    sums_df = poisson_bootstrap(units, ["arm"], ["likes", "views"], 8000, 0)
    sums_by_arm = np.array([row[2:] for row in sorted(sums_df.collect())]).reshape(
        2, 8001, 2
    )
    unit_counts = np.array([unit[2:] for unit in UNITS[:120]])
    assert (sums_by_arm[:, 0] == unit_counts.sum(axis=0)).all()
    a, b = sums_by_arm[:, 1:]
    for arm in (a, b):
        assert arm.mean(axis=0) == pytest.approx(unit_counts.sum(axis=0), rel=0.006)
        assert np.cov(arm.T) == pytest.approx(unit_counts.T @ unit_counts, rel=0.08)
    assert abs(np.corrcoef(a[:, 1], b[:, 1])[0, 1]) < 0.05
