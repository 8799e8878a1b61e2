"""A/A test: check that the false positive rate between two untreated arms does not exceed alpha."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.errors import ValidationError
from metricmill.functions.numeric import round_half_even
from metricmill.operators.resampling import stratified_sample, draw_repeated_samples
from metricmill.operators.shapes import density_curve, histogram
from metricmill.operators.significance import ALPHA, ARMS, welch_test
from metricmill.periods import Period, within
from metricmill.plans.experiments.units import (
    GroupPair,
    assign_arms,
    format_run_label,
    user_ctr,
)
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

SAMPLE_SIZE = 500
REPLICATES = 10_000


@dataclass(frozen=True)
class Subsampler:
    """Draws equal-sized samples of users with at least one view from two arms."""

    units: DataFrame
    populations: dict[str, int]
    sample_size: int

    @classmethod
    def of(
        cls, feed: DataFrame, pair: GroupPair, sample_size: int = SAMPLE_SIZE
    ) -> Self:
        """Create a sampler, capping the sample size at half the smaller arm so replicates vary."""
        units = materialize(assign_arms(user_ctr(feed), [pair]).filter("views > 0"))
        arm_sizes = dict.fromkeys(ARMS, 0) | dict(
            units.groupBy("arm").count().collect()
        )
        return cls(units, arm_sizes, min(sample_size, min(arm_sizes.values()) // 2))

    def sample(self, seed: int) -> DataFrame:
        """Draw one sample per arm."""
        samples = stratified_sample(
            self.units, ["arm"], "user_id", self.sample_size, seed
        )
        size_col = F.lit(self.sample_size).alias("sample_size")
        return samples.select(
            "exp_group", "draw", size_col, "user_id", "likes", "views"
        )

    def replicate_tests(self, replicates: int, seed: int) -> DataFrame:
        """Run Welch's t-test on new samples for each replicate.

        Returns no rows if ``sample_size`` is below two. Raises ``ValidationError`` unless every
        sample contains exactly ``sample_size`` distinct users.
        """
        size = self.sample_size
        samples = draw_repeated_samples(
            self.units.select("arm", "user_id", "ctr"),
            "arm",
            "user_id",
            self.populations,
            size,
            replicates if size >= 2 else 0,
            seed,
        )
        test_results = materialize(welch_test(samples, "ctr", ["replicate"]))
        if not test_results.filter(
            f"n_control != {size} OR n_treatment != {size}"
        ).isEmpty():
            raise ValidationError(
                f"a sample does not hold {size} distinct users per arm"
            )
        return test_results.selectExpr(
            "replicate",
            f"{size} AS sample_size",
            "mean_control AS mean_a",
            "mean_treatment AS mean_b",
            "var_control AS var_a",
            "var_treatment AS var_b",
            "t_stat",
            "p_value",
        )


def run_aa_test(
    feed: DataFrame,
    period: Period,
    pair: GroupPair,
    output_dir: str,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return Welch's t-test on the full arms and the rejection rate across repeated subsamples.

    With valid randomization, the rejection rate is about 5% and the p-values are uniform. The
    p-values are published along with their histogram and density curve.
    """
    if replicates < 1:
        raise ValueError("an A/A test needs at least one replicate")
    sampler = Subsampler.of(within(feed, period), pair, sample_size)
    p_values = sampler.replicate_tests(replicates, seed).select("replicate", "p_value")
    chart_data = p_values.withColumn("metric", F.lit("p_value"))
    bins, density = run_concurrently(
        feed.sparkSession,
        (
            partial(func, chart_data, "p_value", ["metric"])
            for func in (histogram, density_curve)
        ),
    )
    tables = {"aa_p_values": p_values, "aa_histogram": bins, "aa_density": density}
    publish(output_dir, format_run_label(period, [pair], seed), tables)

    num_rejections = p_values.agg(F.count_if(F.col("p_value") <= ALPHA)).scalar()
    return welch_test(sampler.units, "ctr").select(
        F.col("n_control").alias("users_a"),
        F.col("n_treatment").alias("users_b"),
        "t_stat",
        "p_value",
        F.lit(sampler.sample_size).alias("sample_size"),
        F.lit(replicates).alias("replicates"),
        round_half_even(num_rejections / replicates * 100, 2).alias("rejected_pct"),
    )
