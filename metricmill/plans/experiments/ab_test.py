"""A/B tests of CTR using several methods, and a comparison of linearized likes with raw CTR."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.operators.resampling import poisson_bootstrap
from metricmill.operators.reshape import (
    create_literal_df,
    unpivot_metrics,
    union_by_name,
    union_with_label,
)
from metricmill.operators.shapes import histogram
from metricmill.operators.significance import (
    SIZE_COLUMNS,
    mann_whitney_test,
    student_test,
    welch_test,
)
from metricmill.periods import Period, within
from metricmill.plans.experiments.registered import (
    BOOTSTRAP_REPLICATES,
    arm_summary,
    ctr_difference,
)
from metricmill.plans.experiments.transforms import (
    bucketize,
    linearize_likes,
    linearized_tests,
    smooth_ctr,
)
from metricmill.plans.experiments.units import (
    CTR,
    PAIR_KEY,
    GroupPair,
    assign_arms,
    filter_groups,
    create_pairs_df,
    format_run_label,
    user_ctr,
    with_ctr,
)
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, materialize_all


def bootstrap_ctr(
    units: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute likes, views and pooled CTR per arm and replicate, using Poisson(1) user weights."""
    weighted_sums = poisson_bootstrap(
        units, ["exp_group"], CTR.counters, replicates, seed
    )
    return with_ctr(weighted_sums.filter("replicate > 0"))


def ctr_difference_histogram(bootstrap: DataFrame, pair: GroupPair) -> DataFrame:
    """Build an equal-width histogram of bootstrap pooled CTR differences (treatment minus control).

    Empty bins are included. Each row also has the ``iqr`` of the differences, which determines the
    bin width. Replicates in which either arm has no views are excluded.
    """
    differences = materialize(
        ctr_difference(assign_arms(bootstrap, [pair]), ["replicate"])
    )
    iqr = differences.agg(
        F.percentile("difference", 0.75) - F.percentile("difference", 0.25)
    )
    bins = histogram(
        differences.withColumn("metric", F.lit("ctr")), "difference", ["metric"]
    )
    return bins.select(
        F.col("bin").cast("int"),
        "bin_low",
        "bin_high",
        F.col("count").alias("num_replicates"),
        iqr.scalar().alias("iqr"),
    )


def run_ab_test(
    feed: DataFrame,
    period: Period,
    pair: GroupPair,
    output_dir: str,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on raw, smoothed and bucketed CTR.

    Also publishes the arm summary, buckets, bootstrap replicates, histograms and a rank test of
    the bootstrap CTRs. That rank test is marked as descriptive: its p-value shrinks as replicates
    are added, so it is not valid for inference. Use the distribution of
    ``ab_bootstrap_differences`` instead.
    """
    spark = feed.sparkSession
    units = materialize(user_ctr(filter_groups(within(feed, period), pair)))
    buckets, bootstrap = materialize_all(
        bucketize(units), bootstrap_ctr(units, seed, replicates)
    )
    metric_values = _union_metric_samples(
        pair,
        ctr=units.select("exp_group", "ctr"),
        smoothed=smooth_ctr(units, pair).select("exp_group", "smoothed_ctr"),
        bucket=buckets.select("exp_group", "bucket_ctr"),
        bootstrap=bootstrap.select("exp_group", "ctr"),
    )
    differences = ctr_difference(assign_arms(bootstrap, [pair]), ["replicate"])
    diff_values = differences.selectExpr(
        "'bootstrap_difference' AS metric", "difference AS value"
    )
    chart_data = union_by_name(metric_values, diff_values)
    rank_tests, histograms = run_concurrently(
        spark,
        [
            lambda: materialize(mann_whitney_test(metric_values, "value", ["metric"])),
            lambda: histogram(
                chart_data, "value", ["metric"], ["arm"], empty_bins=False
            ),
        ],
    )
    is_bootstrap = F.col("metric") == "bootstrap"
    tables = {
        "ab_arms": arm_summary(units, ["exp_group"]),
        "ab_buckets": buckets,
        "ab_bootstrap": bootstrap,
        "ab_bootstrap_differences": differences,
        "ab_bootstrap_rank_test": rank_tests.filter(is_bootstrap).withColumn(
            "descriptive", F.lit(True)
        ),
        "ab_histograms": histograms,
    }
    publish(output_dir, format_run_label(period, [pair], seed), tables)

    tests = {
        "welch": welch_test(metric_values, "value", ["metric"]).withColumnRenamed(
            "t_stat", "statistic"
        ),
        "mann_whitney": rank_tests.withColumnRenamed("u_stat", "statistic"),
    }
    results = union_with_label("test", tests).filter(~is_bootstrap)
    return results.select("metric", "test", *SIZE_COLUMNS, "statistic", "p_value")


def _union_metric_samples(pair: GroupPair, **samples: DataFrame) -> DataFrame:
    """Union ``(exp_group, value)`` samples, adding placeholder rows to preserve empty metrics."""
    metric_dfs = {
        metric: df.toDF("exp_group", "value") for metric, df in samples.items()
    }
    observed = assign_arms(union_with_label("metric", metric_dfs), [pair])
    placeholders = create_literal_df(
        observed.sparkSession, zip(samples), "metric string"
    )
    return materialize(
        union_by_name(observed.select("metric", "arm", "value"), placeholders)
    )


def run_linearized_test(
    feed: DataFrame, period: Period, pairs: Sequence[GroupPair], output_dir: str
) -> DataFrame:
    """Run Welch's t-test on linearized likes and Student's t-test on raw CTR for each pair.

    ``more_sensitive`` indicates whether linearization gave the smaller p-value. Also publishes the
    non-empty histogram bins of both metrics.
    """
    units = materialize(linearize_likes(user_ctr(within(feed, period)), pairs))
    metric_values = unpivot_metrics(
        units, [*PAIR_KEY, "arm"], ["linearized_likes", "ctr"]
    )
    histograms = histogram(
        metric_values, "value", [*PAIR_KEY, "metric"], ["arm"], empty_bins=False
    )
    publish(
        output_dir,
        format_run_label(period, pairs),
        {"linearized_histograms": histograms},
    )

    padded_units = union_by_name(units, create_pairs_df(feed.sparkSession, pairs))
    linearized = linearized_tests(padded_units, PAIR_KEY).selectExpr(
        *PAIR_KEY,
        *SIZE_COLUMNS,
        "control_ctr",
        "t_stat AS linearized_t",
        "p_value AS linearized_p"
    )
    raw = student_test(padded_units, "ctr", PAIR_KEY).selectExpr(
        *PAIR_KEY, "t_stat AS ctr_t", "p_value AS ctr_p"
    )
    both_underflow = (F.col("linearized_p") == 0) & (F.col("ctr_p") == 0)
    more_sensitive = F.when(
        both_underflow, F.abs("linearized_t") > F.abs("ctr_t")
    ).otherwise(F.col("linearized_p") < F.col("ctr_p"))
    return linearized.join(raw, list(PAIR_KEY)).withColumn(
        "more_sensitive", more_sensitive
    )
