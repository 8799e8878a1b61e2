"""Histograms and kernel density estimates for plotting distributions.

Both aggregate to value counts first, so later steps process distinct values instead of raw rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import finite, total
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import interpolated_quantile, with_running_totals
from metricmill.operators.reshape import union_by_name
from metricmill.settings import get_max_parallelism
from metricmill.storage.workspace import materialize

# Empty bins are generated in blocks of this size, distributed across the cluster.
BINS_PER_BLOCK = 1 << 16


def histogram(
    rows: DataFrame,
    value: str,
    chart: Sequence[str],
    series: Sequence[str] = (),
    bins: int | None = None,
    empty_bins: bool = True,
) -> DataFrame:
    """Return the ``count`` of finite values in each ``bin`` from ``bin_low`` to ``bin_high``.

    Builds one histogram per group of ``chart`` columns (at least one is required), with equal-width
    bins shared by all its ``series``. The last bin includes its upper edge. ``bins`` defaults to
    the larger of the Sturges and Freedman-Diaconis estimates. A single outlier can then produce
    billions of bins, so disable ``empty_bins`` for unbounded values.
    """
    keys = [*chart, *series]
    ranked_df = with_running_totals(
        _value_counts(rows, keys, value), chart, ["x", *series], F.col("ties")
    )
    iqr = interpolated_quantile("x", 0.75) - interpolated_quantile("x", 0.25)
    chart_stats = ranked_df.groupBy(*chart).agg(
        F.min("x").alias("lowest"),
        (F.max("x") - F.min("x")).alias("span"),
        F.max("group_total").alias("size"),
        iqr.alias("iqr"),
    )
    min_value = F.col("lowest")
    value_range = F.col("span")
    num_bins = F.col("bins")
    target_bins = (
        F.lit(bins)
        if bins
        else _auto_bin_count(F.col("size"), value_range, F.col("iqr"))
    )
    bin_specs = Lookup(
        chart_stats.withColumn(
            "bins", F.when(value_range > 0, target_bins).otherwise(1)
        ),
        chart,
    )

    bin_index = F.floor(F.try_divide(F.col("x") - min_value, value_range) * num_bins)
    bin_keys = [*keys, "lowest", "span", "bins"]
    joined_df = bin_specs.attach_to(ranked_df.select(*keys, "x", "ties"))
    binned_df = joined_df.select(
        *bin_keys, F.least(bin_index, num_bins - 1).alias("bin"), "ties"
    )
    if empty_bins:
        binned_df = union_by_name(
            binned_df, _explode_bins(joined_df.select(bin_keys).distinct())
        )
    bin_counts = binned_df.groupBy(*bin_keys, "bin").agg(total("ties").alias("count"))
    return bin_counts.select(
        *keys,
        "bin",
        (min_value + value_range * F.col("bin") / num_bins).alias("bin_low"),
        (min_value + value_range * (F.col("bin") + 1) / num_bins).alias("bin_high"),
        "count",
    )


def _explode_bins(series: DataFrame) -> DataFrame:
    first_bin = F.col("first_bin")
    last_bin = F.col("bins") - 1
    block_starts = F.sequence(F.lit(0), last_bin, F.lit(BINS_PER_BLOCK))
    blocks_df = series.withColumn("first_bin", F.explode(block_starts)).repartition(
        get_max_parallelism(series.sparkSession), first_bin
    )
    block_bins = F.sequence(
        first_bin, F.least(first_bin + BINS_PER_BLOCK - 1, last_bin)
    )
    return blocks_df.withColumn("bin", F.explode(block_bins)).drop("first_bin")


def _auto_bin_count(size: Column, value_range: Column, iqr: Column) -> Column:
    # Compute ceil(log2(size)) as a bit length, which stays exact at powers of two.
    sturges = F.length(F.bin(size - 1)) + 1
    return F.greatest(
        sturges, F.ceil(F.try_divide(value_range * F.pow(size, 1 / 3), 2 * iqr))
    )


def density_curve(
    rows: DataFrame, value: str, by: Sequence[str], points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel ``density`` at evenly spaced ``x`` from the minimum to the maximum.

    Builds one curve per group of ``by`` columns (at least one is required). The ``bandwidth``
    follows Scott's rule. Groups with fewer than two distinct values are omitted.
    """
    if points < 2:
        raise ValueError("a curve needs at least two points")
    counts = materialize(
        _value_counts(rows, by, value).withColumnRenamed("x", "centre")
    )
    centre, frequency = F.col("centre"), F.col("ties")
    group_stats = counts.groupBy(*by).agg(
        F.sum(frequency).alias("size"),
        (F.sum(frequency * centre) / F.sum(frequency)).alias("mean"),
        F.min(centre).alias("lowest"),
        (F.max(centre) - F.min(centre)).alias("span"),
    )
    size = F.col("size")
    stddev = F.sqrt(F.sum(frequency * (centre - F.col("mean")) ** 2) / (size - 1))
    kde_params = (
        Lookup(group_stats.filter("span > 0"), by)
        .attach_to(counts)
        .groupBy(*by, "size", "lowest", "span")
        .agg((stddev * F.pow(size, -0.2)).alias("bandwidth"))
    )
    x = F.col("lowest") + F.col("span") * F.col("point") / (points - 1)
    distance = (F.col("x") - centre) / F.col("bandwidth")
    mean_kernel = F.sum(frequency * F.exp(-0.5 * distance * distance)) / F.sum(
        frequency
    )
    return (
        Lookup(kde_params, by)
        .attach_to(counts)
        # Repartition across all cores before exploding each value into one row per grid point.
        .repartition(get_max_parallelism(rows.sparkSession), centre)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", x)
        .groupBy(*by, "point", "x", "bandwidth")
        .agg(
            (mean_kernel / (F.col("bandwidth") * math.sqrt(math.tau))).alias("density")
        )
    )


def _value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    values = rows.select(*keys, finite(value).alias("x")).filter("x IS NOT NULL")
    return values.groupBy(*keys, "x").agg(F.count("*").alias("ties"))
