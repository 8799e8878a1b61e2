"""Data drift detection using the population stability index (PSI).

A *profile* holds the row count (``rows``) per ``feature`` and ``bin``. Later comparisons need only
the profile, so the baseline data need not be retained. Numeric features use quantile bins, each
with its lower bound in ``low``. Other features get one bin per distinct value, regardless of
cardinality. Missing and non-finite values share the null bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from metricmill.errors import SchemaError
from metricmill.functions.numeric import finite, snap_to_zero, sum_aggregates, total
from metricmill.operators.ranking import quantile_bin, rank_distinct_values
from metricmill.operators.reshape import union_by_name

BINS = 10

# Added to every bin in both samples, so that the PSI stays finite for empty bins.
PSEUDOCOUNT = 0.5

# Conventional PSI thresholds for investigating a feature and for retraining, respectively.
SHIFTED, CHANGED = 0.1, 0.25

FEATURE_VALUES_TYPE = "array<struct<feature string, number double, level string>>"


def fit_profile(
    df: DataFrame, features: Sequence[str], num_bins: int = BINS
) -> DataFrame:
    """Build a profile of ``features`` from exact ranks over all rows. Tied values share a bin."""
    row_count = F.count("*").alias("rows")
    values_df = _unpivot_features(df, features)
    numeric_bins_df = (
        rank_distinct_values(
            values_df.filter("number IS NOT NULL"), ["feature"], "number", row_count
        )
        .groupBy("feature", quantile_bin(num_bins).cast("string").alias("bin"))
        .agg(F.min("number").alias("low"), *sum_aggregates("rows"))
    )
    level_groups = values_df.filter("number IS NULL").groupBy(
        "feature", F.col("level").alias("bin")
    )
    return union_by_name(numeric_bins_df, level_groups.agg(row_count))


def measure_drift(profile_df: DataFrame, df: DataFrame) -> DataFrame:
    """Measure the drift of ``df`` from a stored profile, returning one row per profiled feature.

    ``noise`` is the expected ``psi`` for two samples of these sizes from the same population.
    ``status`` classifies ``psi - noise`` as ``stable``, ``shifted`` or ``changed``.
    ``unseen_share`` is the fraction of new rows whose category is not in the profile; out-of-range
    numeric values fall into the outermost bins. All of these are null if ``df`` is empty.
    """
    features = [
        row.feature for row in profile_df.select("feature").distinct().collect()
    ]
    if missing_cols := sorted(set(features) - set(df.columns)):
        raise SchemaError(f"the rows lack the profiled columns {missing_cols}")
    counts_df = (
        union_by_name(
            profile_df,
            _assign_bins(_unpivot_features(df, features), profile_df).withColumn(
                "new", F.lit(1)
            ),
        )
        .groupBy("feature", "bin")
        .agg(total("rows").alias("old"), total("new").alias("new"))
    )
    old = F.col("old")
    new = F.col("new")
    is_missing = F.isnull("bin")

    def share_where(bin_count: Column, condition: Column) -> Column:
        return F.try_divide(total(bin_count, condition), F.sum(bin_count))

    # Each sample's proportions sum to 1, so the sample totals cancel out of the log term. PSI then
    # reduces to a plain aggregate, and no task needs all the bins of a feature.
    def mean_log_ratio(bin_count: Column) -> Column:
        log_ratio = F.log((new + PSEUDOCOUNT) / (old + PSEUDOCOUNT))
        return F.sum((bin_count + PSEUDOCOUNT) * log_ratio) / F.sum(
            bin_count + PSEUDOCOUNT
        )

    psi = snap_to_zero(mean_log_ratio(new) - mean_log_ratio(old))
    noise = F.try_divide((F.count("*") - 1) * (1 + F.sum(new) / F.sum(old)), F.sum(new))
    metrics_df = counts_df.groupBy("feature").agg(
        F.sum(old).alias("old_rows"),
        F.sum(new).alias("new_rows"),
        share_where(old, is_missing).alias("old_missing_share"),
        share_where(new, is_missing).alias("new_missing_share"),
        share_where(new, ~is_missing & (old == 0)).alias("unseen_share"),
        F.when(F.sum(new) > 0, psi).alias("psi"),
        noise.alias("noise"),
    )
    excess_psi = F.col("psi") - F.col("noise")
    status = F.when(excess_psi < SHIFTED, "stable").when(
        excess_psi < CHANGED, "shifted"
    )
    return metrics_df.withColumn(
        "status", status.when(excess_psi >= CHANGED, "changed")
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot each row to one row per ``feature``, with a finite ``number`` or string ``level``."""

    def to_feature_struct(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            number, level = finite(name), F.lit(None)
        else:
            number, level = F.lit(None), F.col(name)
        values = number.cast("double").alias("number"), level.cast("string").alias(
            "level"
        )
        return F.struct(F.lit(name).alias("feature"), *values)

    return df.select(
        F.inline(F.array(*map(to_feature_struct, features)).cast(FEATURE_VALUES_TYPE))
    )


def _assign_bins(values_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Assign a ``bin`` to each feature value. Only one edge per numeric bin is broadcast."""
    edges = profile_df.filter("low IS NOT NULL").groupBy("feature")
    edges = edges.agg(F.collect_list(F.struct("low", "bin")).alias("edges"))
    lower_edge = F.array_max(
        F.filter("edges", lambda edge: edge.low <= F.col("number"))
    )
    numeric_bin = F.coalesce(lower_edge.bin, F.array_min("edges").bin, F.lit("0"))
    bin_label = F.when(F.isnotnull("number"), numeric_bin).otherwise(F.col("level"))
    return values_df.join(F.broadcast(edges), "feature", "left").select(
        "feature", bin_label.alias("bin")
    )
