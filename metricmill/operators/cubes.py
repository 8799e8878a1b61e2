"""Exact distinct counts over multiple grouping sets.

Grouping sets with a distinct count replicate every unit once per set and shuffle all the copies.
Units with the same profile (the dimension value combinations they appear with) contribute equally
to every set, and there are few distinct profiles. Units are therefore pre-aggregated by profile,
and only the profiles are replicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.operators.reshape import TOTAL_LABEL, explode_variants

# Units with more combinations than this are counted individually, to bound the profile size.
MAX_PROFILE_LENGTH = 8


def count_distinct_by_grouping_sets(
    df: DataFrame,
    by: Sequence[str],
    unit_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    counter_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact distinct count ``units`` and the sums of ``counter_cols`` for each group,
    named grouping set and combination of dimension values.

    ``df`` must have one row per group, unit and combination of all dimensions. In the result,
    ``sliced_by`` holds the grouping set's name, and dimensions outside that set are null.
    """
    dimensions = list(
        dict.fromkeys(name for cols in grouping_sets.values() for name in cols)
    )
    variants = (
        {
            "sliced_by": F.lit(set_name),
            **{d: d if d in cols else F.lit(None) for d in dimensions},
        }
        for set_name, cols in grouping_sets.items()
    )
    group_cols = [*by, "sliced_by", *dimensions]
    return (
        _merge_by_profile(df, by, unit_col, dimensions, counter_cols)
        .select(*by, unit_col, "units", *counter_cols, explode_variants(*variants))
        .groupBy(*group_cols, unit_col)
        .agg(F.max("units").alias("units"), *sum_aggregates(*counter_cols))
        .groupBy(group_cols)
        .agg(*sum_aggregates("units", *counter_cols))
    )


def count_distinct_by_dimension(
    df: DataFrame,
    by: Sequence[str],
    unit_col: str,
    dimensions: Sequence[str],
    counter_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``count_distinct_by_grouping_sets`` to each ``dimension`` separately and to the grand
    total ``('all', 'all')``. Values are cast to string in ``dimension_value``.
    """
    grouping_sets = {TOTAL_LABEL: [], **{name: [name] for name in dimensions}}
    dimension_value = F.coalesce(
        F.when(F.col("sliced_by") == TOTAL_LABEL, TOTAL_LABEL),
        *(F.col(name).cast("string") for name in dimensions),
    )
    return count_distinct_by_grouping_sets(
        df, by, unit_col, grouping_sets, counter_cols
    ).select(
        *by,
        F.col("sliced_by").alias("dimension"),
        dimension_value.alias("dimension_value"),
        "units",
        *counter_cols,
    )


def _merge_by_profile(
    df: DataFrame,
    by: Sequence[str],
    unit_col: str,
    dimensions: Sequence[str],
    counter_cols: Sequence[str],
) -> DataFrame:
    """Aggregate by profile, keeping the minimum unit ID and the unit count in ``units``."""
    unit_window = (
        Window.partitionBy(unit_col, *by)
        .orderBy(*dimensions)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    within_limit = F.col("_combinations") <= MAX_PROFILE_LENGTH
    profile = F.collect_list(F.when(within_limit, F.struct(*dimensions))).over(
        unit_window
    )
    return (
        df.withColumn("_combinations", F.count("*").over(unit_window))
        .withColumn("_profile", profile)
        .groupBy(
            *by,
            "_profile",
            F.when(~within_limit, F.col(unit_col)).alias("_alone"),
            *dimensions,
        )
        .agg(
            F.min(unit_col).alias(unit_col),
            F.count("*").alias("units"),
            *sum_aggregates(*counter_cols),
        )
    )
