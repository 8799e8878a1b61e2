"""Experiment units: one user within one arm, with their likes, views and CTR.

A user who appears in two arms is a separate unit in each, aggregated from that arm's rows only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName
from metricmill.functions.actions import count_likes, count_views
from metricmill.operators.ratios import Ratio
from metricmill.operators.reshape import create_literal_df, explode_variants
from metricmill.operators.significance import ARMS
from metricmill.periods import Period

CTR = Ratio("likes", "views")

# The ``exp_group`` values of the control and treatment arms, in that order.
GroupPair = tuple[int, int]
PAIR_KEY = ("control_group", "treatment_group")


def with_ctr(units: DataFrame) -> DataFrame:
    """Add ``ctr``, which is null when there are no views and may exceed 1."""
    return units.withColumn("ctr", CTR.per_row())


def user_ctr(feed: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Compute likes, views and CTR per ``exp_group``, user and any ``extra_keys``."""
    grouped = feed.groupBy(*extra_keys, "exp_group", "user_id")
    return with_ctr(grouped.agg(count_likes(), count_views()))


def filter_groups(df: DataFrame, groups: Sequence[int]) -> DataFrame:
    """Return the rows whose ``exp_group`` is in ``groups``."""
    return df.filter(
        F.isnotnull("exp_group") & F.col("exp_group").isin(sorted(set(groups)))
    )


def assign_arms(df: DataFrame, pairs: Sequence[GroupPair]) -> DataFrame:
    """Emit each row once per pair containing its ``exp_group``, labeled with its ``arm``."""
    arm_assignments = (
        {
            **dict(zip(PAIR_KEY, map(F.lit, pair))),
            "arm": F.lit(arm),
            "_member": F.lit(group),
        }
        for pair in dict.fromkeys(map(tuple, pairs))
        for arm, group in zip(ARMS, pair)
    )
    filtered = filter_groups(df, [group for pair in pairs for group in pair])
    return (
        filtered.select("*", explode_variants(*arm_assignments))
        .filter("_member = exp_group")
        .drop("_member")
    )


def create_pairs_df(spark: SparkSession, pairs: Sequence[GroupPair]) -> DataFrame:
    """Create one row per pair, to union with the units so pairs without data get a result row."""
    return create_literal_df(spark, pairs, "control_group int, treatment_group int")


def format_run_label(
    period: Period, pairs: Sequence[GroupPair], seed: int | None = None
) -> str:
    """Return the label for an analysis's output tables, e.g. ``2024-05-06_2024-05-12_1v2``."""
    parts = [str(period), *(f"{control}v{treatment}" for control, treatment in pairs)]
    return "_".join(parts if seed is None else [*parts, f"seed{seed}"])
