"""Ranks, running totals and exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName
from metricmill.functions.numeric import sum_aggregates, weighted_count
from metricmill.operators.reshape import union_by_name
from metricmill.storage.workspace import materialize

TOP_K_SHARDS = 256


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the
    shuffle. For larger ``k``, each group is first reduced to the top ``k`` rows per hash shard.
    """

    def limit_per_group(
        candidates_df: DataFrame, *group_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *by, F.pmod(F.xxhash64(*df.columns), TOP_K_SHARDS))
    return limit_per_group(df, *by)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add ``total_before``, the summed weight of the group's preceding rows, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, and each partition's running total is offset by the weight of the preceding partitions.
    ``order_by`` must uniquely identify each row within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_weight": weight, "_range": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*sum_aggregates("_weight"))
        .select(
            *by,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_weight"),
            F.sum("_weight").over(group_window).alias("_group_weight"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.asc_nulls_last("_group_weight"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "total_before": F.sum("_weight").over(running_window) - F.col("_weight"),
        "group_total": F.first("_group_weight").over(running_window),
    }
    totals_df = union_by_name(partitioned_df, offsets_df).withColumns(totals)
    return totals_df.filter("_group_weight IS NULL").select(*df.columns, *totals)


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    totals_df = with_running_totals(df, by, order_by, F.lit(1))
    return totals_df.select(*df.columns, (F.col("total_before") + 1).alias("place"))


def rank_distinct_values(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with its count ``ties`` and running totals.

    Equal values are aggregated before sorting. Nulls get a row with a count of zero, so that
    ``extra_aggs`` still cover every input row. The optional ``weight`` column holds the number of
    observations each row represents.
    """
    counts_df = df.groupBy(*by, value_col).agg(
        weighted_count(value_col, weight).alias("ties"), *extra_aggs
    )
    return with_running_totals(counts_df, by, [value_col], F.col("ties"))


def quantile_bin(num_bins: int) -> Column:
    """Return the 0-based quantile bin of each ``rank_distinct_values`` row, by its midrank."""
    if num_bins < 1:
        raise ValueError(f"cannot divide values into {num_bins} bins")
    return F.expr(
        f"int((2 * total_before + ties) * {num_bins:d} div (2 * group_total))"
    )


def exact_quantile(value_col: str, level: float) -> Column:
    """Aggregate ``rank_distinct_values`` rows to the value at 0-based rank ``floor(level * n)``."""
    return _value_at(
        value_col, F.floor(F.col("group_total") * F.lit(_to_decimal_level(level)))
    )


def interpolated_quantile(value_col: str, level: float) -> Column:
    """Aggregate ``rank_distinct_values`` rows to a linearly interpolated quantile."""
    position = (F.col("group_total") - 1) * F.lit(_to_decimal_level(level))
    lower = _value_at(value_col, F.floor(position))
    upper = _value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1).cast("double")


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(F.when(F.col("total_before") <= position, F.col(value_col)))


def _to_decimal_level(level: float) -> Decimal:
    """Validate ``level`` and convert it to ``Decimal``, since 0.29 * 100 < 29 in floating point."""
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level lies between 0 and 1, unlike {level}")
    return Decimal(str(level))
