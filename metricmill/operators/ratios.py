"""Ratio metrics such as likes per view, and transforms that simplify their significance testing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.hashing import hash_bucket
from metricmill.functions.numeric import sum_aggregates, total
from metricmill.operators.ranking import exact_quantile, rank_distinct_values


@dataclass(frozen=True)
class Ratio:
    """A ratio of two per-unit counter columns. It is null where the denominator is 0."""

    numerator: str
    denominator: str

    @property
    def counters(self) -> tuple[str, str]:
        return self.numerator, self.denominator

    def per_row(self) -> Column:
        """Return the row-level ratio."""
        return F.try_divide(self.numerator, self.denominator)

    def pooled(self, condition: Column | None = None) -> Column:
        """Aggregate to the ratio of sums, which weights each unit by its denominator."""
        return F.try_divide(
            total(self.numerator, condition), total(self.denominator, condition)
        )

    def smoothed(self, prior: Column, strength: float) -> Column:
        """Shrink the ratio towards ``prior`` by adding ``strength`` pseudo-observations."""
        return F.try_divide(
            F.col(self.numerator) + prior * strength, F.col(self.denominator) + strength
        )

    def linearized(self, base_numerator: Column, base_denominator: Column) -> Column:
        """Return ``numerator - baseline ratio * denominator``, which unlike a ratio is additive."""
        counters = map(F.col, self.counters)
        return F.try_divide(
            _cross_difference(*counters, base_numerator, base_denominator),
            base_denominator,
        )

    def change(self, is_before: Column, is_after: Column) -> Column:
        """Aggregate to the pooled ratio of ``is_after`` rows minus that of ``is_before`` rows."""
        new, old = (
            [total(name, condition) for name in self.counters]
            for condition in (is_after, is_before)
        )
        return F.try_divide(
            _cross_difference(*new, *old), new[1].cast("double") * old[1]
        )


def _cross_difference(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the numerator of ``a/b - c/d``. Dividing once stops rounding from breaking ties."""
    return a.cast("double") * d - c.cast("double") * b


def bucket_ratios(
    units_df: DataFrame,
    ratio: Ratio,
    by: Sequence[str],
    unit_col: str,
    num_buckets: int,
    level: float,
) -> DataFrame:
    """Aggregate units by group and hash ``bucket``, returning ``num_units``, the counter sums, the
    ``pooled`` ratio and the exact ``quantile`` of the per-unit ratios at ``level``.
    """
    group_cols = [*by, "bucket"]
    bucketed_df = units_df.withColumns(
        {"bucket": hash_bucket(unit_col, num_buckets), "_ratio": ratio.per_row()}
    )
    extra_aggs = (F.count("*").alias("num_units"), *sum_aggregates(*ratio.counters))
    return (
        rank_distinct_values(bucketed_df, group_cols, "_ratio", *extra_aggs)
        .groupBy(*group_cols)
        .agg(
            *sum_aggregates("num_units", *ratio.counters),
            ratio.pooled().alias("pooled"),
            exact_quantile("_ratio", level).alias("quantile"),
        )
    )
