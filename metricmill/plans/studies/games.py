"""Game sales by market and title trait, used to select titles for marketing campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import positive_or_null, sum_aggregates
from metricmill.operators.reshape import SLICE_COLUMNS, unpivot_dimensions
from metricmill.operators.significance import (
    ALPHA,
    CONTROL,
    moment_aggregates,
    welch_from_moments,
)


def compare_sales_by_trait(
    titles: DataFrame, sales: DataFrame, traits: Sequence[str]
) -> DataFrame:
    """Compare the revenue of titles with each trait value against the rest of their market.

    ``titles`` has one row per ``title_id`` with the ``traits`` columns; ``sales`` has ``title_id``,
    ``market`` and ``revenue``. A title is included only in markets where it has positive revenue.

    ``lift`` is revenue per title divided by the market average, and ``place`` ranks a trait's
    values by lift. ``p_value`` comes from Welch's t-test against the remaining titles.
    ``stands_out`` flags significance after Bonferroni correction for the trait's number of values.
    """
    title_revenue = (
        sales.filter(F.isnotnull("market") & positive_or_null("revenue").isNotNull())
        .groupBy("title_id", "market")
        .agg(*sum_aggregates("revenue"))
    )
    group_stats = (
        unpivot_dimensions(
            title_revenue.join(titles, "title_id"), ["market", "revenue"], traits
        )
        .groupBy("market", *SLICE_COLUMNS)
        .agg(*moment_aggregates(F.col("revenue"), CONTROL))
    )
    trait_window = Window.partitionBy("market", "dimension")
    size = F.col("n_control")
    mean = F.col("mean_control")
    market_size = F.col("market_size")
    market_mean = F.col("market_mean")
    # Derive the remaining titles' moments by subtracting this group from the market totals.
    group_sum_squares = F.coalesce(F.col("var_control") * (size - 1), F.lit(0.0))
    group_contribution = group_sum_squares + size * (mean - market_mean) ** 2
    rest_size = market_size - size
    rest_mean = F.try_divide(market_size * market_mean - size * mean, rest_size)
    rest_contribution = (
        F.sum(group_contribution).over(trait_window) - group_contribution
    )
    rest_sum_squares = rest_contribution - rest_size * (rest_mean - market_mean) ** 2
    moments = group_stats.withColumns(
        {
            "market_size": F.sum(size).over(trait_window),
            "market_mean": F.sum(size * mean).over(trait_window)
            / F.sum(size).over(trait_window),
            "tests": F.count("*").over(trait_window),
            "place": F.row_number().over(
                trait_window.orderBy(mean.desc(), "dimension_value")
            ),
        }
    ).withColumns(
        {
            "n_treatment": rest_size,
            "mean_treatment": rest_mean,
            "var_treatment": F.try_divide(
                F.greatest(rest_sum_squares, F.lit(0.0)), rest_size - 1
            ),
        }
    )
    return welch_from_moments(moments).select(
        "market",
        F.col("dimension").alias("trait"),
        F.col("dimension_value").alias("trait_value"),
        "place",
        size.alias("titles"),
        mean.alias("revenue_per_title"),
        (size * mean / (market_size * market_mean)).alias("market_share"),
        (mean / market_mean).alias("lift"),
        "p_value",
        F.coalesce(F.col("p_value") * F.col("tests") <= ALPHA, F.lit(False)).alias(
            "stands_out"
        ),
    )
