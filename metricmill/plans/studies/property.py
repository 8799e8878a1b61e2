"""Correlations between apartment listing features and price."""

from pyspark.sql import DataFrame

from metricmill.functions.numeric import positive_or_null
from metricmill.operators.regression import compute_correlations

APARTMENT_MEASURES = (
    "total_area",
    "kitchen_area",
    "rooms",
    "floor_no",
    "ceiling_height",
    "centre_km",
    "built_year",
)


def deduplicate_listings(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate listings and set ``price`` to null unless it is finite and positive.

    The large description column is dropped before the shuffle.
    """
    price = positive_or_null("price").alias("price")
    return listings.select(
        "listing_id", price, *APARTMENT_MEASURES, *extra_cols
    ).distinct()


def compute_price_correlations(listings: DataFrame) -> DataFrame:
    """Rank apartment features by their absolute correlation with price."""
    return compute_correlations(
        deduplicate_listings(listings), "price", APARTMENT_MEASURES
    )
