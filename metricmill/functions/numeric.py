"""Numeric expressions that return null for undefined results, never an error, NaN or infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column

# Differences below this are floating-point noise.
EPSILON = 1e-9

# Tighter tolerance for legitimately tiny values, such as a standard error over billions of users.
FINE_EPSILON = 1e-12


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, as NumPy does.

    Spark's ``bround`` rounds a double's decimal representation, so it differs on values such as
    1.015. Adding 0.0 normalizes negative zero.
    """
    scale = float(10**places)
    return F.rint(value * scale) / scale + 0.0


def change_pct(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the signed percent change from ``previous``, rounded to two decimal places."""
    return round_half_even(F.try_divide(value, previous) * 100 - 100, 2)


def snap_to_zero(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values within ``tolerance`` of zero with exactly zero."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinity with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def positive_or_null(value: ColumnOrName) -> Column:
    """Cast to double, returning null unless the value is finite and positive."""
    number = as_column(value).cast("double")
    return F.when((number > 0) & (number < math.inf), number)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true for rows where none of the columns is null, NaN or infinite."""
    return reduce(operator.and_, (finite(column).isNotNull() for column in columns))


def row_sum(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return an aggregate sum over the matching rows, defaulting to 0 if there are none."""
    filtered_value = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def weighted_count(value: ColumnOrName, weight: str | None) -> Column:
    """Return an aggregate count of non-null values, optionally weighted by ``weight``."""
    return F.count(value) if weight is None else total(weight, F.isnotnull(value))


def sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]
