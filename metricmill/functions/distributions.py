"""Tail probabilities, computed with the Commons Math special functions bundled with Spark.

Small tails are computed directly rather than as ``1 - cdf``, so they keep their relative accuracy
down to about 1e-300. A null statistic gives a null probability.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    return F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *(argument.cast("double") for argument in arguments),
    ).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``df`` degrees of freedom."""
    t_sq, half, half_df = t * t, F.lit(0.5), df / 2
    # For large df and small t, df / (df + t^2) rounds to 1, so use the complement of the
    # central probability mass instead.
    central_mass = _call_special_function(
        "Beta", "regularizedBeta", t_sq / (df + t_sq), half, half_df
    )
    tail_mass = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t_sq), half_df, half
    )
    return F.when(t_sq < 1, 1 - central_mass).when(t_sq >= 1, tail_mass)


def normal_two_sided_p(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_1df_p(chi2: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom."""
    return normal_two_sided_p(F.sqrt(chi2))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
