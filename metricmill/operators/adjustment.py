"""Variance reduction for ratio metric tests, using each unit's pre-experiment data as a covariate.

Applies CUPED (Deng, Xu, Kohavi and Walker, 2013) to the delta-method linearization of the ratio.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.distributions import t_two_sided_p
from metricmill.functions.numeric import FINE_EPSILON, row_sum, snap_to_zero
from metricmill.operators.joins import Lookup
from metricmill.operators.ratios import Ratio
from metricmill.operators.regression import has_variance
from metricmill.operators.significance import ARMS, SIZE_COLUMNS, welch_test
from metricmill.storage.workspace import materialize


def cuped_test(
    units: DataFrame, ratio: Ratio, pre_ratio: Ratio, by: Sequence[str]
) -> DataFrame:
    """Run Welch's test on the arms' pooled ``ratio``, adjusted by the pre-experiment ``pre_ratio``.

    Takes the same input as ``welch_test``, with at least one column in ``by``. The ``pre_ratio``
    counters must predate assignment, and are 0 for new units. Each test returns both sample sizes,
    the regression slope ``theta`` of the outcome on the covariate, the adjusted ``difference`` with
    its ``std_error`` and ``p_value``, and the unadjusted ``raw_std_error``. All but the sample
    sizes are null if an arm has fewer than two units or a zero denominator. The p-value is also
    null if the variance is zero.
    """
    units = materialize(units)
    arm_totals, pre_totals = (
        [F.col(f"_{name}") for name in counters]
        for counters in (ratio.counters, pre_ratio.counters)
    )
    totals = units.groupBy(*by, "arm").agg(
        F.count("*").alias("_size"),
        *(F.sum(name).alias(f"_{name}") for name in ratio.counters),
        *(
            F.sum(F.sum(name)).over(Window.partitionBy(*by)).alias(f"_{name}")
            for name in pre_ratio.counters
        ),
    )
    # Both measure the numerator's deviation from expected, so a unit without history is at the mean.
    outcome = F.try_divide(
        ratio.linearized(*arm_totals) * F.col("_size"), arm_totals[1]
    )
    covariate = F.coalesce(pre_ratio.linearized(*pre_totals), pre_ratio.numerator)
    linearized = (
        Lookup(totals, [*by, "arm"])
        .attach_to(units)
        .select(*by, "arm", F.try_divide(*arm_totals), outcome, covariate)
        .toDF(*by, "arm", "_pooled", "_outcome", "_past")
    )
    pooled, outcome, covariate = map(F.col, linearized.columns[-3:])
    slope = F.when(
        has_variance(covariate),
        F.try_divide(F.covar_samp(covariate, outcome), F.var_samp(covariate)),
    )
    slopes = linearized.groupBy(*by).agg(
        snap_to_zero(F.zeroifnull(slope), FINE_EPSILON).alias("theta")
    )
    with_theta = Lookup(slopes, by).attach_to(linearized)

    in_arm = {arm: F.col("arm") == arm for arm in ARMS}
    raw_variances = (
        F.try_divide(F.var_samp(F.when(cond, outcome)), F.count_if(cond))
        for cond in in_arm.values()
    )
    tests = welch_test(
        with_theta.withColumn("_value", pooled + outcome - F.col("theta") * covariate),
        "_value",
        by,
        theta=F.max("theta"),
        raw_variance=row_sum(raw_variances),
        **{f"{arm}_units": F.count_if(in_arm[arm]) for arm in ARMS},
    )
    estimates = {
        "theta": F.col("theta"),
        "difference": F.col("mean_control") - F.col("mean_treatment"),
        "std_error": F.sqrt(
            row_sum(F.try_divide(f"var_{arm}", f"n_{arm}") for arm in ARMS)
        ),
        "raw_std_error": F.sqrt("raw_variance"),
    }
    has_enough_units = F.least(*SIZE_COLUMNS) >= 2
    results = tests.withColumns(
        {
            name: F.when(has_enough_units, snap_to_zero(expr, FINE_EPSILON))
            for name, expr in estimates.items()
        }
    )
    return results.select(
        *by,
        *(
            F.col(f"{arm}_units").alias(size_col)
            for arm, size_col in zip(ARMS, SIZE_COLUMNS)
        ),
        *estimates,
        t_two_sided_p(F.try_divide("difference", "std_error"), F.col("df")).alias(
            "p_value"
        ),
    )
