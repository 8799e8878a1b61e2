"""Two-sample tests implemented as aggregations, so that many tests can run in one job.

The input has one row per observation, with ``arm`` set to ``'control'`` or ``'treatment'``. The
``by`` columns identify each test. Null values are ignored, so unioning in a row with only the
``by`` columns makes a test appear in the output even if it has no data. Differences are control
minus treatment and p-values are two-sided.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.distributions import normal_two_sided_p, t_two_sided_p
from metricmill.functions.numeric import snap_to_zero, weighted_count
from metricmill.operators.ranking import rank_distinct_values

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

# Significance level: the null hypothesis is rejected when p <= ALPHA.
ALPHA = 0.05

SIZE_COLUMNS = ("n_control", "n_treatment")
MEAN_COLUMNS = ("mean_control", "mean_treatment")


def moment_aggregates(values: Column, arm: str) -> list[Column]:
    """Return aggregates for ``n_<arm>``, ``mean_<arm>`` and the sample variance ``var_<arm>``."""
    # Force zero variance for constant samples: merging partial aggregates can add rounding error.
    variance = F.var_samp(values) * (F.min(values) < F.max(values)).cast("double")
    return [
        F.count(values).alias(f"n_{arm}"),
        F.avg(values).alias(f"mean_{arm}"),
        variance.alias(f"var_{arm}"),
    ]


def sample_moments(
    rows: DataFrame, value: str, by: Sequence[str], **more: Column
) -> DataFrame:
    """Compute the moments of both arms for each test, plus any extra aggregates in ``more``."""
    values = F.col(value).cast("double")
    control, treatment = (
        moment_aggregates(F.when(F.col("arm") == arm, values), arm) for arm in ARMS
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in more.items())
    return rows.groupBy(*by).agg(*control, *treatment, *extra_aggs)


def welch_test(
    rows: DataFrame, value: str, by: Sequence[str] = (), **more: Column
) -> DataFrame:
    """Run Welch's unequal-variance t-test.

    Returns ``sample_moments`` plus ``t_stat``, ``df`` and ``p_value``. These three are null if an
    arm has fewer than two values or both arms are constant.
    """
    return welch_from_moments(sample_moments(rows, value, by, **more))


def weighted_welch_test(
    rows: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run ``welch_test`` on rows that each represent ``weight`` identical observations.

    Variances are computed from sums of squares. To avoid precision loss, centre the values first
    if their mean is large relative to their standard deviation.
    """
    moments = []
    for arm in ARMS:
        values = F.when(F.col("arm") == arm, F.col(value).cast("double"))
        size = weighted_count(values, weight)
        weighted_sum = F.sum(values * F.col(weight))
        sum_sq = F.sum(values * values * F.col(weight)) - F.try_divide(
            weighted_sum * weighted_sum, size
        )
        clamped_sum_sq = F.when(
            (F.min(values) < F.max(values)) & (sum_sq > 0), sum_sq
        ).otherwise(0.0)
        moments += [
            size.alias(f"n_{arm}"),
            F.try_divide(weighted_sum, size).alias(f"mean_{arm}"),
            F.when(size > 1, clamped_sum_sq / (size - 1)).alias(f"var_{arm}"),
        ]
    return welch_from_moments(rows.groupBy(*by).agg(*moments))


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Run ``welch_test`` on precomputed moments of both arms."""
    sizes = [F.col(name) for name in SIZE_COLUMNS]
    a, b = (F.try_divide(f"var_{arm}", size) for arm, size in zip(ARMS, sizes))
    dof_denominator = F.try_divide(a * a, sizes[0] - 1) + F.try_divide(
        b * b, sizes[1] - 1
    )
    return _t_test(moments, a + b, F.try_divide((a + b) ** 2, dof_denominator))


def student_test(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Run Student's pooled-variance t-test. Columns and null handling match ``welch_test``."""
    return student_from_moments(sample_moments(rows, value, by))


def student_from_moments(moments: DataFrame) -> DataFrame:
    """Run ``student_test`` on precomputed moments of both arms."""
    n_a, n_b = (F.col(name).cast("double") for name in SIZE_COLUMNS)
    dof = n_a + n_b - 2
    sum_sq = (n_a - 1) * F.col("var_control") + (n_b - 1) * F.col("var_treatment")
    return _t_test(moments, F.try_divide(sum_sq * (n_a + n_b), dof * n_a * n_b), dof)


def _t_test(moments: DataFrame, sampling_var: Column, dof: Column) -> DataFrame:
    difference = F.col("mean_control") - F.col("mean_treatment")
    statistics = {
        "t_stat": snap_to_zero(F.try_divide(difference, F.sqrt(sampling_var))),
        "df": F.when(sampling_var > 0, dof),
    }
    p_value = t_two_sided_p(F.col("t_stat"), F.col("df"))
    return moments.withColumns(statistics).withColumn("p_value", p_value)


def mann_whitney_test(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Run the Mann-Whitney U test, returning both sample sizes, ``u_stat``, ``z`` and ``p_value``.

    ``u_stat`` counts the pairs in which control is greater, with ties counted as 0.5. It is derived
    from mid-ranks, which avoids a cross join. The normal approximation includes tie and continuity
    corrections. The statistic is null if an arm is empty, and the p-value is null if all values are
    tied. The optional ``weight`` column gives the number of identical observations per row.
    """
    control_count = weighted_count(
        F.when(F.col("arm") == CONTROL, F.col(value)), weight
    )
    ties = F.col("ties").cast("double")
    # Centre the ranks on the mean rank to avoid subtracting two very large rank sums.
    centred_rank = F.col("total_before") + (ties - F.col("group_total")) / 2
    totals = (
        rank_distinct_values(
            rows, by, value, control_count.alias("in_control"), weight=weight
        )
        .groupBy(*by)
        .agg(
            F.sum("in_control").alias("n_control"),
            F.sum(F.col("ties") - F.col("in_control")).alias("n_treatment"),
            F.sum(F.col("in_control") * centred_rank).alias("excess"),
            F.sum(ties * centred_rank * centred_rank).alias("rank_squares"),
        )
    )
    n_a, n_b = (F.col(name).cast("double") for name in SIZE_COLUMNS)
    num_pairs = F.nullif(n_a * n_b, F.lit(0.0))
    variance = F.try_divide(
        num_pairs * F.col("rank_squares"), (n_a + n_b) * (n_a + n_b - 1)
    )
    return totals.select(
        *by,
        *SIZE_COLUMNS,
        (num_pairs / 2 + F.col("excess")).alias("u_stat"),
        F.try_divide(F.abs("excess") - 0.5, F.sqrt(variance)).alias("z"),
    ).withColumn("p_value", normal_two_sided_p(F.col("z")))
