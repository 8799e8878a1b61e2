"""Bank customer analysis: overdue loan risk factors and masking of personal data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import all_finite
from metricmill.functions.text import clean_label
from metricmill.operators.masking import validate_mask_matrix, multiply_by_matrix
from metricmill.operators.reshape import (
    SLICE_COLUMNS,
    create_literal_df,
    unpivot_dimensions,
)

OVERDUE_FACTORS = ("children", "family_status", "education", "loan_purpose", "city")
OVERDUE_PREDICTORS = ("age", "children", "income", "credit_score")

PERSONAL_COLUMNS = ("age", "children", "income", "balance")
MASKED_COLUMNS = ("m1", "m2", "m3", "m4")


def compute_overdue_rates(
    customers: DataFrame, factors: Sequence[str] = OVERDUE_FACTORS
) -> DataFrame:
    """Compute borrower count, overdue rate and lift over the overall rate per factor and level."""
    borrowers = customers.filter(F.col("loan_overdue").isin(0, 1))
    # Pre-aggregate so each raw label is normalized once rather than once per customer.
    raw_counts = (
        unpivot_dimensions(borrowers, ["loan_overdue"], factors)
        .groupBy(*SLICE_COLUMNS, "loan_overdue")
        .count()
    )
    level_counts = raw_counts.groupBy(
        F.col("dimension").alias("factor"),
        clean_label("dimension_value").alias("level"),
    ).agg(
        F.sum("count").alias("borrowers"),
        F.sum(F.col("count") * F.col("loan_overdue")).alias("overdue"),
    )
    factor_window = Window.partitionBy("factor")
    rate = F.col("overdue") / F.col("borrowers")
    overall_rate = F.sum("overdue").over(factor_window) / F.sum("borrowers").over(
        factor_window
    )
    return level_counts.withColumns(
        {"overdue_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def mask_customers(
    customers: DataFrame, matrix: np.ndarray, table_path: str, key_path: str
) -> DataFrame:
    """Write the masked personal columns, without the originals, and return the written table.

    The matrix can reverse the masking, so it is stored separately at ``key_path``. Neither path
    may already exist: overwriting a key would make its table unrecoverable.
    """
    validate_mask_matrix(matrix, len(PERSONAL_COLUMNS))
    first_path, second_path = sorted(
        f"{str(path).rstrip('/')}/" for path in (table_path, key_path)
    )
    if second_path.startswith(first_path):
        raise ValueError("the matrix must be stored apart from the masked table")

    spark = customers.sparkSession
    key_df = create_literal_df(
        spark, [[matrix.tolist()]], "matrix array<array<double>>"
    )
    key_df.write.parquet(str(key_path))
    masked_cols = dict(
        zip(MASKED_COLUMNS, multiply_by_matrix(PERSONAL_COLUMNS, matrix))
    )
    masked_df = customers.withColumns(
        {"is_masked": all_finite(PERSONAL_COLUMNS), **masked_cols}
    ).select("customer_id", "is_masked", *MASKED_COLUMNS)
    masked_df.write.parquet(str(table_path))
    return spark.read.schema(masked_df.schema).parquet(str(table_path))


def unmask_customers(spark: SparkSession, table_path: str, key_path: str) -> DataFrame:
    """Recover the personal columns from a table written by ``mask_customers``."""
    inverse = np.linalg.inv(spark.read.parquet(str(key_path)).first()["matrix"])
    unmasked_cols = dict(
        zip(PERSONAL_COLUMNS, multiply_by_matrix(MASKED_COLUMNS, inverse))
    )
    masked_df = spark.read.parquet(str(table_path))
    return masked_df.withColumns(unmasked_cols).select("customer_id", *unmasked_cols)
