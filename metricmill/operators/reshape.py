"""Wide-to-long reshaping, so that a single aggregation can cover many slices or metrics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricmill.functions import ColumnOrName, as_column

SLICE_COLUMNS = ("dimension", "dimension_value")
TOTAL_LABEL = "all"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, adding a column that identifies each row's source DataFrame."""
    return union_by_name(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def unpivot_dimensions(
    df: DataFrame,
    id_cols: Sequence[str],
    dimensions: Sequence[str],
    include_total: bool = False,
) -> DataFrame:
    """Unpivot dimension columns into ``dimension`` and a string ``dimension_value``.

    ``include_total`` adds the slice ``('all', 'all')``, which contains every row.
    """
    values = [F.col(name).cast("string").alias(name) for name in dimensions]
    if include_total:
        values.append(F.lit(TOTAL_LABEL).alias(TOTAL_LABEL))
    return df.unpivot(list(id_cols), values, *SLICE_COLUMNS)


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value``, preserving nulls."""
    values = [F.col(name).cast(value_type).alias(name) for name in metrics]
    return df.unpivot(list(id_cols), values, "metric", "value")


def explode_variants(*variants: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator column that emits one row per variant.

    Every variant must map the same column names to expressions.
    """
    structs = (
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))
