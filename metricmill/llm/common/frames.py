"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column
from metricmill.operators.ranking import top_k
from metricmill.storage.workspace import materialize

# Composite key that distinguishes documents with duplicate or null ids. Neither column is null.
DOCUMENT_KEY = ["doc", "variant"]

MAX_ID = 2**63 - 1
SAMPLE_RESOLUTION = 2**40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, including every column in its files."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which sort by ``doc_id`` (nulls last), then by hash."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("variant"),
    ]


def pack_rows(df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(
    df: DataFrame, results: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns with the same name."""
    result_items = (results or {}).items()
    result_cols = {
        name.lower(): as_column(value).alias(name) for name, value in result_items
    }
    row_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *result_cols.values())


def training_sample(
    df: DataFrame, id_col: Column, size: int, by: str | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, independent of partitioning.

    If ``by`` is given, the sample is stratified evenly on that column, which must not contain
    nulls. A hash filter reduces each group to about twice its quota before the shuffle.
    """
    keys = [by] if by else []
    groups = df.groupBy(keys).count().take(size + 1)
    if len(groups) > size:
        raise ValueError(f"a sample of {size} rows cannot hold every value of {by}")
    quota = size // max(len(groups), 1)
    sizes = (
        F.when(F.col(by) == row[by] if by else F.lit(True), row["count"])
        for row in groups
    )
    group_size = F.coalesce(*sizes, F.lit(0))
    unit_hash = F.pmod(F.xxhash64(id_col), SAMPLE_RESOLUTION) / SAMPLE_RESOLUTION
    candidates = df.filter(unit_hash * group_size < 2 * quota + 20)
    return materialize(
        top_k(candidates, keys, [unit_hash, *df.columns], quota).select(*df.columns)
    )
