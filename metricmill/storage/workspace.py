"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metricmill.concurrency import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="metricmill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory for reuse by downstream steps."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Tell the planner when the result has a single partition, so downstream steps skip shuffles.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() == 1
        else checkpointed_df
    )


def materialize_to_storage(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so after a
    dozen iterations that arithmetic would dominate planning. Parquet files report their true size.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, (partial(materialize, df) for df in dfs))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
