"""Batch and streaming readers for the input tables in a Parquet data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG
from metricmill.sources.schemas import (
    FEED,
    LOG_TABLES,
    MESSAGES,
    MOBILE_PLANS,
    MOBILE_SUBSCRIBERS,
    MOBILE_USAGE,
    TableSchema,
)


def read_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table.path(data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return read_table(spark, data_dir, FEED)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return read_table(spark, data_dir, MESSAGES)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def read_mobile_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the mobile usage, subscriber and plan tables."""
    tables = (MOBILE_USAGE, MOBILE_SUBSCRIBERS, MOBILE_PLANS)
    return tuple(read_table(spark, data_dir, table) for table in tables)


def log_columns_ddl(columns: Sequence[str]) -> str:
    """Build a DDL schema string for the given columns from either log."""
    types = FEED.types | MESSAGES.types
    return ", ".join(f"{name} {types[name]}" for name in columns)


def stream_logs(
    spark: SparkSession,
    data_dir: str,
    logs: Sequence[str],
    columns: Sequence[str],
    bytes_per_batch: int,
) -> DataFrame:
    """Read the log directories recursively as one stream, tagging each row with its ``log``.

    Columns missing from a log are null in its rows. Do not replace this with a union of per-log
    streams: in a micro-batch with files from only one log, Spark would constant-fold ``log`` and
    mislabel the other log's rows as they are emitted from the state store.
    """
    reader = spark.readStream.schema(log_columns_ddl(columns))
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    log_dirs = ",".join(LOG_TABLES[log].file_name for log in logs)
    stream_df = reader.parquet(f"{data_dir}/{{{log_dirs}}}", recursiveFileLookup=True)
    is_message = F.col("_metadata.file_path").contains(f"/{MESSAGES.file_name}")
    return stream_df.withColumn(
        "log", F.when(is_message, MESSAGE_LOG).otherwise(FEED_LOG)
    )
