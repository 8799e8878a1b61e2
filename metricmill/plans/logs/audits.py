"""Event log audits: column profiles, duplicate deliveries and late arrivals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.functions.times import next_day_at, quarter_end, utc_date
from metricmill.operators.reshape import create_literal_df, union_by_name
from metricmill.plans.events import union_logs
from metricmill.plans.mart.jobs import is_late_arrival
from metricmill.plans.reports import REPORT_HOUR
from metricmill.settings import estimate_num_tasks

MICROS_PER_SECOND = 1_000_000

# Hot keys are detected by counting rows in this many user hash buckets, regardless of log size.
USER_BUCKETS = 10_000

# A bucket is hot if it exceeds the mean bucket size by this fraction of the rows per task.
HOT_KEY_SHARE = 0.02

# Task count multiplier, since partitioning by user is more skewed than partitioning by event.
HEADROOM = 1.25


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, non-null count and exact distinct count.

    Each column is scanned and grouped separately. On columnar files this reads no more data than a
    single pass, whereas multiple distinct counts in one aggregation would copy each row per column.
    """
    value_counts = (
        df.groupBy(F.col(name).alias("value"))
        .count()
        .select(
            F.lit(name).alias("column_name"),
            F.isnotnull("value").alias("filled"),
            "count",
        )
        for name in df.columns
    )
    column_types = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    column_counts = (
        union_by_name(*value_counts)
        .groupBy("column_name")
        .agg(
            total("count").alias("num_rows"),
            total("count", F.col("filled")).alias("non_null"),
            F.count_if("filled").alias("num_distinct"),
        )
    )
    return column_types.join(column_counts, "column_name", "left").fillna(0)


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per event, with its number of ``copies`` and ``first_loaded_at``.

    Events have no ID, so rows that match on all columns except ``loaded_at`` are duplicates.

    Duplicates are rare, so map-side aggregation would make each task buffer its entire input.
    Instead, the log is counted and repartitioned first, with the partition count sized to match.
    """
    keys = [name for name in log.columns if name != "loaded_at"]
    num_partitions, partition_id = _plan_user_partitions(log, keys)
    # Put the timestamps first so that a user's repeated values are contiguous in the shuffle data.
    timestamp_cols = ("time", "loaded_at")
    return (
        log.select(*timestamp_cols, *log.drop(*timestamp_cols).columns)
        .repartitionById(num_partitions, partition_id)
        .groupBy(*keys, partition_id.alias("_task"))
        .agg(F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at"))
        .drop("_task")
    )


def _plan_user_partitions(log: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the partition count and a partition ID expression that co-locates equal ``keys``.

    A user's rows share most of their values, so they compress well in the same shuffle partition.
    Only rows in hot buckets are distributed by event, to limit skew.
    """
    bucket = F.pmod(F.hash("user_id"), USER_BUCKETS)
    bucket_sizes = dict(log.groupBy(bucket).count().collect())
    num_rows = sum(bucket_sizes.values())
    num_partitions = math.ceil(
        HEADROOM * estimate_num_tasks(log.sparkSession, num_rows)
    )
    hot_threshold = num_rows / USER_BUCKETS + HOT_KEY_SHARE * num_rows / num_partitions
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > hot_threshold]
    )
    partition_hash = F.when(is_hot, F.hash(*keys)).otherwise(F.xxhash64("user_id"))
    return num_partitions, F.pmod(partition_hash, num_partitions).cast("int")


def count_late_arrivals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per log and date, count rows that missed each job's cutoff or are ahead of ``loaded_at``."""
    loaded_at = F.col("loaded_at")
    delay_micros = F.unix_micros(loaded_at) - F.unix_micros("time")
    return (
        union_logs(feed, messages)
        .groupBy("log", utc_date().alias("event_date"))
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if(loaded_at >= quarter_end()).alias("missed_alert"),
            F.count_if(loaded_at >= next_day_at(REPORT_HOUR)).alias("missed_report"),
            F.count_if(is_late_arrival()).alias("missed_mart"),
            F.count_if(delay_micros < 0).alias("clock_ahead"),
            F.floor(F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )
