"""Load the raw logs into a store partitioned by event date.

The store has the same layout as a data directory, so any job can read it instead of the raw files
and benefit from partition pruning.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.errors import ValidationError
from metricmill.functions.actions import LIKE, MESSAGE, VIEW, message_action
from metricmill.functions.times import utc_date
from metricmill.operators.reshape import union_with_label
from metricmill.periods import count_rows_by_date
from metricmill.sources.schemas import LOG_TABLES
from metricmill.storage.tables import DailyTable
from metricmill.storage.workspace import materialize


def store_logs(feed: DataFrame, messages: DataFrame, store_dir: str) -> DataFrame:
    """Write both logs unchanged and return a summary of the loaded dates, read from the store.

    Each date partition is fully overwritten, so the input must contain all rows for that date.
    Input with fewer rows than an existing partition is rejected.
    """
    spark = feed.sparkSession
    feed_store, message_store = (
        DailyTable(spark, table.path(store_dir), f"{table.ddl}, event_date date")
        for table in LOG_TABLES.values()
    )
    load_jobs = [
        partial(_load_log, feed, feed_store, F.col("action").isin(VIEW, LIKE)),
        partial(_load_log, messages, message_store, message_action() == MESSAGE),
    ]
    return union_with_label(
        "log", dict(zip(LOG_TABLES, run_concurrently(spark, load_jobs)))
    )


def _load_log(raw: DataFrame, store: DailyTable, is_sound: Column) -> DataFrame:
    events = raw.withColumn("event_date", utc_date())
    input_counts = count_rows_by_date(events)
    if None in input_counts:
        raise ValidationError(
            f"{store.path}: {input_counts[None]} input rows have no time"
        )
    if overlapping_dates := store.dates() & input_counts.keys():
        stored_counts = count_rows_by_date(store.read(overlapping_dates))
        if incomplete_dates := [
            day
            for day, num_rows in stored_counts.items()
            if input_counts[day] < num_rows
        ]:
            raise ValidationError(
                f"{store.path}: the input lacks stored rows of {min(incomplete_dates)}"
            )

    store.create()
    # Logs are in arrival order, so each task covers few dates and no shuffle is needed.
    store.replace(events, file_per_date=False)
    summary = materialize(_summarize_by_date(store.read(input_counts), is_sound))
    if dict(summary.select("event_date", "num_rows").collect()) != input_counts:
        raise ValidationError(
            f"{store.path}: the stored row counts differ from the input's"
        )
    return summary


def _summarize_by_date(log: DataFrame, is_sound: Column) -> DataFrame:
    return log.groupBy("event_date").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("user_id").alias("num_users"),
        (F.count("*") - F.count_if(is_sound)).alias("suspect_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
