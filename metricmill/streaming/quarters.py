"""Exact 15-minute totals for both logs, computed with expiring streaming state."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.actions import count_likes, count_views
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import (
    DAY,
    next_day_at,
    quarter_start,
    slot_number,
    slot_start,
    utc_date,
)
from metricmill.operators.reshape import union_by_name
from metricmill.plans.monitoring.metrics import COUNTERS, QUARTER_KEY
from metricmill.storage.tables import UpsertTable
from metricmill.storage.workspace import materialize
from metricmill.streaming.clock import with_expiry
from metricmill.streaming.job import RunningJob, StreamingJob

TOTALS_SCHEMA = "log string, ts timestamp, users bigint, views bigint, likes bigint, messages bigint"

# Late rows are counted per event day, with their arrival date in ``late_on``.
QUARTER_COUNTS_KEY = (*QUARTER_KEY, "late_on")
QUARTER_COUNTS_SCHEMA = (
    f"{TOTALS_SCHEMA}, late_on date, num_rows bigint, loaded_at timestamp"
)

# These aggregates never decrease while a window is open, so the maximum is the latest value.
RUNNING_AGG_COLUMNS = (*COUNTERS, "num_rows", "loaded_at")


class QuarterStream(StreamingJob):
    """Maintains totals per 15-minute window for rows loaded before the window's ``deadline``.

    The state store holds running counters and one entry per user for each open window, and evicts
    them once arrival time passes the deadline. State size therefore depends on the open windows,
    not on the length of the stream. Tasks pre-aggregate rows before updating state, so a very
    active user does not become a hot key. Only the totals are written out.

    Each log runs as a separate query with its own watermark, so a lagging log loses no rows and
    an idle log does not block the other.
    """

    columns = ("user_id", "receiver_id", "time", "action", "loaded_at")
    needs_arrival_order = True
    expiring_entries = 1

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.tallies = {
            log: UpsertTable(
                spark,
                f"{output}/quarters/{log}",
                QUARTER_COUNTS_SCHEMA,
                QUARTER_COUNTS_KEY,
            )
            for log in self.logs
        }

    @abstractmethod
    def deadline(self, time: str) -> Column:
        """Return the earliest arrival time that is late for the window containing ``time``."""

    def after_batch(self, log: str, now: Column, batch_id: int) -> None:
        """Hook called after a log's totals are updated; ``now`` is its latest arrival time."""

    def totals(self, log: str) -> DataFrame:
        """Return a log's current 15-minute totals, including open windows."""
        on_time_df = self.tallies[log].read().filter("late_on IS NULL")
        return on_time_df.select(*QUARTER_KEY, "users", *COUNTERS)

    def missed_rows(self) -> DataFrame:
        """Count the rows that arrived after their window's deadline, per log and event date."""
        counts_df = union_by_name(*(table.read() for table in self.tallies.values()))
        late_df = counts_df.filter("late_on IS NOT NULL")
        return late_df.groupBy("log", utc_date("ts").alias("event_date")).agg(
            *sum_aggregates("num_rows")
        )

    def consume(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> RunningJob:
        return RunningJob.of(
            self._query(
                events.filter(F.col("log") == log),
                partial(self.store, log=log),
                trigger_interval,
                log,
            )
            for log in self.logs
        )

    def transform(self, events: DataFrame) -> DataFrame:
        is_on_time = F.col("loaded_at") < self.deadline("time")
        expiry = F.when(is_on_time, self.deadline("time")).otherwise(
            next_day_at(0, "loaded_at")
        )
        # Every row updates its window's totals. On-time rows also update a per-user state entry.
        is_user_flags = F.when(is_on_time, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        return (
            with_expiry(events, expiry)
            .select("*", F.current_timestamp().alias("batch_time"))
            .select("*", F.explode(is_user_flags).alias("is_user"))
            .groupBy(
                "expires",
                F.when(is_on_time, quarter_start())
                .otherwise(slot_start(slot_number("time", DAY), DAY))
                .alias("ts"),
                F.when(~is_on_time, utc_date("loaded_at")).alias("late_on"),
                "is_user",
                F.when(F.col("is_user"), F.col("user_id")).alias("user"),
            )
            .agg(
                count_views(),
                count_likes(),
                F.count("receiver_id").alias("messages"),
                F.count("*").alias("num_rows"),
                F.max("loaded_at").alias("loaded_at"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int, *, log: str) -> None:
        max_aggs = [F.max(name).alias(name) for name in RUNNING_AGG_COLUMNS]
        new_users = F.count_if(F.col("is_user") & F.col("is_new")).alias("users")
        by_quarter = batch.withColumn("log", F.lit(log)).groupBy(*QUARTER_COUNTS_KEY)
        updates_df = materialize(
            by_quarter.agg(new_users, *max_aggs, F.lit(True).alias("is_touched"))
        )
        bounds = updates_df.agg(
            F.unix_micros(F.min("ts")), F.unix_micros(F.max("loaded_at"))
        ).first()
        if bounds[0] is None:
            return
        min_ts, latest_arrival = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        existing_df = (
            self.tallies[log].read(before_batch=batch_id).filter(F.col("ts") >= min_ts)
        )
        merged_df = (
            union_by_name(existing_df, updates_df)
            .groupBy(*QUARTER_COUNTS_KEY)
            .agg(
                *sum_aggregates("users"),
                *max_aggs,
                F.bool_or("is_touched").alias("is_touched"),
            )
        )
        self.tallies[log].upsert(
            merged_df.filter("is_touched").drop("is_touched"), batch_id
        )
        self.after_batch(log, latest_arrival, batch_id)
