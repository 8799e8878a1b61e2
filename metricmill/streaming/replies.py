"""Answered message counts and reply latency per 15-minute window.

A stream-stream self-join would pair every message in an active conversation with every later one.
Instead, the state for each window holds its messages plus the first subsequent message for each
sender-receiver pair. Once the watermark passes the window's deadline, these are emitted together
and a single sorted pass over each conversation finds the replies.

Windows that close in the same batch contain each other's replies. One pass therefore covers a block
of consecutive windows (``stretch``), and only the last window needs its lookahead messages.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import MESSAGE_LOG
from metricmill.functions.times import QUARTER_HOUR, quarter_start, slot_number
from metricmill.storage import files
from metricmill.storage.tables import UpsertTable
from metricmill.streaming.clock import read_eviction_watermark, with_expiry
from metricmill.streaming.job import FINAL_BATCH, StreamingJob

ONE_HOUR = timedelta(hours=1)
MICROS_PER_SECOND = 1_000_000

REPLY_SCHEMA = (
    "ts timestamp, messages bigint, answered bigint, mean_wait_seconds double"
)

# Times are in microseconds. ``own_time`` is null for lookahead messages (sent after ``slot``).
STATE_KEY = ("expires", "slot", "user_id", "receiver_id", "own_time")

# Larger blocks shuffle fewer duplicates; smaller ones spread a hot conversation over more tasks.
QUARTERS_PER_WINDOW = 16


class ReplyStream(StreamingJob):
    """Appends ``messages``, ``answered`` and the mean reply latency once per 15-minute window.

    A reply is the receiver's next message to the sender, provided it is sent ``within`` the given
    interval; one reply can answer several messages. Rows are deduplicated by sender, receiver and
    time. Rows with an invalid receiver, self-addressed rows, and rows whose event and arrival times
    differ by more than ``max_skew`` are dropped. A message is evicted from state after roughly
    ``2 * within + max_skew``.
    """

    logs = (MESSAGE_LOG,)
    columns = ("user_id", "receiver_id", "time", "loaded_at")
    needs_arrival_order = True
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within: timedelta = ONE_HOUR,
        max_skew: timedelta = ONE_HOUR,
    ) -> None:
        super().__init__(spark, output)
        self.within, self.max_skew = (
            int(delta.total_seconds()) for delta in (within, max_skew)
        )
        self.expiring_entries = 1 + math.ceil(self.within / QUARTER_HOUR)
        self.quarters = UpsertTable(spark, f"{output}/replies", REPLY_SCHEMA, ["ts"])

    def transform(self, events: DataFrame) -> DataFrame:
        sent_at = F.unix_micros("time")
        slot = F.col("slot")
        first_answerable_slot = F.floor(
            (F.unix_seconds("time") - self.within) / QUARTER_HOUR
        )
        exploded_df = (
            events.filter("receiver_id > 0 AND receiver_id != user_id")
            .filter(
                F.abs(F.unix_micros("loaded_at") - sent_at)
                <= self.max_skew * MICROS_PER_SECOND
            )
            .withColumn(
                "slot", F.explode(F.sequence(first_answerable_slot, slot_number()))
            )
            .withColumn("own_time", F.when(slot == slot_number(), sent_at))
        )
        deadline = F.timestamp_seconds(
            (slot + 1) * QUARTER_HOUR + self.within + self.max_skew
        )
        return (
            with_expiry(exploded_df, deadline)
            .groupBy(*STATE_KEY)
            .agg(F.min(sent_at).alias("sent"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partition_cols = ("stretch", "low_id", "high_id")
        # Repartition first to keep the window functions' intermediate columns out of the shuffle.
        messages = self._in_stretches(batch, batch_id).repartition(*partition_cols)
        latest_first = Window.partitionBy(*partition_cols).orderBy(F.desc("sent"))
        lookahead = latest_first.rangeBetween(Window.unboundedPreceding, -1)
        is_from_low_id = F.col("goes_up")
        next_from_low, next_from_high = (
            F.min(F.when(direction, F.col("sent"))).over(lookahead)
            for direction in (is_from_low_id, ~is_from_low_id)
        )
        latency_df = messages.withColumn(
            "wait",
            F.when(is_from_low_id, next_from_high).otherwise(next_from_low)
            - F.col("sent"),
        )
        latency = F.when(
            F.col("wait") <= self.within * MICROS_PER_SECOND, F.col("wait")
        )
        metrics_df = (
            latency_df.filter("is_own")
            .groupBy(quarter_start(F.timestamp_micros("sent")).alias("ts"))
            .agg(
                F.count("*").alias("messages"),
                F.count(latency).alias("answered"),
                (F.avg(latency) / MICROS_PER_SECOND).alias("mean_wait_seconds"),
            )
        )
        self.quarters.upsert(metrics_df, batch_id)

    def finish(self) -> None:
        if files.list_names(self.spark, f"{self.checkpoint}/commits"):
            state_df = self.spark.read.format("statestore").load(self.checkpoint)
            self.store(
                state_df.select("key.*", "value.*").toDF(*STATE_KEY, "sent"),
                FINAL_BATCH,
            )

    def result(self) -> DataFrame:
        return self.quarters.read()

    def _in_stretches(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return each block's messages plus the lookahead messages of its last closed window."""
        slot = F.col("slot")
        is_in_window = F.isnotnull("own_time")
        is_last_slot = (slot + 1) % QUARTERS_PER_WINDOW == 0
        if batch_id != FINAL_BATCH:
            watermark = read_eviction_watermark(self.spark, self.checkpoint, batch_id)
            first_open_slot = (watermark - self.within - self.max_skew) // QUARTER_HOUR
            is_last_slot |= slot + 1 >= first_open_slot
        return batch.filter(is_in_window | is_last_slot).select(
            F.least("user_id", "receiver_id").alias("low_id"),
            F.greatest("user_id", "receiver_id").alias("high_id"),
            "sent",
            F.floor(slot / QUARTERS_PER_WINDOW).alias("stretch"),
            (F.col("user_id") < F.col("receiver_id")).alias("goes_up"),
            is_in_window.alias("is_own"),
        )
