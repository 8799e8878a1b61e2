"""Streaming outage notifications for periods with no on-time rows, which alerts cannot evaluate.

The band rule skips empty 15-minute windows, so a service or its loader can be down without an alert.
"""

from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.functions.times import minute_label, quarter_end, slot_number
from metricmill.operators.reshape import union_by_name
from metricmill.storage.outbox import MESSAGE_SCHEMA, Outbox
from metricmill.streaming.monitoring import FinalizingStream

# Low-traffic periods can be empty by chance, but that is unlikely if this many users were expected.
MIN_MISSED_USERS = 20

NOTICE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, log string, gap_start timestamp, gap_end timestamp, "
    "silent_quarters bigint, users_before bigint, users_after bigint"
)


class OutageStream(FinalizingStream):
    """Reports gaps: consecutive 15-minute windows with no log rows loaded within their own window.

    Each gap is posted once, when the first window after it closes, with the user counts before and
    after to show how well the log recovered. Ongoing outages are not reported, because windows only
    close when new rows arrive. Late rows that backfill the gap have no effect. The state holds only
    open windows, and the lookback is one closed window.

    A gap is reported if its missed users, extrapolated from the preceding window, reach
    ``min_missed_users``.
    """

    def __init__(
        self, spark: SparkSession, output: str, min_missed_users: int = MIN_MISSED_USERS
    ) -> None:
        super().__init__(spark, output, timedelta(0))
        self.min_missed_users = min_missed_users
        self.outbox = Outbox(spark, f"{output}/outbox", NOTICE_SCHEMA)
        # Serialize writes: concurrent appends to the same path would share a staging directory.
        self._posting = Lock()

    def after_closing(self, closed_df: DataFrame, before: DataFrame) -> None:
        missed_users = F.col("users_before") * F.col("silent_quarters")
        outages = _find_gaps(union_by_name(before, closed_df)).filter(
            missed_users >= self.min_missed_users
        )
        with self._posting:
            self.outbox.post(_with_message(outages))

    def result(self) -> DataFrame:
        return self.outbox.read().drop("message_id", "text", "posted_on")


def _find_gaps(totals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("log").orderBy("ts")
    slot = slot_number("ts")
    return totals.select(
        "log",
        F.lag(quarter_end("ts")).over(window_spec).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (slot - F.lag(slot).over(window_spec) - 1).alias("silent_quarters"),
        F.lag("users").over(window_spec).alias("users_before"),
        F.col("users").alias("users_after"),
    ).filter("silent_quarters > 0")


def _with_message(gaps: DataFrame) -> DataFrame:
    start = minute_label("gap_start")
    end = minute_label("gap_end")
    text = F.concat_ws(
        "\n",
        F.format_string("No %s rows came in time from %s to %s UTC", "log", start, end),
        F.format_string(
            "Users per quarter: %,d before, %,d after", "users_before", "users_after"
        ),
    )
    message_id = F.format_string("outage/%s/%s", "log", start)
    return gaps.withColumns({"message_id": message_id, "text": text})
