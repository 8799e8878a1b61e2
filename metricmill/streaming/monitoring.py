"""Streaming metrics and alerts over 15-minute windows.

Each row's own ``loaded_at`` determines whether it is late, and windows close on ingestion time, so
results do not depend on batch boundaries or on a device clock running fast.
"""

from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.functions.times import next_day_at, quarter_end
from metricmill.operators.bands import DEFAULT_BAND_RULE, BandRule
from metricmill.operators.reshape import union_by_name
from metricmill.plans.monitoring.alerts import ALERT_COLUMNS, judge, with_message
from metricmill.plans.monitoring.metrics import build_metric_series
from metricmill.storage.outbox import MESSAGE_SCHEMA, Outbox
from metricmill.storage.tables import UpsertTable
from metricmill.storage.workspace import materialize
from metricmill.streaming.job import FINAL_BATCH
from metricmill.streaming.quarters import TOTALS_SCHEMA, QuarterStream

SERIES_SCHEMA = "metric string, ts timestamp, value double"
ALERT_SCHEMA = (
    f"{MESSAGE_SCHEMA}, {SERIES_SCHEMA}, low double, up double, deviation_pct double"
)


class MetricsStream(QuarterStream):
    """Computes the six metrics exactly, updating each window until the end of the next day."""

    def deadline(self, time: str) -> Column:
        return next_day_at(24, time)

    def result(self) -> DataFrame:
        return build_metric_series(union_by_name(*map(self.totals, self.logs)))


class FinalizingStream(QuarterStream):
    """Finalizes each window once, using rows loaded before its end plus a ``grace`` period.

    A log's window closes when a row from that log arrives after this deadline. Closed windows are
    written to the log's ``history`` table and never reopened.
    """

    def __init__(
        self, spark: SparkSession, output: str, grace: timedelta, lookback: int = 1
    ) -> None:
        super().__init__(spark, output)
        self.grace = grace
        self.lookback = lookback
        self.history = {
            log: UpsertTable(spark, f"{output}/history/{log}", TOTALS_SCHEMA, ["ts"])
            for log in self.logs
        }

    def deadline(self, time: str) -> Column:
        grace_seconds = int(self.grace.total_seconds())
        return F.timestamp_seconds(F.unix_seconds(quarter_end(time)) + grace_seconds)

    def after_batch(self, log: str, now: Column, batch_id: int) -> None:
        self._close(log, self.deadline("ts") <= now, batch_id)

    def finish(self) -> None:
        close_tasks = (
            partial(self._close, log, F.lit(True), FINAL_BATCH) for log in self.logs
        )
        run_concurrently(self.spark, close_tasks)

    def after_closing(self, closed_df: DataFrame, before: DataFrame) -> None:
        """Handle a log's newly closed windows, given the preceding ``lookback`` windows."""

    def _close(self, log: str, should_close: Column, batch_id: int) -> None:
        history_df = self.history[log].read(before_batch=batch_id)
        recent_windows = history_df.orderBy(F.desc("ts")).limit(self.lookback).toArrow()
        if len(recent_windows):
            should_close &= F.col("ts") > recent_windows["ts"][0].as_py()
        closed_df = materialize(self.totals(log).filter(should_close))
        self.history[log].upsert(closed_df, batch_id)
        self.after_closing(closed_df, self.spark.createDataFrame(recent_windows))


class FinalizedMetricsStream(FinalizingStream):
    """Writes the six metrics once per window, after the grace period for late data has passed."""

    def __init__(
        self, spark: SparkSession, output: str, grace: timedelta = timedelta(5)
    ) -> None:
        super().__init__(spark, output, grace)

    def result(self) -> DataFrame:
        return build_metric_series(
            union_by_name(*(table.read() for table in self.history.values()))
        )


class AlertStream(FinalizingStream):
    """Evaluates the alert rule once per window, using rows loaded before the window ended."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: BandRule = DEFAULT_BAND_RULE,
        dashboard_link: str | None = None,
    ) -> None:
        super().__init__(spark, output, timedelta(0), rule.lookback)
        self.rule = rule
        self.dashboard_link = dashboard_link
        self.outbox = Outbox(spark, f"{output}/outbox", ALERT_SCHEMA)
        # Serialize writes: concurrent appends to the same path would share a staging directory.
        self._posting = Lock()

    def after_closing(self, closed_df: DataFrame, before: DataFrame) -> None:
        series = build_metric_series(
            union_by_name(before, closed_df.withColumn("is_new", F.lit(True))), "is_new"
        )
        alerts = judge(series, self.rule).filter("is_new AND is_alert")
        with self._posting:
            self.outbox.post(with_message(alerts, self.dashboard_link))

    def result(self) -> DataFrame:
        return self.outbox.read().select(*ALERT_COLUMNS)
