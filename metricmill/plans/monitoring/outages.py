"""Outage detection from gaps in the logs. The band rule skips empty intervals and misses these."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG
from metricmill.functions.times import slot_number, slot_start
from metricmill.plans.events import union_logs


def find_outages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find gaps between each log's non-empty 15-minute intervals; flag those empty in both logs."""
    logs = [FEED_LOG, MESSAGE_LOG]
    slot_counts = (
        union_logs(feed, messages)
        .groupBy(slot_number().alias("slot"))
        .agg(*(F.count_if(F.col("log") == log).alias(log) for log in logs))
        .unpivot("slot", logs, "log", "rows_before")
    )
    next_slot = F.lead("slot").over(Window.partitionBy("log").orderBy("slot"))
    gap_start_slot = F.col("slot") + 1
    gap_end_slot = F.col("next_in_this_log")
    return (
        slot_counts.withColumn("next_in_any_log", next_slot)
        .filter("rows_before > 0")
        .withColumn("next_in_this_log", next_slot)
        .filter(gap_end_slot > gap_start_slot)
        .select(
            "log",
            slot_start(gap_start_slot).alias("gap_start"),
            slot_start(gap_end_slot).alias("gap_end"),
            (gap_end_slot - gap_start_slot).alias("silent_quarters"),
            "rows_before",
            (F.col("next_in_any_log") == gap_end_slot).alias("both_silent"),
        )
    )
