"""Daily feed report: a digest of yesterday's KPIs and a week of KPI history for the charts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.text import format_or_na
from metricmill.operators.reshape import create_literal_df
from metricmill.periods import Period, within
from metricmill.plans.reports import REPORT_DAYS
from metricmill.plans.reports.kpis import (
    KPI_LABELS,
    compute_daily_kpis,
    compute_kpi_changes,
)
from metricmill.storage.outbox import Outbox
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize


def format_digest_lines(changes: DataFrame) -> DataFrame:
    """Format each date's digest as numbered lines: the date, then e.g. ``CTR 20.500% (-1.20)``."""
    metric, value = F.col("metric"), F.col("value")
    position = F.array_position(F.lit(list(KPI_LABELS)), metric).cast("int")
    kpi_line = F.format_string(
        "%s %s (%s)",
        F.element_at(F.lit(list(KPI_LABELS.values())), position),
        F.when(metric == "ctr_pct", format_or_na("%.3f%%", value)).otherwise(
            format_or_na("%.0f", value)
        ),
        format_or_na("%.2f", F.col("change_pct")),
    )
    # The first KPI's row also produces the heading (line 0).
    line_numbers = F.when(position == 1, F.lit([0, 1])).otherwise(F.array(position))
    heading = F.date_format("date", "dd-MM-yyyy")
    return changes.withColumn("line_no", F.explode(line_numbers)).select(
        "date",
        "line_no",
        F.when(F.col("line_no") == 0, heading).otherwise(kpi_line).alias("line"),
    )


def build_digest_messages(lines: DataFrame) -> DataFrame:
    """Concatenate each date's nine digest lines into one outbox message."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    message_id = F.concat(F.lit("feed-digest/"), F.col("date").cast("string"))
    return lines.groupBy(message_id.alias("message_id")).agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )


def send_feed_report(feed: DataFrame, run_date: date, output: str) -> DataFrame:
    """Publish and return the week's KPIs for the charts, and post yesterday's digest idempotently.

    ``change_pct`` is set only for yesterday. If yesterday has no data, the digest is still sent
    with ``n/a`` for every value, because skipping it would hide the outage.
    """
    week = Period.days_before(run_date, REPORT_DAYS)
    is_yesterday = F.col("date") == week.last
    changes = compute_kpi_changes(compute_daily_kpis(within(feed, week)))
    report = materialize(
        changes.withColumn("change_pct", F.when(is_yesterday, changes.change_pct))
    )
    publish(output, run_date, {"feed_kpis": report})

    spark = feed.sparkSession
    kpi_keys = ((week.last, metric) for metric in KPI_LABELS)
    expected = create_literal_df(spark, kpi_keys, "date date, metric string")
    yesterday_kpis = expected.join(report, ["date", "metric"], "left")
    Outbox(spark, f"{output}/outbox").post(
        build_digest_messages(format_digest_lines(yesterday_kpis))
    )
    return report


def archive_digests(feed: DataFrame, output: str) -> DataFrame:
    """Backfill digests missing from the outbox and return the digest lines for all dates."""
    lines = materialize(
        format_digest_lines(compute_kpi_changes(compute_daily_kpis(feed)))
    )
    Outbox(feed.sparkSession, f"{output}/outbox").post(build_digest_messages(lines))
    return lines
