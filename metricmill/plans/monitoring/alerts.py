"""The 15-minute alert check and historical backtests of the alert rule."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.actions import count_views
from metricmill.functions.numeric import snap_to_zero
from metricmill.functions.text import format_or_na
from metricmill.functions.times import (
    QUARTER_HOUR,
    minute_label,
    slot_number,
    slot_start,
    utc_date,
)
from metricmill.operators.bands import (
    DEFAULT_BAND_RULE,
    BandRule,
    with_bands,
    with_quartiles,
    with_alert_flag,
)
from metricmill.operators.reshape import union_with_label
from metricmill.operators.series import fill_gaps
from metricmill.periods import Period, as_utc, within
from metricmill.plans.monitoring.metrics import (
    METRIC_LABELS,
    build_zero_filled_series,
    build_log_series,
)
from metricmill.storage.outbox import Outbox
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

ALERT_COLUMNS = ("metric", "ts", "value", "low", "up", "deviation_pct")


def judge(
    series: DataFrame, rule: BandRule = DEFAULT_BAND_RULE, hindsight: bool = False
) -> DataFrame:
    """Add bands, ``is_alert`` and ``deviation_pct`` (positive for a drop from the previous row)."""
    previous = F.lag("value").over(Window.partitionBy("metric").orderBy("ts"))
    deviation = snap_to_zero((1 - F.try_divide("value", previous)) * 100)
    return with_bands(
        series.withColumn("deviation_pct", deviation), ["metric"], rule, hindsight
    )


def with_message(alerts: DataFrame, dashboard_link: str | None = None) -> DataFrame:
    """Add each alert's outbox ``text`` and a ``message_id`` built from its metric and interval."""
    labels = F.map_from_arrays(
        F.lit(list(METRIC_LABELS)), F.lit(list(METRIC_LABELS.values()))
    )
    ts_label = minute_label("ts")
    drop_label = format_or_na("%,.2f%%", F.col("deviation_pct"))
    text = F.concat_ws(
        "\n",
        F.format_string(
            "%s left its usual range at %s UTC", labels[F.col("metric")], ts_label
        ),
        F.format_string("Value: %s", F.format_number("value", 2)),
        F.format_string("Fall from the quarter before: %s", drop_label),
        F.lit(dashboard_link and f"Dashboard: {dashboard_link}"),
    )
    message_id = F.format_string("alert/%s/%s", "metric", ts_label)
    return alerts.withColumns({"message_id": message_id, "text": text})


def check_latest_quarter(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    output: str,
    rule: BandRule = DEFAULT_BAND_RULE,
    dashboard_link: str | None = None,
    count_silence: bool = False,
) -> DataFrame:
    """Check each metric's latest complete 15-minute interval for anomalies and return the results.

    The series are recomputed from the start of yesterday to include late-arriving rows. For each
    alerting metric, the series is published for charting and a message is posted idempotently.
    Empty intervals are skipped unless ``count_silence`` zero-fills them so they can trigger alerts.
    """
    now = as_utc(now)
    period = Period(now.date() - timedelta(1), now.date())
    closed_slots = range(
        period.slots(QUARTER_HOUR).start, int(now.timestamp() // QUARTER_HOUR)
    )
    cutoff = datetime.fromtimestamp(closed_slots.stop * QUARTER_HOUR, UTC)
    logs = [
        within(log, period).filter(F.col("time") < cutoff) for log in (feed, messages)
    ]
    series = (
        build_zero_filled_series(*logs, closed_slots)
        if count_silence
        else build_log_series(*logs)
    )

    # Chart bands use lookahead. The latest row has no following rows, so its result is unaffected.
    metric_window = Window.partitionBy("metric")
    latest_flags = {
        "is_latest": F.col("ts") == F.max("ts").over(metric_window),
        "metric_alerts": F.max_by("is_alert", "ts").over(metric_window),
    }
    evaluated = materialize(
        judge(series, rule, hindsight=True).withColumns(latest_flags)
    )
    latest = evaluated.filter("is_latest")
    alerts = latest.filter("is_alert")
    if not alerts.isEmpty():
        charts = evaluated.filter("metric_alerts").select(
            "metric", "ts", "value", "low", "up"
        )
        publish(output, f"{cutoff:%Y-%m-%dT%H%M}", {"alert_charts": charts})
        Outbox(feed.sparkSession, f"{output}/outbox").post(
            with_message(alerts, dashboard_link)
        )
    return latest.select(
        "metric", "ts", "value", "low", "up", "is_alert", "deviation_pct"
    )


def compute_alert_history(
    series: DataFrame, rule: BandRule = DEFAULT_BAND_RULE
) -> DataFrame:
    """Backtest the rule without lookahead and return each alert with a one-line ``caption``."""
    caption = F.concat_ws(
        " ", "metric", minute_label("ts"), F.format_number("value", 2)
    )
    return (
        judge(series, rule)
        .filter("is_alert")
        .select(*ALERT_COLUMNS, caption.alias("caption"))
    )


def sweep_thresholds(
    series: DataFrame,
    widths: Sequence[float] = (2, 3, 5),
    window_sizes: Sequence[int] = (4, 8, 16),
) -> DataFrame:
    """Count evaluated intervals and alerts per metric, band width ``a`` and window size ``n``."""
    quartiles = union_with_label(
        "n", {n: with_quartiles(series, ["metric"], n) for n in window_sizes}
    )
    evaluated = with_alert_flag(
        quartiles.withColumn("a", F.explode(F.lit(list(widths)))), F.col("a")
    )
    return evaluated.groupBy("metric", "a", "n").agg(
        F.count_if(F.isnotnull("value") & F.isnotnull("up")).alias("judged"),
        F.count_if("is_alert").alias("alerts"),
    )


def detect_segment_alerts(
    feed: DataFrame,
    period: Period,
    segment_cols: Sequence[str] = ("country", "os"),
    rule: BandRule = DEFAULT_BAND_RULE,
) -> DataFrame:
    """Count spikes and drops in views per segment and date, with the time of the first alert.

    Empty 15-minute intervals are zero-filled, so a segment whose events stop triggers a drop alert.
    """
    counts = (
        within(feed, period)
        .groupBy(*segment_cols, slot_number().alias("slot"))
        .agg(count_views())
    )
    # A zero with an all-zero lookback window is always within its band, so those rows are omitted.
    slots = period.slots(QUARTER_HOUR)
    filled = fill_gaps(
        counts, segment_cols, "slot", ["views"], slots, memory=rule.lookback
    )
    series = filled.select(
        *segment_cols, slot_start("slot").alias("ts"), F.col("views").alias("value")
    )
    is_spike = F.col("value") > F.col("up")
    return (
        with_bands(series, segment_cols, rule)
        .filter("is_alert")
        .groupBy(*segment_cols, utc_date("ts").alias("date"))
        .agg(
            F.count_if(is_spike).alias("spikes"),
            F.count_if(~is_spike).alias("drops"),
            F.min("ts").alias("first_alert"),
        )
    )
