"""Jobs that load, backfill and update the mart. Each is safe to rerun after an interruption."""

from collections.abc import Collection, Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.errors import ValidationError
from metricmill.functions.numeric import sum_aggregates
from metricmill.functions.times import next_day_at, utc_date
from metricmill.operators.reshape import union_by_name, union_with_label
from metricmill.periods import Period, filter_on_dates, count_rows_by_date, within
from metricmill.plans.mart.build import DIMENSIONS, MART_KEY, METRICS, build_mart_rows
from metricmill.storage.tables import DailyTable
from metricmill.storage.workspace import materialize

MART_SCHEMA = "event_date date, dimension string, dimension_value string, " + ", ".join(
    f"{name} bigint" for name in METRICS
)

# The nightly run starts at this UTC hour and loads the previous day.
NIGHTLY_HOUR = 23

ROWS_PER_COMMIT = 1_000_000_000


def get_or_create_mart(spark: SparkSession, path: str) -> DailyTable:
    """Return the mart at ``path``, creating an empty table if it does not exist."""
    mart = DailyTable(spark, path, MART_SCHEMA)
    mart.create()
    return mart


def is_late_arrival() -> Column:
    """Return a predicate matching log rows that missed the nightly load for their date."""
    return F.col("loaded_at") >= next_day_at(NIGHTLY_HOUR)


def load_previous_day(
    feed: DataFrame, messages: DataFrame, mart: DailyTable, run_date: date
) -> DataFrame:
    """Overwrite only the partition for the day before ``run_date`` and return its rows."""
    yesterday = [run_date - timedelta(1)]
    mart.replace(_build_validated_rows(feed, messages, yesterday))
    return mart.read(yesterday)


def backfill(
    feed: DataFrame,
    messages: DataFrame,
    mart: DailyTable,
    period: Period | None = None,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> list[date]:
    """Load missing partitions in ``period`` (default: all log history) and return their dates.

    A partition directory appears only once complete, so the directories act as checkpoints.
    Dates are committed in batches of up to ``rows_per_commit`` log rows, so an interruption loses
    at most one batch.
    """
    row_counts = _count_rows_by_date(within(feed, period), within(messages, period))
    missing_dates = sorted(row_counts.keys() - mart.dates())
    for dates in _batch_dates(missing_dates, row_counts, rows_per_commit):
        mart.replace(_build_validated_rows(feed, messages, dates))
    return missing_dates


def upsert_late_rows(
    feed: DataFrame,
    messages: DataFrame,
    mart: DailyTable,
    arrived: Period | None = None,
) -> DataFrame:
    """Update the partitions affected by late-arriving data and return the changed rows.

    Distinct contacts and two-way users cannot be updated incrementally, so affected partitions
    are recomputed; only those that differ are overwritten. ``arrived`` restricts the search to
    rows loaded in that period, such as the time since the last upsert.
    """
    is_late = is_late_arrival()
    if arrived:
        is_late &= arrived.holds("loaded_at")
    dates = _count_rows_by_date(feed.filter(is_late), messages.filter(is_late))
    existing_df = mart.read(dates)
    rebuilt_df = _build_validated_rows(feed, messages, dates) if dates else existing_df
    changes = materialize(diff_mart(existing_df, rebuilt_df))
    if changed_dates := list(count_rows_by_date(changes)):
        mart.replace(rebuilt_df.filter(F.col("event_date").isin(changed_dates)))
    return changes


def diff_mart(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed rows with their ``change`` type and new metrics (null for deletes)."""
    versions = union_with_label("version", {"old": old, "new": new}).groupBy(*MART_KEY)
    comparison_df = versions.agg(
        *(
            F.max(F.when(F.col("version") == version, F.struct(*METRICS))).alias(
                version
            )
            for version in ("old", "new")
        )
    )
    change = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return comparison_df.filter("old IS DISTINCT FROM new").select(
        *MART_KEY, change.alias("change"), "new.*"
    )


def check_totals(rows: DataFrame) -> None:
    """Raise ``ValidationError`` unless each date's totals match across all dimensions."""
    totals = rows.groupBy("event_date", "dimension").agg(*sum_aggregates(*METRICS))
    match_counts = totals.groupBy("event_date", *METRICS).count()
    if invalid_dates := count_rows_by_date(
        match_counts.filter(F.col("count") != len(DIMENSIONS))
    ):
        raise ValidationError(
            f"the dimensions disagree on {', '.join(map(str, sorted(invalid_dates)))}"
        )


def _batch_dates(
    dates: list[date], row_counts: dict[date, int], max_rows: int
) -> Iterator[list[date]]:
    """Yield batches of dates with up to ``max_rows`` rows; an oversized date gets its own batch."""
    batch, batch_rows = [], 0
    for day in dates:
        if batch and batch_rows + row_counts[day] > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(day)
        batch_rows += row_counts[day]
    if batch:
        yield batch


def _build_validated_rows(
    feed: DataFrame, messages: DataFrame, dates: Collection[date]
) -> DataFrame:
    mart_df = materialize(
        build_mart_rows(filter_on_dates(feed, dates), filter_on_dates(messages, dates))
    )
    check_totals(mart_df)
    return mart_df


def _count_rows_by_date(feed: DataFrame, messages: DataFrame) -> dict[date, int]:
    return count_rows_by_date(
        union_by_name(feed.select("time"), messages.select("time")), utc_date()
    )
