"""UTC date ranges and date filters that are pushed down to the Parquet scan."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName
from metricmill.functions.times import utc_date


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from ``first`` through ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    @classmethod
    def days_before(cls, day: date, num_days: int) -> Self:
        """Return the period of ``num_days`` days ending the day before ``day``."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @property
    def start(self) -> datetime:
        """The first instant of the period."""
        return datetime.combine(self.first, time.min, UTC)

    @property
    def end(self) -> datetime:
        """The last instant of the period."""
        return datetime.combine(self.last, time.max, UTC)

    def holds(self, time_col: str = "time") -> Column:
        """Return a predicate for timestamps in the period that allows row group skipping."""
        return F.col(time_col).between(self.start.isoformat(), self.end.isoformat())

    def slots(self, slot_seconds: int) -> range:
        """Return the epoch-based indices of the period's time slots, each ``slot_seconds`` long."""
        first, last = (
            int(ts.timestamp() // slot_seconds) for ts in (self.start, self.end)
        )
        return range(first, last + 1)


def within(log: DataFrame, period: Period | None) -> DataFrame:
    """Filter the log to the period, or return all rows if ``period`` is ``None``.

    Applies partition pruning if the log is partitioned by ``event_date``.
    """
    if period is None:
        return log
    if "event_date" in log.columns:
        log = log.filter(
            F.col("event_date").between(str(period.first), str(period.last))
        )
    return log.filter(period.holds())


def filter_before_date(log: DataFrame, day: date) -> DataFrame:
    """Return rows before the start of ``day``, with the same partition pruning as ``within``."""
    if "event_date" in log.columns:
        log = log.filter(F.col("event_date") < str(day))
    return log.filter(F.col("time") < Period(day, day).start.isoformat())


def filter_on_dates(log: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter the log to the given dates. ``dates`` must not be empty."""
    period = Period(min(dates), max(dates))
    has_gaps = len(set(dates)) <= (period.last - period.first).days
    period_df = within(log, period)
    return period_df.filter(utc_date().isin(list(dates))) if has_gaps else period_df


def count_rows_by_date(
    df: DataFrame, date_col: ColumnOrName = "event_date"
) -> dict[date, int]:
    """Collect the row count per date. The result is small, with one entry per date present."""
    return dict(df.groupBy(date_col).count().collect())
