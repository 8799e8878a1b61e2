"""UTC calendar arithmetic on timestamps.

Spark's ``to_date`` and ``date_format`` depend on the session time zone. These helpers use epoch
seconds instead, so a job reports the same dates on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column

# Durations in seconds.
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400


def slot_number(
    time: ColumnOrName = "time", slot_seconds: int = QUARTER_HOUR
) -> Column:
    """Return the index of the fixed-width slot containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / slot_seconds)


def slot_start(slot_index: ColumnOrName, slot_seconds: int = QUARTER_HOUR) -> Column:
    """Return the start timestamp of the given slot."""
    return F.timestamp_seconds(as_column(slot_index).cast("bigint") * slot_seconds)


def quarter_start(time: ColumnOrName = "time") -> Column:
    """Return the start of the 15-minute window containing the timestamp."""
    return slot_start(slot_number(time))


def quarter_end(time: ColumnOrName = "time") -> Column:
    """Return the exclusive end of the 15-minute window containing the timestamp."""
    return slot_start(slot_number(time) + 1)


def utc_date(time: ColumnOrName = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot_number(time, DAY).cast("int"))


def week_start(time: ColumnOrName = "time") -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def next_day_at(hour: int, time: ColumnOrName = "time") -> Column:
    """Return the timestamp at the given UTC hour on the day after ``time``."""
    return F.timestamp_seconds(slot_number(time, DAY) * DAY + (DAY + hour * HOUR))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def clock_label(time: ColumnOrName) -> Column:
    """Format the UTC time of day as ``HH:mm``."""
    return F.format_string(
        "%02d:%02d",
        F.pmod(slot_number(time, HOUR), 24),
        F.pmod(slot_number(time, 60), 60),
    )


def minute_label(time: ColumnOrName) -> Column:
    """Format the UTC date and time as ``yyyy-MM-dd HH:mm``."""
    return F.concat_ws(" ", utc_date(time).cast("string"), clock_label(time))
