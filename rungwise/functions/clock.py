"""Arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and give wrong
results around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, minute, second, unix_date

from rungwise.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 24 * 60

# The dashboard uses CET (UTC+1) all year, with no DST.
DASHBOARD_OFFSET = timedelta(hours=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_dashboard_time(ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the dashboard time zone."""
    return as_column(ts) + DASHBOARD_OFFSET


def to_dashboard_date(ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to a date in the dashboard time zone."""
    return to_dashboard_time(ts).cast("date")


def epoch_hour(ts: ColumnOrName) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return unix_date(as_column(ts).cast("date")).cast("long") * 24 + hour(ts)


def epoch_minute(ts: ColumnOrName) -> Column:
    """Return minutes since the Unix epoch, rounded down."""
    return epoch_hour(ts) * 60 + minute(ts)


def epoch_second(ts: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return epoch_minute(ts) * 60 + second(ts)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return (exact_seconds_between(timestamp_literal(EPOCH), ts) * 1_000_000).cast(
        "long"
    )


def from_epoch_second(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a UTC timestamp."""
    return timestamp_literal(EPOCH) + as_column(seconds).cast("interval second")


def from_epoch_minute(minutes: ColumnOrName) -> Column:
    """Convert an :func:`epoch_minute` value to the UTC timestamp at the start of that minute."""
    return from_epoch_second(as_column(minutes) * 60)


def epoch_minute_to_dashboard_time(minutes: ColumnOrName) -> Column:
    """Convert an :func:`epoch_minute` value to a timestamp in the dashboard time zone."""
    return from_epoch_minute(
        as_column(minutes) + DASHBOARD_OFFSET // timedelta(minutes=1)
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
