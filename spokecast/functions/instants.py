"""Timestamp arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_SECONDS = 86_400


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return F.expr(f"CAST({timestamp_col} - {_EPOCH} AS BIGINT)")


def from_epoch_seconds(seconds_col: str) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.expr(f"{_EPOCH} + CAST({seconds_col} AS INTERVAL SECOND)")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the minutes elapsed between two timestamps, with microsecond precision."""
    return F.expr(
        f"CAST(CAST({end_col} - {start_col} AS DECIMAL(18, 6)) AS DOUBLE) / 60"
    )


def local_date(timestamp_col: str, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``, accounting for DST transitions.

    Uses ``from_utc_timestamp`` because it resolves the time zone once per task, whereas
    ``convert_timezone`` looks it up for every row.
    """
    local_ts = F.from_utc_timestamp(
        F.timestamp_seconds(epoch_seconds(timestamp_col)), time_zone
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / _DAY_SECONDS).cast("int")
    )


def within_days(
    timestamp_col: str, start_date: date | None, end_date: date, time_zone: str
) -> Column:
    """Check whether a timestamp falls between the local dates ``start_date`` and ``end_date``, inclusive.

    There is no lower bound if ``start_date`` is None. The bounds are converted to UTC on the driver
    to avoid a per-row time zone conversion.
    """

    def midnight_literal(day: date) -> str:
        utc = datetime.combine(day, time(), ZoneInfo(time_zone)).astimezone(UTC)
        return f"TIMESTAMP_NTZ'{utc.replace(tzinfo=None)}'"

    before_end = f"{timestamp_col} < {midnight_literal(end_date + timedelta(days=1))}"
    return F.expr(
        before_end
        if start_date is None
        else f"{timestamp_col} >= {midnight_literal(start_date)} AND {before_end}"
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.expr(f"trunc(CAST({timestamp_col} AS DATE), 'month')")


def midnight_seconds(date_col: str, time_zone: str) -> Column:
    """Return the start of a local date in seconds since the Unix epoch."""
    local_midnight = F.expr(
        f"timestamp_seconds(unix_date({date_col}) * {_DAY_SECONDS}L)"
    )
    return F.unix_seconds(F.to_utc_timestamp(local_midnight, time_zone))


def hours_in_day(date_col: str, time_zone: str) -> Column:
    """Return the number of hours in a local date: 24, or 23 or 25 on a DST transition."""
    return (
        midnight_seconds(f"{date_col} + 1", time_zone)
        - midnight_seconds(date_col, time_zone)
    ) / 3600


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether the value of a date column is in ``dates``."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(dates))
    return F.expr(f"{date_col} IN ({date_literals})" if date_literals else "false")
