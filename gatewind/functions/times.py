"""Arithmetic on UTC `timestamp_ntz` values.

`date_trunc`, `date_format` and `timestampdiff` first convert a `timestamp_ntz` to the session time
zone, which shifts values that fall into a daylight-saving gap. The functions here use interval
arithmetic instead, so their results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    lpad,
    minute,
    month,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    year,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Midnight on a Monday before every supported timestamp, so integer division of an offset from it always floors.
_ORIGIN = datetime.min
_UNIX_EPOCH = datetime(1970, 1, 1)


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def naive_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC already."""
    dt = dt or datetime.now(UTC)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime | None) -> Column:
    """Return a UTC `timestamp_ntz` literal, or a typed null for None."""
    if dt is None:
        return expr("CAST(NULL AS timestamp_ntz)")
    return expr(f"TIMESTAMP_NTZ '{naive_utc(dt).isoformat(' ')}'")


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods between two timestamps, negative if `end` precedes `start`."""
    return call_function("div", as_column(end) - as_column(start), lit(period))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from `start` to `end` in the given unit, including the fractional part."""
    return periods_between(start, end, MICROSECOND) / (unit / MICROSECOND)


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp. Weeks start on Monday."""
    return periods_between(time_literal(_ORIGIN), time, period)


def floor_time(time: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return time_literal(_ORIGIN) + period_index(time, period) * lit(period)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed, as a departure board does: 10:00:59 to 10:15:00 is 15."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)


def weekday_from_sunday(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(as_column(time)) - 1


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return time_literal(_UNIX_EPOCH) + unix_micros(as_column(instant)) * lit(
        MICROSECOND
    )


def from_utc_ntz(time: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to a time-zone-aware timestamp."""
    return timestamp_micros(
        periods_between(time_literal(_UNIX_EPOCH), time, MICROSECOND)
    )


def format_compact_minute(time: Column | str) -> Column:
    """Format a timestamp as yyyyMMddHHmm, e.g. 202602031305."""
    time = as_column(time)
    digits = year(time).cast("bigint")
    for extract_field in (month, dayofmonth, hour, minute):
        digits = digits * 100 + extract_field(time)
    return lpad(digits.cast("string"), len("yyyyMMddHHmm"), "0")


def format_iso_seconds(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. 2026-02-03T13:05:00Z."""
    return concat(replace(_format_seconds(time), lit(" "), lit("T")), lit("Z"))


def millisecond_text(time: Column | str) -> Column:
    """Format a timestamp with millisecond precision, e.g. 2026-02-03 13:05:00.000."""
    millis = (period_index(time, MILLISECOND) % 1000).cast("string")
    return concat(_format_seconds(time), lit("."), lpad(millis, 3, "0"))


def _format_seconds(time: Column | str) -> Column:
    return substring(as_column(time).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
