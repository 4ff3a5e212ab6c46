"""Date and time column expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    overlay,
    pmod,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(\.\d+)?"


def utc_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset. Returns null for any other input.

    A plain cast is too lenient: it parses ``2024`` as January 1 and ``10:30`` as a time on the current date.
    """
    return (
        when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z"), text)
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}([ T]\d\d:\d\d)?\z"),
            overlay(lit("0000-00-00 00:00:00Z"), text, 1),
        )
        .try_cast("timestamp")
    )


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any trailing time. Returns null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(\z|[ T]\d\d:\d\d)"), text.try_cast("date")
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-length bucket containing ``ts``, counted from the Unix epoch."""
    return floor_div(unix_seconds(ts), bucket_seconds)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(ts), lit(DAY)) / HOUR).cast("int")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(time_bucket(ts, HOUR) * HOUR)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the number of seconds from ``earlier`` to ``later``, rounded down."""
    return floor_div(unix_micros(later) - unix_micros(earlier), MICROS_PER_SECOND)


def duration(seconds: int) -> Column:
    """Convert seconds to a microsecond literal for comparison with :func:`elapsed`."""
    return lit(seconds * MICROS_PER_SECOND)


def elapsed(earlier: Column, later: Column) -> Column:
    """Return the microseconds between two timestamps. Unlike timestamp subtraction, this is unaffected by DST."""
    return unix_micros(later) - unix_micros(earlier)


def date_key(date: Column) -> Column:
    """Return a date as a ``yyyyMMdd`` integer, so that fact rows can derive their key without a dimension lookup."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)


def weekday_name(date: Column) -> Column:
    """Return the full English name of a date's weekday."""
    return date_format(date, "EEEE")
