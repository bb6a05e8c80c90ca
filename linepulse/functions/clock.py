"""Time arithmetic on epoch milliseconds. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    timestamp_micros,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

# yyyy-MM-dd HH:mm:ss or yyyy/MM/dd HH:mm:ss
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``. Negative values also round toward negative infinity."""
    return value - pmod(value, lit(step))


def to_millis(micros: Column) -> Column:
    """Convert epoch microseconds to epoch milliseconds, rounding down."""
    return unix_millis(timestamp_micros(micros))


def interval_end(timestamp: Column | str, interval_millis: int) -> Column:
    """Return the exclusive end of the epoch-aligned interval containing the timestamp."""
    return floor_to_multiple(unix_millis(timestamp), interval_millis) + interval_millis


def hour_of_interval(time_millis: Column) -> Column:
    """Return the start of the hour containing the interval that ends at ``time_millis``."""
    return floor_to_multiple(time_millis - 1, HOUR_MILLIS)


def time_of_day(time_millis: Column) -> Column:
    """Return milliseconds since midnight for the last instant of the interval ending at ``time_millis``."""
    return pmod(time_millis - 1, lit(DAY_MILLIS))


def seconds_ago(now_millis: Column, time_millis: Column) -> Column:
    """Return the elapsed time in whole seconds, truncated toward zero."""
    return integer_divide(now_millis - time_millis, 1000)


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(
        integer_divide(floor_to_multiple(millis, DAY_MILLIS), DAY_MILLIS).cast("int")
    )


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a timestamp using ``time_format`` or the default dash or slash format. Return null if invalid."""
    if time_format:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    utc_text = concat(replace(text, lit("/"), lit("-")), lit("Z"))
    return when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    since_epoch = unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
