"""Wall-clock arithmetic, and parsing and formatting of timestamps in file names and logs.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts wall-clock times around DST transitions. These functions don't depend on that time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Matches timestamps such as 2025-06-07_08-05-09.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-5][0-9]\z"
)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(time: Column) -> Column:
    """Return the exact number of microseconds since 0001-01-01. Never negative."""
    return ((time - F.expr(_ORIGIN)).cast("decimal(18,6)") * 1_000_000).cast("long")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Integer-divide a non-negative value without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def slot(time: Column, interval: timedelta) -> Column:
    """Return the time bucket index for ``time``. ``interval`` must be a whole number of seconds."""
    return floor_div((time - F.expr(_ORIGIN)).cast("long"), _whole_seconds(interval))


def time_bucket_start(time: Column, interval: timedelta) -> Column:
    """Floor ``time`` to its bucket start. Intervals that evenly divide a day align to midnight."""
    return F.expr(_ORIGIN) + F.lit(interval) * slot(time, interval)


def _whole_seconds(interval: timedelta) -> int:
    seconds, remainder = divmod(interval, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(f"Expected a positive whole number of seconds, got {interval}")
    return seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def is_weekend(time: Column) -> Column:
    """Check whether ``time`` falls on a Saturday or Sunday."""
    return F.weekday(time) >= 5


def day_name(time: Column) -> Column:
    """Return the date partition name for ``time``: ``yyyy-MM-dd``, or ``undated`` if null."""
    return F.coalesce(time.cast("date").cast("string"), F.lit("undated"))


def format_timestamp(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd_HH-mm-ss``, truncating fractional seconds."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " :", "_-")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd_HH-mm-ss`` string. Return null if it is malformed or out of range."""
    time_part = F.translate(F.substring_index(text, "_", -1), "-", ":")
    normalized = F.concat_ws(" ", F.substring_index(text, "_", 1), time_part)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))
