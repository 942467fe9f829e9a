"""Timestamp parsing, time bucketing and day-type classification, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.text import as_column, full_match

YEAR_PATTERN = r"(?!0000)\d{4}"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MINUTES_PER_DAY = 1440

_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5]\d"


def parse_timestamp(text: Column, separator: str = "T") -> Column:
    """Parse ``yyyy-MM-dd<separator>HH:mm:ss``, returning null unless it is a valid date and time."""
    return F.when(
        full_match(text, _DATE_PATTERN + separator + _TIME_PATTERN),
        text.try_cast("timestamp"),
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset and optional fractional seconds; null if invalid."""
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)"
    return F.when(full_match(text, pattern), text.try_cast("timestamp"))


def parse_formatted_timestamp(text: Column, pattern: str, time_format: str) -> Column:
    """Parse an instrument-specific timestamp, returning null if it is invalid or does not match the regex ``pattern``."""
    return F.when(
        full_match(text, pattern), F.try_to_timestamp(text, F.lit(time_format))
    )


def shift_to_utc(timestamp: Column | str, offset_minutes: Column | str) -> Column:
    """Convert a timestamp to UTC from a clock running ``offset_minutes`` ahead. A null offset is treated as zero."""
    return F.timestamp_add("MINUTE", -F.coalesce(offset_minutes, F.lit(0)), timestamp)


def right_closed_hour(timestamp: Column | str) -> Column:
    """Return the start of the hourly bucket ``(start, start + 1 hour]``, so 10:00:00 maps to 09:00."""
    return F.date_trunc("hour", as_column(timestamp) - F.expr("interval 1 microsecond"))


def month_key(timestamp: Column | str, period: Column | str = "month") -> Column:
    """Truncate a timestamp to its month, or a longer ``period``, and format it as ``yyyy-MM``."""
    return F.date_format(
        F.call_function("date_trunc", F.lit(period), timestamp), "yyyy-MM"
    )


def round_to_minute(timestamp: Column | str) -> Column:
    """Round to the nearest minute, with 30 seconds rounding up."""
    return F.date_trunc("minute", as_column(timestamp) + F.expr("interval 30 seconds"))


def slot_number(timestamp: Column | str, minutes: Column | int) -> Column:
    """Return the index of the ``minutes``-long slot containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / (minutes * 60))


def slot_start(slot_index: Column, minutes: Column | int) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return F.timestamp_seconds(slot_index * (minutes * 60))


def seconds_to_next_boundary(timestamp: Column | str, minutes: Column | int) -> Column:
    """Return the whole seconds until the next multiple of ``minutes``, or a full interval if already on a boundary."""
    return minutes * 60 - F.pmod(F.unix_seconds(timestamp), minutes * 60)


def divides_day(minutes: Column) -> Column:
    """Return whether the interval divides a day evenly; false for null."""
    return F.when(minutes > 0, F.lit(MINUTES_PER_DAY) % minutes == 0).otherwise(False)


def reporting_interval(requested_minutes: Column | str) -> Column:
    """Return a station's file interval in minutes: the requested value if it divides a day evenly, otherwise 60."""
    requested = as_column(requested_minutes)
    return F.when(divides_day(requested), requested).otherwise(60)


def interval_start(timestamp: Column | str, minutes: Column) -> Column:
    """Floor a timestamp to the start of its interval. Intervals that divide a day evenly are aligned to midnight."""
    return slot_start(slot_number(timestamp, minutes), minutes)


def enclosing_period(minutes: Column | str) -> Column:
    """Return ``hour`` if the interval divides an hour evenly, otherwise ``day``."""
    return F.when(60 % as_column(minutes) == 0, "hour").otherwise("day")


def interval_key(start: Column | str, minutes: Column) -> Column:
    """Format an interval's start for its file name, using the coarsest precision that identifies it."""
    return (
        F.when(minutes == MINUTES_PER_DAY, F.date_format(start, "yyyyMMdd"))
        .when(minutes % 60 == 0, F.date_format(start, "yyyyMMddHH"))
        .otherwise(F.date_format(start, "yyyyMMddHHmm"))
    )


def interval_folder(start: Column | str, minutes: Column) -> Column:
    """Return the directory for an interval's file: ``yyyy/MM`` for daily files, otherwise ``yyyy/MM/dd``."""
    month_dir = F.date_format(start, "yyyy/MM")
    day_dir = F.date_format(start, "yyyy/MM/dd")
    return F.when(minutes == MINUTES_PER_DAY, month_dir).otherwise(day_dir)


def day_types(timestamp: Column | str) -> Column:
    """Return an array of the day-type scenarios that apply to a timestamp."""
    weekday = F.weekday(timestamp)
    return (
        F.when(weekday < 5, F.lit(["all", "weekdays"]))
        .when(weekday == 5, F.lit(["all", "weekend"]))
        .otherwise(F.lit(["all", "weekend", "sunday"]))
    )
