"""Column expressions for parsing GTFS times and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, substring_index, trim, when

# H:MM:SS or HH:MM:SS after the service day's midnight. Hours may exceed 23, and surrounding spaces are allowed.
TIME_PATTERN = r"\A *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *\z"


def parse_time_seconds(text: Column) -> Column:
    """Parse a time string into seconds after midnight, or null if it is invalid."""
    trimmed = trim(text)
    parts = (
        substring_index(trimmed, ":", 1),
        substring(trimmed, -5, 2),
        substring(trimmed, -2, 2),
    )
    hours, minutes, secs = (part.try_cast("long") for part in parts)
    return when(text.rlike(TIME_PATTERN), hours * 3600 + minutes * 60 + secs)


def parse_time_interval(text: Column) -> Column:
    """Parse a time string into an interval since midnight, or null if it is invalid."""
    return seconds_to_interval(parse_time_seconds(text))


def seconds_to_interval(secs: Column) -> Column:
    """Convert seconds after midnight to an interval."""
    return secs.cast("interval second").cast("interval hour to second")


def service_day(date_int: Column) -> Column:
    """Convert an eight-digit ``yyyyMMdd`` integer to a date, or null if it is not a valid date."""
    iso_date = regexp_replace(
        date_int.cast("string"), r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3"
    )
    return when(date_int.between(10_000_000, 99_999_999), iso_date.try_cast("date"))
