"""Event-time helpers.

Everything here is computed from epoch arithmetic, so results are in UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepts an ISO-8601 text with milliseconds and an offset written as Z, +0700 or +07:00.
TIMESTAMP_TEXT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS[XXX][XX]"

# Parts of the day by UTC hour, as (name, first hour, last hour).
PARTS_OF_DAY = [
    ("midnight", 0, 6),
    ("morning", 7, 12),
    ("afternoon", 13, 15),
    ("evening", 16, 18),
    ("night", 19, 23),
]


def event_time(created_at_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, truncated down to whole seconds; null beyond what a timestamp holds."""
    ms = created_at_ms.cast("bigint")
    return F.timestamp_micros(F.try_multiply(F.try_subtract(ms, F.pmod(ms, F.lit(1000))), F.lit(1000)))


def epoch_seconds_of_text(ms_text: Column) -> Column:
    """Seconds of a millisecond epoch written as decimal text, rounded toward zero; null if not an integer."""
    return F.call_function("div", ms_text.try_cast("bigint"), F.lit(1000))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0 to 23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def part_of_day_of_hour(hour: Column) -> Column:
    """Name of the part of the day an hour falls in."""
    expr = None
    for name, first, last in PARTS_OF_DAY:
        cond = hour.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def part_of_day(ts: Column) -> Column:
    """Part of the day of a timestamp, by its UTC hour."""
    return part_of_day_of_hour(utc_hour(ts))


def parse_timestamp_text(text: Column) -> Column:
    """An ISO-8601 timestamp text with offset, or null when unreadable."""
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_TEXT_PATTERN))
