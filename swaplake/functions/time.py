"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400
_HOUR = 3_600


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def utc_day_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / _DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / _HOUR) * _HOUR)


def day_text_to_date(day: Column) -> Column:
    """'yyyy-MM-dd' text to a date, NULL when it is not a real calendar date."""
    return F.try_to_date(day, "yyyy-MM-dd")
