"""Expressions for UTC timestamps and week numbers relative to the start of a stage."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_number(start: Column, stage_start: Column) -> Column:
    """Return the 1-based week of ``start``, counted in seven-day windows from ``stage_start``.

    Elapsed time is first truncated toward zero to whole 24-hour days, so a match that starts a few
    hours early is still in week 1. Calendar-day differences would get that wrong, because stages
    do not start at midnight.
    """
    elapsed_days = F.extract(F.lit("DAY"), start - stage_start)
    return F.floor(elapsed_days / 7) + 1


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return utc_start_of_day(date(1970, 1, 1)) + microsecond * F.unix_micros(timestamp)


def utc_start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")
