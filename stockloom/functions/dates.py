"""Date parsing and week arithmetic. Weeks run from Monday to Sunday."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.policy import DAYS_PER_WEEK

# A plain cast would parse "2025" and "2025-11" as the first day of the period.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Day 0 of the epoch is a Thursday.
_EPOCH_WEEKDAY = 3


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_week(text: Column) -> Column:
    """Parse a snapshot date. It is part of the key, so a null or invalid value fails the job."""
    message = F.format_string("Unreadable week_start_date: '%s'", text)
    return F.coalesce(parse_iso_date(text), F.raise_error(message))


def parse_expiry(text: Column, date_format: str | None = None) -> Column:
    """Parse an expiry date (ISO format by default), returning null if it is empty or invalid."""
    return (
        parse_iso_date(text)
        if date_format is None
        else F.try_to_date(text, date_format)
    )


def timestamp_ntz_literal(moment: datetime.datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain ``lit`` would assume the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(moment.cast("date"), "week")


def week_end(monday: Column) -> Column:
    """Return the Sunday of the week starting on ``monday``."""
    return F.date_add(monday, DAYS_PER_WEEK - 1)


def week_number(day: Column) -> Column:
    """Return the week index since the epoch. It increments every Monday and never resets."""
    return F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / DAYS_PER_WEEK)


def add_weeks(day: Column, weeks: Column) -> Column:
    """Add the given number of weeks to a date."""
    return F.date_add(day, (weeks * DAYS_PER_WEEK).cast("int"))


def round_and_clamp_weeks(weeks: Column, max_weeks: int) -> Column:
    """Clamp weeks between 1 and ``max_weeks`` and round half to even, preserving nulls."""
    clamped = (
        F.when(weeks < 1, 1.0)
        .when(weeks > max_weeks, float(max_weeks))
        .otherwise(weeks)
    )
    return F.rint(clamped).cast("int")
