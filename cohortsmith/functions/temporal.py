"""Column expressions for timestamp parsing, date conversion and durations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, column

SECONDS_PER_DAY = 86_400

# Spark's casts accept far more than these formats, such as a bare year or a time without a zone.
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
_ISO_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)\z"
_ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:[.,]\d+)?" + _ISO_ZONE
_BASIC_INSTANT = r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(\d\d(?:[.,]\d+)?" + _ISO_ZONE + ")"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with seconds and `Z` or an offset; return null otherwise.

    Also accepts the basic format (no separators) and a comma before the fractional seconds.
    """
    text = column(text)
    extended = F.when(text.rlike(_ISO_INSTANT), text).when(
        text.rlike(_BASIC_INSTANT),
        F.regexp_replace(text, _BASIC_INSTANT, "$1-$2-$3:$4:$5"),
    )
    return F.replace(extended, F.lit(","), F.lit(".")).try_cast("timestamp")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date; return null for any other input."""
    text = column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return column(date).cast("string")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(column(timestamp)) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    since_epoch = F.unix_micros(column(timestamp)) * F.lit(timedelta(microseconds=1))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def local_date(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the date of a timestamp in `timezone`, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(column(timestamp), timezone))


def shifted_date(timestamp_ntz: ColumnOrName, hours: int) -> Column:
    """Return the date of a `timestamp_ntz` after adding a fixed number of hours."""
    return (column(timestamp_ntz) + F.lit(timedelta(hours=hours))).cast("date")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (column(end) - column(start)).cast("long")


def epoch_seconds(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since 1970-01-01, without time zone conversion."""
    return elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp_ntz)


def week_ending(date: ColumnOrName) -> Column:
    """Return the Friday on or after `date`."""
    return F.next_day(F.date_sub(column(date), 1), "FRI")
