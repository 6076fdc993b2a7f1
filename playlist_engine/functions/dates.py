"""Column expressions for release years and UTC calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Release dates have three precisions: yyyy, yyyy-MM and yyyy-MM-dd. Year 0000 means unknown.
_RELEASE_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"


def release_year(release_date: ColumnOrName) -> Column:
    """Extract the year from a release date of any precision, or null if unknown or invalid."""
    date_str = as_column(release_date)
    return F.when(
        date_str.rlike(_RELEASE_DATE_PATTERN), F.year(date_str.try_cast("date"))
    )


def is_valid_timestamp(timestamp: ColumnOrName) -> Column:
    """Check that a timestamp is after the epoch. The API uses null or epoch for undated entries."""
    return as_column(timestamp) > F.timestamp_seconds(F.lit(0))


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC month as yyyy-MM."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")
