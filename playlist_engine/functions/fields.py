"""Null-safe access to the fields of catalog documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def first_element(values: ColumnOrName) -> Column:
    """Return the first element of an array, or null if the array is null or empty."""
    return F.get(values, 0)


def size_or_zero(values: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if the array is null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def distinct_ids(ids: ColumnOrName) -> Column:
    """Remove nulls and duplicates from an array of ids, preserving first-seen order."""
    return F.array_except(ids, F.array(F.lit(None).cast("string")))


def millis_to_seconds(milliseconds: ColumnOrName) -> Column:
    """Convert milliseconds to fractional seconds."""
    return as_column(milliseconds) / 1000


def total_seconds(milliseconds: ColumnOrName) -> Column:
    """Aggregate durations into total seconds, summing as doubles to avoid overflow."""
    return millis_to_seconds(F.sum(as_column(milliseconds).cast("double")))


def argmax(value_col: str, score_col: str) -> Column:
    """Return the group's value with the highest integer score, breaking ties by smallest value.

    Rows where either column is null are ignored.
    """
    is_valid = F.isnotnull(value_col) & F.isnotnull(score_col)
    return F.min_by(
        value_col, F.when(is_valid, F.struct(F.bitwise_not(score_col), value_col))
    )
