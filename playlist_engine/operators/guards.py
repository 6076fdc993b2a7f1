"""Fail-fast validation that aborts a job on invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName


def fail_if(
    df: DataFrame, is_invalid: Column, message: str, *format_args: ColumnOrName
) -> DataFrame:
    """Return `df` with a lazy check that raises an error when an invalid row is evaluated.

    The `%s` placeholders in `message` are filled from `format_args`.
    """
    error = F.raise_error(F.format_string(message, *format_args))
    return df.filter(F.when(is_invalid, error).otherwise(True))
