"""Helpers for interpreting the `status` and `retry_after` columns of an HTTP response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_CONDITION = "status >= 200 AND status <= 299"
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429

# A Retry-After header is used only if it is a whole number of seconds; otherwise use the default.
RETRY_AFTER_PATTERN = "[0-9]{1,9}"
DEFAULT_WAIT_SECONDS = 3


def classify_call_error() -> Column:
    """Classify a failed request as `io_error`, `rate_limited` or `http_error`; null on success."""
    return F.expr(f"""
        CASE
            WHEN status IS NULL THEN 'io_error'
            WHEN status = {TOO_MANY_REQUESTS} THEN 'rate_limited'
            WHEN NOT ({SUCCESS_CONDITION}) THEN 'http_error'
        END""")


def retry_after_seconds(default: int = DEFAULT_WAIT_SECONDS) -> Column:
    """Return the Retry-After delay in seconds, or `default` if the header is missing or invalid."""
    header = F.col("retry_after")
    is_valid = header.rlike(rf"\A{RETRY_AFTER_PATTERN}\z")
    return F.when(is_valid, header.try_cast("bigint")).otherwise(default)
