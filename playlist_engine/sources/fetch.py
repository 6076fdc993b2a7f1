"""Fetch one document per key from a rate-limited service, as a distributed job."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.functions.status import (
    DEFAULT_WAIT_SECONDS,
    RETRY_AFTER_PATTERN,
    classify_call_error,
)
from playlist_engine.schemas import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    merge_schemas,
    struct,
)
from playlist_engine.sources.portions import iter_chunks
from playlist_engine.sources.store import StoredTable

# The final response for a key, with every attempt in `calls`. Only calls replayed from a
# recording have a `response_id`.
FETCH_RESULT_SCHEMA = struct(
    endpoint=STRING,
    resource_id=STRING,
    target=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    retry_after=STRING,
    body=STRING,
    calls=ArrayType(struct(response_id=BIGINT, status=INT, wait_seconds=BIGINT)),
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. Only HTTP 429 responses are retried, after their Retry-After delay."""

    max_attempts: int = 3
    default_wait_seconds: int = DEFAULT_WAIT_SECONDS

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.default_wait_seconds < 0:
            raise ValueError(
                "max_attempts must be at least 1, and the default wait at least 0"
            )

    def pause(self, retry_after: str | None) -> int:
        """Return the Retry-After delay in whole seconds, or the default if missing or invalid."""
        match = re.fullmatch(RETRY_AFTER_PATTERN, retry_after or "")
        return int(match[0]) if match else self.default_wait_seconds


class Service(Protocol):
    """A live or recorded web service.

    The query `parameters` are sent with every request. Responses are committed after every
    `keys_per_commit` keys, or all at once if it is None.
    """

    parameters: Mapping[str, str]
    keys_per_commit: int | None

    def answer(self, keys: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return a `FETCH_RESULT_SCHEMA` row for each `endpoint`, `resource_id` and `target`."""


def fetch(
    keys: DataFrame, service: Service, path: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Call the service for each distinct `endpoint` and non-empty `resource_id` in `keys`.

    Returns each key's final response with the columns of `api_responses`, plus `target`, `calls`,
    `attempts`, `waited_seconds` and `error`. Failed keys are returned as regular rows. Responses
    are appended to the reply log at `path` first, so reading the result triggers no new requests.
    """
    unique_keys = (
        keys.select("endpoint", "resource_id")
        .filter(is_non_empty("resource_id"))
        .distinct()
    )
    summary_cols = {
        "response_id": F.xxhash64("endpoint", "resource_id", "fetched_at"),
        "attempts": F.array_size("calls"),
        "waited_seconds": F.expr(
            "aggregate(calls.wait_seconds, 0L, (sum, wait) -> sum + wait)"
        ),
        "error": classify_call_error(),
    }
    reply_log = open_reply_log(keys.sparkSession, path)
    start_version = reply_log.version()
    for chunk in iter_chunks(unique_keys, service.keys_per_commit):
        targets = chunk.withColumn("target", build_request_target(service.parameters))
        reply_log.append(service.answer(targets, policy).withColumns(summary_cols))
    return reply_log.written_after(start_version)


def open_reply_log(spark: SparkSession, path: str) -> StoredTable:
    """Open the table that `fetch` writes at `path`. Any job over `api_responses` can read it."""
    summary_schema = struct(attempts=INT, waited_seconds=BIGINT, error=STRING)
    schema = merge_schemas(
        struct(response_id=BIGINT), FETCH_RESULT_SCHEMA, summary_schema
    )
    return StoredTable(spark, path, schema, keeps_history=True)


def build_call_log(responses: DataFrame) -> DataFrame:
    """Explode reply log rows into one row per call, with a 1-based `attempt` number."""
    calls = responses.selectExpr(
        "endpoint", "resource_id", "target", "posexplode(calls)"
    )
    return calls.selectExpr(
        "endpoint", "resource_id", "pos + 1 AS attempt", "target", "col.*"
    )


def build_request_target(query_params: Mapping[str, str]) -> Column:
    """Build a key's relative URL. The id is percent-encoded because it comes from input data."""
    encoded_id = F.url_encode("resource_id")
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded_id = F.replace(encoded_id, F.lit(form_encoded), F.lit(path_encoded))
    endpoint = F.btrim("endpoint", F.lit("/"))
    path = F.concat_ws(
        "/", endpoint, encoded_id, F.when(endpoint == "playlists", "items")
    )
    return F.concat(path, F.lit(f"?{urlencode(query_params)}" if query_params else ""))
