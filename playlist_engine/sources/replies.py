"""Classify raw API replies and parse their JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.functions.status import SUCCESS_CONDITION, classify_call_error
from playlist_engine.operators.groups import get_latest_records
from playlist_engine.operators.parsing import parse_json
from playlist_engine.schemas import ANY_OBJECT

REPLY_ORDER = ("fetched_at", "response_id")


def is_valid_reply() -> Column:
    """Return a predicate matching classified replies that contain a document."""
    return F.expr("outcome = 'kept'")


def classify_document() -> Column:
    """Classify parsed JSON as `kept` (a non-empty object), `malformed` or `empty`."""
    return F.expr(
        "CASE json_kind WHEN 'object' THEN 'kept' WHEN 'malformed' THEN json_kind ELSE 'empty' END"
    )


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, since the log may deliver a reply more than once."""
    return replies.dropDuplicates(["response_id"])


def filter_by_endpoint(replies: DataFrame, endpoint: str) -> DataFrame:
    """Return the replies for the given endpoint."""
    return replies.filter(F.col("endpoint") == endpoint)


def classify_replies(replies: DataFrame, schema: DataType = ANY_OBJECT) -> DataFrame:
    """Add an `outcome` column, and a `doc` column holding the body parsed with `schema`.

    The outcome is `kept` or the rejection reason: `io_error`, `rate_limited`, `http_error`,
    `malformed` or `empty`. The bodies of failed calls are not parsed.
    """
    parsed = parse_json(replies, f"IF({SUCCESS_CONDITION}, body, NULL)", schema)
    outcome = F.coalesce(classify_call_error(), classify_document())
    return parsed.withColumn("outcome", outcome).drop("json_kind")


def parse_valid_documents(replies: DataFrame, schema: DataType) -> DataFrame:
    """Return the `doc`, key, fetch time and id of valid replies with a non-empty `resource_id`."""
    successful_replies = replies.filter(
        F.expr(SUCCESS_CONDITION) & is_non_empty("resource_id")
    )
    valid_replies = classify_replies(successful_replies, schema).filter(
        is_valid_reply()
    )
    return valid_replies.select("endpoint", "resource_id", *REPLY_ORDER, "doc")


def latest_per_resource(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each `resource_id`. Expects replies from a single endpoint."""
    return get_latest_records(replies, ["resource_id"], REPLY_ORDER)
