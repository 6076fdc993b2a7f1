"""Fetch resources by key, split replies into documents and dead letters, and list keys to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.operators.joins import skew_join
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.fetch import RetryPolicy, fetch
from playlist_engine.sources.recorded import RecordedService
from playlist_engine.sources.replies import (
    REPLY_ORDER,
    deduplicate_replies,
    is_valid_reply,
    classify_replies,
)
from playlist_engine.sources.store import ValidationSplit, write_split
from playlist_engine.sources.tables import read_table

_KEY_COLUMNS = ["endpoint", "resource_id"]


def split_replies(replies: DataFrame, path: str) -> ValidationSplit:
    """Write deduplicated replies as kept or rejected, with their `outcome`, status and raw body."""
    classified = classify_replies(deduplicate_replies(replies)).drop("doc")
    split = write_split(classified, is_valid_reply(), path)
    # Safe to collect: there is only one row per endpoint.
    totals = (
        split.kept.unionByName(split.rejected)
        .groupBy("endpoint")
        .agg(F.count_if(is_valid_reply()).alias("kept"), F.count("*").alias("total"))
        .collect()
    )
    log_metrics(
        "replies",
        {row.endpoint: {"kept": row.kept, "total": row.total} for row in totals},
    )
    return split


def find_failing_keys(replies: DataFrame) -> DataFrame:
    """Return keys whose latest reply is invalid, with failure stats since the last valid reply."""
    history = materialize(
        classify_replies(replies.filter(is_non_empty("resource_id")))
        .select(*_KEY_COLUMNS, *REPLY_ORDER, "status", is_valid_reply().alias("usable"))
        .distinct()
    )
    sort_key = F.struct(*REPLY_ORDER)
    successes = (
        history.filter("usable")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max(sort_key).alias("last_success"))
    )
    last_success = F.col("last_success")
    return (
        skew_join(history.filter("NOT usable"), successes, _KEY_COLUMNS, "left")
        .filter(last_success.isNull() | (sort_key > last_success))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("failures"),
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.max_by("status", sort_key).alias("last_status"),
            F.bool_or(last_success.isNotNull()).alias("ever_usable"),
        )
    )


def fetch_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Fetch every known key by replaying recorded traffic, retrying rate-limited calls."""
    replies = read_table(spark, data_dir, "api_responses")
    requested_keys = read_table(spark, data_dir, "playlist_requests").select(
        F.lit("playlists").alias("endpoint"), F.col("playlist_id").alias("resource_id")
    )
    fetched = fetch(
        replies.select(*_KEY_COLUMNS).unionByName(requested_keys),
        RecordedService(replies),
        resolve_output_folder(spark, output_dir, "fetched"),
        RetryPolicy(max_attempts),
    )
    return fetched.select(
        *_KEY_COLUMNS, "status", "attempts", "waited_seconds", "body", "error"
    )


def split_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid replies and dead letters separately, and return each reply's outcome."""
    replies = read_table(spark, data_dir, "api_responses")
    valid, rejected = split_replies(
        replies, resolve_output_folder(spark, output_dir, "replies")
    )
    return valid.unionByName(rejected).select(
        "response_id", *_KEY_COLUMNS, "status", "outcome"
    )


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys to retry because their latest fetch failed, and when they started failing."""
    return find_failing_keys(read_table(spark, data_dir, "api_responses"))
