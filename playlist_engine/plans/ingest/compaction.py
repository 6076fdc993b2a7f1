"""Compact the raw replies table to limit its growth without changing lookup results."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.operators.joins import prefilter_by_keys
from playlist_engine.reporting import log_metrics
from playlist_engine.schemas import STRING, TABLES, merge_schemas, struct
from playlist_engine.session import materialize_and_count, resolve_output_folder
from playlist_engine.sources.files import size_in_bytes
from playlist_engine.sources.replies import (
    REPLY_ORDER,
    deduplicate_replies,
    is_valid_reply,
    classify_replies,
)
from playlist_engine.sources.store import StoredTable
from playlist_engine.sources.tables import read_table

KEEP_FROM = datetime(2026, 1, 9, tzinfo=timezone.utc)


class ReplyStore:
    """A stored table of raw replies. Compaction records the retention reason in `kept_as`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = merge_schemas(TABLES["api_responses"], struct(kept_as=STRING))
        self.table = StoredTable(spark, folder, schema)

    def add(self, replies: DataFrame) -> None:
        self.table.append(replies.withColumn("kept_as", F.lit(None).cast(STRING)))

    def compact(self, keep_from: datetime) -> DataFrame:
        """Apply the retention policy, retire superseded data and return the compacted table.

        The replacement is atomic and idempotent: an interrupted run leaves either the old table or
        the new one, and compacting again changes no rows.
        """
        size_before = self._size()
        self.table.replace(
            apply_retention_policy(self.table.read().drop("kept_as"), keep_from)
        )
        self.table.retire_superseded()
        log_metrics("reply compaction", {"before": size_before, "after": self._size()})
        return self.table.read()

    def _size(self) -> dict[str, int]:
        sizes = (
            size_in_bytes(self.table.spark, folder) for folder in self.table.folders()
        )
        return {"rows": self.table.read().count(), "bytes": sum(sizes)}


def apply_retention_policy(replies: DataFrame, keep_from: datetime) -> DataFrame:
    """Return the deduplicated replies to retain, with the first matching reason in `kept_as`.

    The reasons are `current` (a key's latest valid reply), `last_failure` (its latest reply, if
    invalid) and `recent` (fetched at or after `keep_from`). Replies are selected by ID, so each
    body is shuffled at most once.
    """
    sort_key = F.struct(*REPLY_ORDER)
    latest_ids, id_count = materialize_and_count(
        classify_replies(replies.filter(is_non_empty("resource_id")))
        .groupBy("endpoint", "resource_id")
        .agg(
            F.max(F.when(is_valid_reply(), sort_key))["response_id"].alias("usable"),
            F.max(sort_key)["response_id"].alias("last"),
        )
        .selectExpr("stack(2, usable, 'current', nullif(last, usable), 'last_failure')")
        .toDF("response_id", "kept_as")
        .dropna()
    )
    is_recent = F.col("fetched_at") >= keep_from
    older_replies = prefilter_by_keys(
        replies.filter(~is_recent), latest_ids.select("response_id"), id_count
    )
    return (
        deduplicate_replies(replies.filter(is_recent).union(older_replies))
        .join(latest_ids, "response_id", "left")
        .withColumn("kept_as", F.coalesce("kept_as", F.when(is_recent, "recent")))
        .filter("kept_as IS NOT NULL")
    )


def compact_response_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: datetime = KEEP_FROM,
) -> DataFrame:
    """Drop duplicate and old superseded replies, first seeding an empty store with all replies."""
    store = ReplyStore(spark, resolve_output_folder(spark, output_dir, "reply-store"))
    if not store.table.folders():
        store.add(read_table(spark, data_dir, "api_responses"))
    return store.compact(keep_from)
