"""Resolve a DataFrame of ids to documents, from archived replies or by calling the service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlist_engine.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys
from playlist_engine.session import materialize_and_count
from playlist_engine.sources.fetch import RetryPolicy, Service, fetch
from playlist_engine.sources.replies import classify_replies, filter_by_endpoint


class ReplySource(Protocol):
    """Interface for reading or fetching API replies by resource id."""

    def replies_for(self, endpoint: str, ids: DataFrame) -> DataFrame:
        """Return replies in the `api_responses` schema for at least the given `resource_id`s."""


@dataclass(frozen=True)
class ArchivedReplies:
    """Reply source backed by an existing reply log. Makes no network calls."""

    replies: DataFrame

    def replies_for(self, endpoint: str, ids: DataFrame) -> DataFrame:
        return filter_by_endpoint(self.replies, endpoint)


@dataclass(frozen=True)
class FetchedReplies:
    """Reply source that calls a service once per id and logs the replies to `folder`."""

    service: Service
    folder: str
    policy: RetryPolicy = RetryPolicy()

    def replies_for(self, endpoint: str, ids: DataFrame) -> DataFrame:
        keys = ids.withColumn("endpoint", F.lit(endpoint))
        return fetch(keys, self.service, self.folder, self.policy)


def look_up(
    source: ReplySource,
    endpoint: str,
    ids: DataFrame,
    schema: StructType,
    derived_columns: Mapping[str, Column] | None = None,
    max_id_count: int | None = None,
) -> DataFrame:
    """Return one row per distinct non-empty id in the single-column `ids`, matched or not.

    Each row holds the id's latest valid reply, so a later failure does not override an earlier
    success. It falls back to the latest failure, then to the outcome `unanswered`. The columns are
    `resource_id`, `outcome`, `fetched_at`, `response_id`, `status`, `doc` and `derived_columns`,
    which are computed from the classified reply.

    Bodies are parsed map-side, and ids are matched to replies in a single aggregation, so only the
    required fields of each task's top-ranked reply per id are shuffled. If `ids` is small and cheap
    to recompute, pass an upper bound as `max_id_count` to skip the distinct count.
    """
    ids = ids.toDF("resource_id").filter("resource_id <> ''")
    if max_id_count is None or max_id_count > MAX_BROADCAST_KEYS:
        ids, max_id_count = materialize_and_count(ids.distinct())
    replies = prefilter_by_keys(source.replies_for(endpoint, ids), ids, max_id_count)
    reply_struct = F.struct(
        "fetched_at",
        "response_id",
        "status",
        F.expr("IF(outcome = 'kept', doc, NULL) AS doc"),
        *[column.alias(name) for name, column in (derived_columns or {}).items()],
    )
    sort_key = "IF(reply IS NULL, NULL, (outcome = 'kept', reply.fetched_at, reply.response_id))"
    return (
        classify_replies(replies, schema)
        .select("resource_id", "outcome", reply_struct.alias("reply"))
        .unionByName(ids, allowMissingColumns=True)
        .groupBy("resource_id")
        .agg(
            F.expr(f"max_by((outcome, reply), {sort_key}) AS best"),
            F.expr("bool_or(reply IS NULL) AS is_wanted"),
        )
        .filter("is_wanted")
        .selectExpr(
            "resource_id",
            "ifnull(best.outcome, 'unanswered') AS outcome",
            "best.reply.*",
        )
    )
