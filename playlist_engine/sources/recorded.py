"""Simulate the service by replaying logged traffic, to dry-run a crawl or a retry policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.functions.status import TOO_MANY_REQUESTS, retry_after_seconds
from playlist_engine.operators.groups import top_k
from playlist_engine.operators.joins import prefilter_by_keys
from playlist_engine.session import materialize_and_count
from playlist_engine.sources.fetch import RetryPolicy
from playlist_engine.sources.replies import REPLY_ORDER, deduplicate_replies

_KEY_COLUMNS = ["endpoint", "resource_id"]


@dataclass(frozen=True)
class RecordedService:
    """Service that replays each key's logged replies in order, then returns an I/O error.

    Retry delays are recorded without sleeping. Attempts are computed from reply metadata, and only
    each key's final body is joined in afterwards.
    """

    replies: DataFrame
    parameters: Mapping[str, str] = field(default_factory=dict)
    keys_per_commit: int | None = None

    def answer(self, keys: DataFrame, policy: RetryPolicy) -> DataFrame:
        max_attempts = policy.max_attempts
        throttled_flags = (
            f"transform(logged, reply -> reply.status <=> {TOO_MANY_REQUESTS})"
        )
        first_unthrottled_pos = f"coalesce(array_position(array_append({throttled_flags}, false), false), 1)"
        calls_expr = """transform(sequence(0, last), n -> named_struct(
            'response_id', get(logged, n).response_id,
            'status', get(logged, n).status,
            'wait_seconds', IF(n < last, logged[n].asked_wait, 0L)))"""
        replayed, key_count = materialize_and_count(
            keys.join(self._recordings(policy), _KEY_COLUMNS, "left")
            .selectExpr(
                "*", f"int(least({first_unthrottled_pos}, {max_attempts})) - 1 AS last"
            )
            .selectExpr(
                *keys.columns, f"{calls_expr} AS calls", "get(logged, last) AS reply"
            )
            .select(*keys.columns, "calls", "reply.*")
        )
        matched = replayed.filter("response_id IS NOT NULL")
        candidate_replies = prefilter_by_keys(
            self.replies, matched.select("response_id"), key_count
        )
        return (
            matched.join(
                deduplicate_replies(candidate_replies.select("response_id", "body")),
                "response_id",
            )
            .unionByName(
                replayed.filter("response_id IS NULL"), allowMissingColumns=True
            )
            .withColumn("fetched_at", F.current_timestamp())
            .drop("response_id", "asked_wait")
        )

    def _recordings(self, policy: RetryPolicy) -> DataFrame:
        """Collect each key's first `policy.max_attempts` replies into the sorted array `logged`."""
        retry_delay = retry_after_seconds(policy.default_wait_seconds).alias(
            "asked_wait"
        )
        metadata = self.replies.select(
            *_KEY_COLUMNS, *REPLY_ORDER, "status", "retry_after"
        ).distinct()
        attempts = top_k(metadata, _KEY_COLUMNS, REPLY_ORDER, policy.max_attempts)
        reply_struct = F.struct(*REPLY_ORDER, "status", "retry_after", retry_delay)
        return attempts.groupBy(*_KEY_COLUMNS).agg(
            F.sort_array(F.collect_list(reply_struct)).alias("logged")
        )
