"""Monitor the crawl with hourly health metrics and rate-limit episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlist_engine.functions.dates import period_number
from playlist_engine.functions.status import (
    TOO_MANY_REQUESTS,
    retry_after_seconds,
    classify_call_error,
)
from playlist_engine.schemas import BIGINT, STRING, TIMESTAMP, struct
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.store import StoredTable
from playlist_engine.sources.tables import read_stream
from playlist_engine.streaming.base import SeenReplies, StreamingTable

EPISODE_GAP_SECONDS = 300

_HOURLY_SCHEMA = struct(
    endpoint=STRING,
    hour_start=TIMESTAMP,
    replies=BIGINT,
    succeeded=BIGINT,
    rate_limited=BIGINT,
    io_errors=BIGINT,
    http_errors=BIGINT,
    body_bytes=BIGINT,
)
_EPISODE_SCHEMA = struct(
    endpoint=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    refusals=BIGINT,
    asked_wait_seconds=BIGINT,
)


class FetchHealth(StreamingTable):
    """Reply counts by outcome and total bytes received, per endpoint and UTC hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._seen = SeenReplies(spark, folder)
        self._hours = StoredTable(
            spark, f"{folder}/hours", _HOURLY_SCHEMA, combine=_sum_by_hour
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("error", classify_call_error()).selectExpr(
            "response_id",
            "endpoint",
            "fetched_at",
            "1 AS replies",
            "int(error IS NULL) AS succeeded",
            "int(error <=> 'rate_limited') AS rate_limited",
            "int(error <=> 'io_error') AS io_errors",
            "int(error <=> 'http_error') AS http_errors",
            "coalesce(octet_length(body), 0) AS body_bytes",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        replies = self._seen.admit(batch, batch_id)
        hourly = replies.withColumn(
            "hour_start", F.window("fetched_at", "1 hour").start
        )
        self._hours.append(_sum_by_hour(hourly), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    endpoint, hour_start, *metrics = _HOURLY_SCHEMA.names
    return counts.groupBy(endpoint, hour_start).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )


class RateLimitEpisodes(StreamingTable):
    """HTTP 429 replies sessionized per endpoint, with a maximum gap of five minutes.

    A session window would sort all of an endpoint's 429s in one task. Instead they are
    pre-aggregated into five-minute buckets, which cannot contain a longer gap, and then merged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._seen = SeenReplies(spark, folder)
        self._episodes = StoredTable(
            spark, f"{folder}/episodes", _EPISODE_SCHEMA, combine=unite_episodes
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        throttled_replies = stream.filter(F.col("status") == TOO_MANY_REQUESTS)
        retry_delay = retry_after_seconds().alias("asked_wait_seconds")
        return throttled_replies.select(
            "response_id", "endpoint", "fetched_at", retry_delay
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        throttled_replies = self._seen.admit(batch, batch_id).withColumns(
            {
                "episode": period_number("fetched_at", EPISODE_GAP_SECONDS),
                "started_at": F.col("fetched_at"),
                "ended_at": F.col("fetched_at"),
                "refusals": F.lit(1),
            }
        )
        self._episodes.append(
            unite_episodes(_sum_by_episode(throttled_replies)), batch_id
        )

    def read(self) -> DataFrame:
        return self._episodes.read()


def unite_episodes(episodes: DataFrame) -> DataFrame:
    """Merge episodes that overlap or are at most `EPISODE_GAP_SECONDS` apart.

    Window partition size is bounded by the time range rather than by traffic volume: a batch adds
    at most one row per endpoint per five minutes.
    """
    window = Window.partitionBy("endpoint").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.expr(f"INTERVAL {EPISODE_GAP_SECONDS} SECONDS")
    flagged = episodes.withColumn(
        "is_new", F.col("started_at") > max_previous_end + max_gap
    )
    return _sum_by_episode(
        flagged.withColumn("episode", F.count_if("is_new").over(window))
    )


def _sum_by_episode(partial_episodes: DataFrame) -> DataFrame:
    episodes = partial_episodes.groupBy("endpoint", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("refusals").alias("refusals"),
        F.sum("asked_wait_seconds").alias("asked_wait_seconds"),
    )
    return episodes.drop("episode")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successes, rate limits, errors and bytes for each endpoint."""
    table = FetchHealth(spark, resolve_output_folder(spark, output_dir, "fetch-health"))
    return table.catch_up(read_stream(spark, data_dir, "api_responses"))


def stream_rate_limit_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of rate-limit episodes and the total Retry-After delay of each."""
    table = RateLimitEpisodes(
        spark, resolve_output_folder(spark, output_dir, "rate-limit-episodes")
    )
    return table.catch_up(read_stream(spark, data_dir, "api_responses"))
