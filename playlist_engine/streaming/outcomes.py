"""Join the playlist request stream with the reply stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import MICROS_PER_SECOND, period_number
from playlist_engine.functions.status import SUCCESS_CONDITION
from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.ordered import as_of_join
from playlist_engine.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.replies import filter_by_endpoint
from playlist_engine.sources.store import KeyedTable, StoredTable
from playlist_engine.sources.tables import read_stream
from playlist_engine.streaming.base import StreamingTable

DEADLINE_SECONDS = 15 * 60

_EVENT_SCHEMA = struct(
    cell=BIGINT,
    playlist_id=STRING,
    instant=TIMESTAMP,
    request_id=BIGINT,
    response_id=BIGINT,
)
_OUTCOME_SCHEMA = struct(
    request_id=BIGINT,
    playlist_id=STRING,
    requested_at=TIMESTAMP,
    response_id=BIGINT,
    delay_seconds=DOUBLE,
)


def build_playlist_events(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Union requests and successful playlist replies into one stream for `RequestOutcomes`."""
    request_events = requests.selectExpr(
        "playlist_id", "requested_at AS instant", "request_id"
    )
    reply_events = (
        filter_by_endpoint(replies, "playlists")
        .filter(SUCCESS_CONDITION)
        .selectExpr(
            "resource_id AS playlist_id", "fetched_at AS instant", "response_id"
        )
    )
    return request_events.unionByName(reply_events, allowMissingColumns=True)


class RequestOutcomes(StreamingTable):
    """Each request joined to its first successful reply within the deadline, or null if none yet.

    A stream-stream outer join would need a watermark, which drops late rows and delays emitting the
    latest unmatched requests. Instead all events are stored with a bucket key (`cell`) of playlist
    and 15-minute interval, and each batch recomputes the requests in the affected buckets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._events = StoredTable(spark, f"{folder}/events", _EVENT_SCHEMA)
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, ["request_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("cell", _time_bucket_key(0))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        self._events.append(batch, batch_id)
        events_in_range = self._events.read().filter(_build_time_range_filter(batch))
        requests = materialize(
            _filter_by_anchor_buckets(
                batch, events_in_range, "request_id", also=-1
            ).distinct()
        )
        matched = as_of_join(
            requests,
            _filter_by_anchor_buckets(
                requests, events_in_range, "response_id", also=+1
            ),
            "playlist_id",
            probe_order=("instant", "request_id"),
            reading_order=("instant", "response_id"),
            forward=True,
        )
        delay = (
            F.unix_micros("reading.instant") - F.unix_micros("instant")
        ) / MICROS_PER_SECOND
        is_within_deadline = delay <= DEADLINE_SECONDS
        outcomes = matched.withColumns(
            {
                "requested_at": F.col("instant"),
                "response_id": F.when(is_within_deadline, F.col("reading.response_id")),
                "delay_seconds": F.when(is_within_deadline, delay),
            }
        )
        self._outcomes.merge(outcomes, version=batch_id)

    def read(self) -> DataFrame:
        return self._outcomes.read()


def _build_time_range_filter(batch: DataFrame) -> Column:
    """Build a filter for the time buckets relevant to a batch, so Parquet can skip older files."""
    time_bucket = period_number("instant", DEADLINE_SECONDS)
    min_bucket, max_bucket = batch.agg(F.min(time_bucket), F.max(time_bucket)).first()
    if min_bucket is None:
        return F.lit(False)
    start, end = (
        F.timestamp_seconds(F.lit(n * DEADLINE_SECONDS))
        for n in (min_bucket - 1, max_bucket + 2)
    )
    return F.col("instant").between(start, end)


def _filter_by_anchor_buckets(
    anchors: DataFrame, events: DataFrame, id_column: str, also: int
) -> DataFrame:
    """Return events with a non-null `id_column` in an anchor's bucket or the one at offset `also`."""
    bucket_keys = anchors.select(
        F.explode(F.array(_time_bucket_key(0), _time_bucket_key(also))).alias("cell")
    ).distinct()
    matched = skew_join(
        events.filter(F.isnotnull(id_column)), bucket_keys, "cell", "left_semi"
    )
    return matched.select("playlist_id", "instant", id_column)


def _time_bucket_key(offset: int) -> Column:
    return F.xxhash64(
        "playlist_id", period_number("instant", DEADLINE_SECONDS) + offset
    )


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of reply latency per playlist request, with nulls for unmatched requests."""
    events = build_playlist_events(
        read_stream(spark, data_dir, "playlist_requests"),
        read_stream(spark, data_dir, "api_responses"),
    )
    table = RequestOutcomes(
        spark, resolve_output_folder(spark, output_dir, "request-outcomes")
    )
    return table.catch_up(events)
