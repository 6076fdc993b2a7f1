"""Maintain flattened playlist, track and album-track tables from the reply stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlist_engine import schemas
from playlist_engine.operators.groups import get_latest_records
from playlist_engine.plans.catalog import flatten
from playlist_engine.plans.catalog.maintenance import (
    TRACK_SOURCE_SCHEMA,
    track_row_columns,
)
from playlist_engine.plans.ingest.payloads import (
    playlist_rejection_reason,
    classify_playlist_payload,
)
from playlist_engine.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, struct
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.replies import (
    REPLY_ORDER,
    classify_replies,
    latest_per_resource,
    filter_by_endpoint,
    parse_valid_documents,
)
from playlist_engine.sources.store import NUM_BUCKETS, KeyedTable, StoredTable
from playlist_engine.sources.tables import read_stream
from playlist_engine.streaming.base import SeenReplies, StreamingTable

_ALBUM_TRACK_KEY = ["album_id", "track_id"]
_ENTRY_SCHEMA = struct(
    response_id=BIGINT,
    entry_pos=INT,
    playlist_id=STRING,
    album_type=STRING,
    album_id=STRING,
    album_name=STRING,
    release_date=STRING,
    total_tracks=BIGINT,
    main_artist_name=STRING,
    duration_ms=BIGINT,
    track_id=STRING,
    track_name=STRING,
    popularity=BIGINT,
)
_QUARANTINE_SCHEMA = struct(
    response_id=BIGINT, resource_id=STRING, status=INT, reason=STRING, body=STRING
)
_DETAIL_SCHEMA = struct(
    album_id=STRING,
    album_name=STRING,
    release_date=STRING,
    artist_name=STRING,
    track_id=STRING,
    track_name=STRING,
    duration_seconds=DOUBLE,
    popularity=BIGINT,
    track_number=BIGINT,
)
_ALBUM_OR_TRACK_SCHEMA = schemas.merge_schemas(
    schemas.ALBUM, schemas.select_fields(schemas.TRACK, "duration_ms", "track_number")
)


class PlaylistEntries(StreamingTable):
    """Flattened entries of each playlist reply, with a quarantine table for rejected replies."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._seen = SeenReplies(spark, folder)
        self._entries = StoredTable(spark, f"{folder}/entries", _ENTRY_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            classify_replies(
                filter_by_endpoint(stream, "playlists"),
                schemas.playlist_schema(schemas.TRACK),
            )
            .withColumn("verdict", classify_playlist_payload())
            .withColumn("reason", playlist_rejection_reason())
            .withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        replies = self._seen.admit(batch, batch_id)
        items = flatten.explode_playlist_items(
            replies.filter("reason IS NULL"), "response_id"
        )
        self._entries.append(
            flatten.extract_entry_metadata(items, "response_id", "entry_pos"), batch_id
        )
        self.quarantine.append(replies.filter("reason IS NOT NULL"), batch_id)

    def read(self) -> DataFrame:
        return self._entries.read()


class LatestTracks(StreamingTable):
    """The latest valid document for each track."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._tracks = _document_table(spark, f"{folder}/tracks", TRACK_SOURCE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_documents(
            filter_by_endpoint(stream, "tracks"), TRACK_SOURCE_SCHEMA
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._tracks.append(latest_per_resource(batch), batch_id)

    def read(self) -> DataFrame:
        fields = [
            column.alias(name) for name, column in track_row_columns("doc.").items()
        ]
        track_id = F.col("resource_id").alias("track_id")
        return self._tracks.read().select(
            track_id, "response_id", "fetched_at", *fields
        )


class TrackDetails(StreamingTable):
    """Incremental join of each album's latest document with the latest documents of its tracks.

    Each batch recomputes only the affected album-track pairs, using a reverse index from tracks to
    albums. All tables are hash-bucketed and a batch scans only the buckets for its keys, so set
    `buckets` according to the expected table size.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(folder)
        self._albums, self._tracks = (
            _document_table(
                spark,
                path,
                _ALBUM_OR_TRACK_SCHEMA,
                bucket_by="resource_id",
                buckets=buckets,
            )
            for path in (f"{folder}/albums", f"{folder}/tracks")
        )
        self._ever_listed = StoredTable(
            spark,
            f"{folder}/listings",
            schemas.select_fields(_DETAIL_SCHEMA, *_ALBUM_TRACK_KEY),
            combine=DataFrame.distinct,
            bucket_by="track_id",
            buckets=buckets,
        )
        self._details = KeyedTable(
            spark,
            f"{folder}/details",
            _DETAIL_SCHEMA,
            _ALBUM_TRACK_KEY,
            bucket_by="album_id",
            buckets=buckets,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_documents(
            stream.filter("endpoint IN ('albums', 'tracks')"), _ALBUM_OR_TRACK_SCHEMA
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(
            get_latest_records(batch, ["endpoint", "resource_id"], REPLY_ORDER)
        )
        albums = filter_by_endpoint(batch, "albums")
        tracks = filter_by_endpoint(batch, "tracks")
        incoming_keys = _explode_album_tracks(albums).select(*_ALBUM_TRACK_KEY)
        existing_details = self._details.read(
            matching=albums.selectExpr("resource_id AS album_id")
        )
        indexed_keys = self._ever_listed.read(
            matching=tracks.selectExpr("resource_id AS track_id")
        )
        affected_keys = materialize(
            incoming_keys.union(existing_details.select(*_ALBUM_TRACK_KEY))
            .union(indexed_keys)
            .distinct()
        )
        self._albums.append(albums, batch_id)
        self._tracks.append(tracks, batch_id)
        self._ever_listed.append(incoming_keys, batch_id)
        details = materialize(self._current_details(affected_keys))
        self._details.merge(
            details,
            affected_keys.join(details, _ALBUM_TRACK_KEY, "left_anti"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._details.read()

    def _current_details(self, keys: DataFrame) -> DataFrame:
        album_ids, track_ids = (
            keys.selectExpr(f"{key} AS resource_id") for key in _ALBUM_TRACK_KEY
        )
        album_tracks = _explode_album_tracks(
            self._albums.read(album_ids.distinct())
        ).join(keys, _ALBUM_TRACK_KEY, "left_semi")
        non_relinked_tracks = self._tracks.read(track_ids.distinct()).filter(
            "doc.id = resource_id"
        )
        return flatten.join_track_details(
            album_tracks, non_relinked_tracks.select("doc.*")
        )


def _explode_album_tracks(albums: DataFrame) -> DataFrame:
    flat_albums = flatten.flatten_albums(
        albums.select("resource_id", "doc.*"), "resource_id"
    )
    return flatten.album_tracks(flat_albums, distinct=True).filter(
        "track_id IS NOT NULL"
    )


def _document_table(
    spark: SparkSession, path: str, doc_schema: StructType, **layout
) -> StoredTable:
    """Create a table whose appends upsert by id, keeping the latest fetch in any arrival order."""
    schema = struct(
        resource_id=STRING, fetched_at=TIMESTAMP, response_id=BIGINT, doc=doc_schema
    )
    return StoredTable(spark, path, schema, combine=latest_per_resource, **layout)


def stream_playlist_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the entries of incoming playlist replies to a flattened table, exactly once."""
    table = PlaylistEntries(
        spark, resolve_output_folder(spark, output_dir, "playlist-entries")
    )
    return table.catch_up(read_stream(spark, data_dir, "api_responses"))


def stream_latest_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each track's latest document as replies arrive."""
    table = LatestTracks(
        spark, resolve_output_folder(spark, output_dir, "latest-tracks")
    )
    return table.catch_up(read_stream(spark, data_dir, "api_responses"))


def stream_track_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally join albums with their tracks, handling out-of-order replies on both sides."""
    table = TrackDetails(
        spark, resolve_output_folder(spark, output_dir, "track-details"), buckets
    )
    return table.catch_up(read_stream(spark, data_dir, "api_responses"))
