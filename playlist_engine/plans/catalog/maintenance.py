"""Merge new API replies into the stored track and album-track tables.

Both merges are idempotent: they compare incoming and stored fetch times and commit atomically,
so they are safe to rerun after a completed or interrupted attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine import schemas
from playlist_engine.functions.fields import distinct_ids, is_non_empty
from playlist_engine.functions.status import NOT_FOUND
from playlist_engine.operators.groups import get_latest_records
from playlist_engine.schemas import BIGINT, STRING, TIMESTAMP
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.replies import (
    REPLY_ORDER,
    is_valid_reply,
    classify_replies,
    filter_by_endpoint,
)
from playlist_engine.sources.store import KeyedTable, write_table
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)

TRACK_SOURCE_SCHEMA = schemas.merge_schemas(
    schemas.TRACK_ATTRIBUTES, schemas.TRACK_ALBUM_ID
)
TRACK_ROW_SCHEMA = schemas.struct(
    track_name=STRING,
    album_id=STRING,
    duration_ms=BIGINT,
    popularity=BIGINT,
    track_number=BIGINT,
)

_ALBUM_TRACK_KEY = ["album_id", "track_id"]


def track_row_columns(prefix: str = "") -> dict[str, Column]:
    """Map the `TRACK_ROW_SCHEMA` columns to fields of the track document at `prefix`."""
    paths = ("name", "album.id", "duration_ms", "popularity", "track_number")
    return {
        name: F.col(prefix + path) for name, path in zip(TRACK_ROW_SCHEMA.names, paths)
    }


def track_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored table with one row per track."""
    key_schema = schemas.struct(track_id=STRING)
    version_schema = schemas.struct(fetched_at=TIMESTAMP)
    return KeyedTable(
        spark,
        path,
        schemas.merge_schemas(key_schema, TRACK_ROW_SCHEMA, version_schema),
        ["track_id"],
    )


def album_track_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored table with one row per album and track.

    Each album also has a sentinel row with a null `track_id`. It records the last fetch time even
    for an empty or deleted album, so a stale reply cannot restore its tracks.
    """
    schema = schemas.struct(
        album_id=STRING, track_id=STRING, album_name=STRING, fetched_at=TIMESTAMP
    )
    return KeyedTable(spark, path, schema, _ALBUM_TRACK_KEY)


def merge_track_replies(
    table: KeyedTable, replies: DataFrame, rejected_path: str
) -> DataFrame:
    """Upsert the tracks in `replies` by `doc.id` and return the table with each row's `action`.

    Invalid replies and bodies without an id are written to `rejected_path`.
    """
    reason = F.when(~is_valid_reply(), F.col("outcome")).when(
        F.isnull("doc.id"), "no_id"
    )
    rejection = F.struct(
        "response_id", "resource_id", "status", reason.alias("reason"), "body"
    )
    classified = materialize(
        classify_replies(
            filter_by_endpoint(replies, "tracks"), TRACK_SOURCE_SCHEMA
        ).select(
            *REPLY_ORDER,
            "doc",
            F.when(reason.isNotNull(), rejection).alias("rejection"),
        )
    )
    rejected = classified.filter("rejection IS NOT NULL").select("rejection.*")
    write_table(rejected.distinct(), rejected_path)

    valid = classified.filter("rejection IS NULL").selectExpr(
        "doc.id AS track_id", *REPLY_ORDER, "doc"
    )
    updates = (
        get_latest_records(valid, ["track_id"], REPLY_ORDER)
        .withColumns(track_row_columns("doc."))
        .drop("doc")
    )
    changes = materialize(_filter_newer_than_stored(updates, table.read(), "track_id"))
    table.merge(changes)
    actions = changes.selectExpr(
        "track_id", "nvl2(stored_at, 'updated', 'inserted') AS action"
    )
    return table.read().join(actions, "track_id", "left").fillna({"action": "kept"})


def merge_album_replies(table: KeyedTable, replies: DataFrame) -> DataFrame:
    """Merge each album's latest document or 404 and return every row's `change`.

    Other failed fetches are ignored because they do not indicate whether the album changed.
    """
    album_replies = filter_by_endpoint(replies, "albums").filter(
        is_non_empty("resource_id")
    )
    updates = (
        classify_replies(
            album_replies, schemas.select_fields(schemas.ALBUM, "name", "tracks")
        )
        .filter(is_valid_reply() | (F.col("status") == NOT_FOUND))
        .selectExpr(
            "resource_id AS album_id",
            "doc.name AS album_name",
            "doc.tracks.items.id AS track_ids",
            *REPLY_ORDER,
        )
    )
    before = table.read()
    latest = get_latest_records(updates, ["album_id"], REPLY_ORDER)
    changes = materialize(
        _filter_newer_than_stored(latest, before.filter("track_id IS NULL"), "album_id")
    )
    upserts = build_album_track_rows(changes)
    existing_tracks = table.read(changes.select("album_id")).filter(
        "track_id IS NOT NULL"
    )
    table.merge(
        upserts, deletes=existing_tracks.join(upserts, _ALBUM_TRACK_KEY, "left_anti")
    )
    return _diff_album_tracks(before, table.read())


def build_album_track_rows(albums: DataFrame) -> DataFrame:
    """Explode each album's `track_ids` into `album_track_table` rows, plus its sentinel row."""
    track_ids = F.coalesce(distinct_ids("track_ids"), F.array())
    ids_with_sentinel = F.array_append(track_ids, F.lit(None).cast("string"))
    return albums.select(
        "album_id",
        F.explode(ids_with_sentinel).alias("track_id"),
        "album_name",
        "fetched_at",
    )


def _filter_newer_than_stored(
    updates: DataFrame, stored: DataFrame, join_key: str
) -> DataFrame:
    versions = stored.select(join_key, F.col("fetched_at").alias("stored_at"))
    return updates.join(versions, join_key, "left").filter(
        "stored_at IS NULL OR fetched_at > stored_at"
    )


def _diff_album_tracks(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_track_rows(df: DataFrame, alias: str) -> DataFrame:
        track_rows = df.filter("track_id IS NOT NULL")
        return track_rows.select(*_ALBUM_TRACK_KEY, F.struct("album_name").alias(alias))

    joined = select_track_rows(before, "old").join(
        select_track_rows(after, "new"), _ALBUM_TRACK_KEY, "full"
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("kept")
    )
    album_name = F.coalesce("new", "old").album_name
    return joined.select(
        *_ALBUM_TRACK_KEY, album_name.alias("album_name"), change.alias("change")
    )


def upsert_track_docs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge track replies into the track table, seeding it from `track_docs` if missing."""
    folder = resolve_output_folder(spark, output_dir, "track-merge")
    table = track_table(spark, f"{folder}/tracks")
    if not table.exists():
        track_docs = read_table(spark, data_dir, "track_docs")
        table.replace(
            get_latest_tracks(track_docs, "fetched_at", **track_row_columns())
        )
    replies = read_table(spark, data_dir, "api_responses")
    return merge_track_replies(table, replies, f"{folder}/rejected")


def refresh_album_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge album replies into the album-track table, seeding it from `album_docs` if missing."""
    table = album_track_table(
        spark, resolve_output_folder(spark, output_dir, "album-tracks")
    )
    if not table.exists():
        albums = get_latest_albums(
            read_table(spark, data_dir, "album_docs"),
            "fetched_at",
            album_name="name",
            track_ids="tracks.items.id",
        )
        table.replace(build_album_track_rows(albums))
    return merge_album_replies(table, read_table(spark, data_dir, "api_responses"))
