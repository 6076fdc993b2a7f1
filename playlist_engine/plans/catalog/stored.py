"""Expand albums into tracks and build the track catalog from stored documents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.plans.catalog import flatten
from playlist_engine.schemas import TRACK_ATTRIBUTES
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.store import write_table
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)

STALE_BEFORE = datetime(2025, 10, 1, tzinfo=timezone.utc)


def get_stored_albums(album_docs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest albums with `album_id` and the given flattened columns (default: all)."""
    column_exprs = flatten.album_columns()
    return get_latest_albums(
        album_docs, **{name: column_exprs[name] for name in columns or column_exprs}
    )


def get_playlisted_album_tracks(entries: DataFrame, albums: DataFrame) -> DataFrame:
    """Return the distinct tracks of the flattened `albums` referenced by any playlist entry."""
    album_ids = entries.select(F.col("item.album.id").alias("album_id")).distinct()
    return flatten.album_tracks(albums.join(album_ids, "album_id"), distinct=True)


def get_stored_track_features(
    album_docs: DataFrame, track_docs: DataFrame
) -> DataFrame:
    """Return `album_id` and features for every known track on each album's latest version."""
    albums = get_stored_albums(
        album_docs, "album_name", "release_date", "artist_name", "track_ids"
    )
    details = flatten.join_track_details(
        flatten.album_tracks(albums, distinct=True),
        get_latest_tracks(track_docs, *TRACK_ATTRIBUTES.names),
    )
    return flatten.select_track_features(details, "album_id")


def build_fetch_plan(
    entries: DataFrame,
    album_docs: DataFrame,
    track_docs: DataFrame,
    stale_before: datetime,
) -> DataFrame:
    """Classify the album and track keys needed by `entries` as `missing`, `stale` or `fresh`."""

    def count_references(ids: DataFrame, endpoint: str) -> DataFrame:
        grouped = (
            ids.toDF("resource_id")
            .filter(is_non_empty("resource_id"))
            .groupBy("resource_id")
        )
        return grouped.agg(
            F.count("*").alias("mentions"), F.lit(endpoint).alias("endpoint")
        )

    albums = get_latest_albums(
        album_docs, last_fetched_at="fetched_at", track_ids="tracks.items.id"
    )
    album_keys = materialize(
        count_references(entries.select("item.album.id"), "albums").join(
            albums.withColumnRenamed("album_id", "resource_id"), "resource_id", "left"
        )
    )
    track_fetches = track_docs.groupBy(F.col("id").alias("resource_id")).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    track_keys = count_references(
        album_keys.select(F.explode("track_ids")), "tracks"
    ).join(track_fetches, "resource_id", "left")
    last_fetched = F.col("last_fetched_at")
    state = (
        F.when(last_fetched.isNull(), "missing")
        .when(last_fetched < stale_before, "stale")
        .otherwise("fresh")
    )
    return track_keys.unionByName(album_keys.drop("track_ids")).select(
        "endpoint", "resource_id", "mentions", last_fetched, state.alias("state")
    )


def expand_to_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tracks on the albums referenced by stored playlists."""
    albums = get_stored_albums(read_table(spark, data_dir, "album_docs"))
    return get_playlisted_album_tracks(
        read_table(spark, data_dir, "playlist_entries"), albums
    )


def store_track_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features of all known album tracks, partitioned by release year."""
    features = get_stored_track_features(
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
    )
    # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
    return write_table(
        features.hint("rebalance", "release_year"),
        resolve_output_folder(spark, output_dir, "track-catalog"),
        partition_by=["release_year"],
    )


def plan_fetch_keys(
    spark: SparkSession, data_dir: str, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Plan the next crawl by flagging required albums and tracks that are missing or stale."""
    return build_fetch_plan(
        read_table(spark, data_dir, "playlist_entries"),
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
        stale_before,
    )
