"""Flatten nested playlist, album and track documents. Only `join_track_details` shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.functions.fields import first_element, millis_to_seconds
from playlist_engine.operators.joins import skew_join
from playlist_engine.sources.tables import read_table

DETAIL_COLUMNS = (
    "album_name",
    "release_date",
    "artist_name",
    "track_id",
    "track_name",
    "duration_seconds",
    "popularity",
    "track_number",
)


def explode_playlist_items(playlists: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the non-null items of each `doc` into rows of `playlist_id`, `entry_pos` and `item`."""
    return playlists.select(
        *extra_cols,
        F.col("resource_id").alias("playlist_id"),
        F.posexplode("doc.items.item").alias("entry_pos", "item"),
    ).filter("item IS NOT NULL")


def extract_entry_metadata(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the album, main artist and track columns from each entry with a non-null `item`."""
    return entries.filter("item IS NOT NULL").select(
        *extra_cols,
        "playlist_id",
        "item.album.album_type",
        F.col("item.album.id").alias("album_id"),
        F.col("item.album.name").alias("album_name"),
        "item.album.release_date",
        "item.album.total_tracks",
        first_element("item.artists.name").alias("main_artist_name"),
        "item.duration_ms",
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        "item.popularity",
    )


def explode_artist_credits(entries: DataFrame) -> DataFrame:
    """Return one row per entry and credited artist, including duplicates."""
    return entries.select(
        "playlist_id", F.inline("item.artists").alias("artist_id", "artist_name")
    )


def album_columns() -> dict[str, Column]:
    """Return the flattened album columns, excluding the id. `popularity` is album-level."""
    return {
        "album_name": F.col("name"),
        "release_date": F.col("release_date"),
        "type": F.col("type"),
        "artist_name": first_element("artists.name"),
        "track_ids": F.col("tracks.items.id"),
        "popularity": F.col("popularity"),
    }


def flatten_albums(documents: DataFrame, id_column: str = "id") -> DataFrame:
    """Flatten album documents into `album_id` and the `album_columns`."""
    columns = [column.alias(name) for name, column in album_columns().items()]
    return documents.select(F.col(id_column).alias("album_id"), *columns)


def album_tracks(albums: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode flattened albums into one row per track, replacing `track_ids` with `track_id`.

    `distinct` deduplicates the ids within each album's array, which avoids a shuffle.
    """
    track_id = F.explode(
        F.array_distinct("track_ids") if distinct else "track_ids"
    ).alias("track_id")
    return albums.select(
        *[track_id if name == "track_ids" else name for name in albums.columns]
    )


def join_track_details(album_track_rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add name, duration, track number and popularity from track documents to album-track rows.

    Track popularity replaces album popularity. Rows without a matching track document are dropped.
    """
    track_attributes = tracks.select(
        F.col("id").alias("track_id"),
        F.col("name").alias("track_name"),
        millis_to_seconds("duration_ms").alias("duration_seconds"),
        "popularity",
        "track_number",
    )
    return skew_join(album_track_rows.drop("popularity"), track_attributes, "track_id")


def select_track_features(details: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the track feature columns in output order and add the album's `release_year`."""
    return details.select(
        *extra_cols,
        "track_id",
        "track_name",
        "artist_name",
        "album_name",
        "release_date",
        "duration_seconds",
        "popularity",
        "track_number",
        release_year("release_date").alias("release_year"),
    )


def playlist_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored playlist entry into one row of scalar columns."""
    return extract_entry_metadata(read_table(spark, data_dir, "playlist_entries"))
