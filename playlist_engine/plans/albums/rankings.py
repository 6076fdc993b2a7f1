"""Rank albums.

The three ranking functions accept any DataFrame with `album_id` and `album_name`. Given playlist
metadata, they aggregate over playlist entries; given album-track rows, over each album's tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.plans.catalog.build import (
    CatalogRun,
    load_archived_replies,
    read_requested_playlists,
)
from playlist_engine.plans.catalog.flatten import extract_entry_metadata
from playlist_engine.plans.catalog.stored import (
    get_playlisted_album_tracks,
    get_stored_albums,
)
from playlist_engine.sources.lookup import ReplySource
from playlist_engine.sources.tables import read_table


def rank_by_row_count(df: DataFrame) -> DataFrame:
    """Rank albums by row `count`, descending."""
    return _rank_albums(df, "count", F.count("*"))


def rank_by_popularity(df: DataFrame) -> DataFrame:
    """Rank albums by mean `popularity`, descending with nulls last."""
    return _rank_albums(df, "avg_popularity", F.avg("popularity"))


def top_by_track_count(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k albums by number of rows with a non-null `track_id`."""
    return _rank_albums(df, "track_count", F.count("track_id")).limit(k)


def find_longest_albums(
    playlist_ids: DataFrame,
    source: ReplySource,
    k: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the k albums with the most tracks among those referenced by the playlists."""
    run = CatalogRun(source, output_dir)
    return run.finish(top_by_track_count(run.album_tracks(playlist_ids), k)).rows


def _rank_albums(df: DataFrame, metric_name: str, metric: Column) -> DataFrame:
    """Rank albums by `metric`, breaking ties by id and name so order and top k are deterministic."""
    albums = df.groupBy("album_id", "album_name").agg(metric.alias(metric_name))
    return albums.orderBy(F.desc_nulls_last(metric_name), "album_id", "album_name")


def _load_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    album_docs = read_table(spark, data_dir, "album_docs")
    albums = get_stored_albums(album_docs, "album_name", "track_ids", "popularity")
    return get_playlisted_album_tracks(
        read_table(spark, data_dir, "playlist_entries"), albums
    )


def top_albums_by_track_count(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Find the requested playlists' top k albums by track count, using raw API replies."""
    playlist_ids = read_requested_playlists(spark, data_dir)
    source = load_archived_replies(spark, data_dir)
    return find_longest_albums(playlist_ids, source, k, output_dir)


def rank_albums_by_track_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playlisted albums by the number of tracks that they list."""
    return rank_by_row_count(_load_album_tracks(spark, data_dir))


def rank_albums_by_own_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playlisted albums by their album-level popularity score."""
    return rank_by_popularity(_load_album_tracks(spark, data_dir))


def rank_albums_by_playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank albums by the number of playlist entries that reference them."""
    return rank_by_row_count(
        extract_entry_metadata(read_table(spark, data_dir, "playlist_entries"))
    )


def avg_popularity_by_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank albums by the mean popularity of their playlist entries."""
    return rank_by_popularity(
        extract_entry_metadata(read_table(spark, data_dir, "playlist_entries"))
    )
