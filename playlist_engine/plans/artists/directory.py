"""Artist tables derived from track credits, since no artist documents are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import distinct_ids
from playlist_engine.operators.groups import top_k
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.store import write_table
from playlist_engine.sources.tables import get_latest_tracks, read_table


def build_artist_directory(track_docs: DataFrame) -> DataFrame:
    """Return one row per artist id ever credited, with its latest non-null name."""
    credits = track_docs.select(
        "id",
        "fetched_at",
        "doc_id",
        F.posexplode("artists").alias("credit_pos", "artist"),
    ).filter("artist.id IS NOT NULL")
    recency = F.struct("fetched_at", "doc_id", -F.col("credit_pos"))
    return credits.groupBy(F.col("artist.id").alias("artist_id")).agg(
        F.max_by("artist.name", F.when(F.isnotnull("artist.name"), recency)).alias(
            "artist_name"
        ),
        F.count_distinct("artist.name").alias("name_count"),
        F.count_distinct("id").alias("tracks"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def top_tracks_per_artist(track_docs: DataFrame, k: int = 10) -> DataFrame:
    """Return each artist's k most popular current tracks, as lead or featured artist."""
    tracks = get_latest_tracks(
        track_docs,
        "popularity",
        track_name="name",
        album_id="album.id",
        artist_ids="artists.id",
    ).filter("popularity IS NOT NULL")
    credits = tracks.withColumn("artist_id", F.explode(distinct_ids("artist_ids")))
    top_tracks = top_k(credits, ["artist_id"], [F.desc("popularity"), "track_id"], k)
    return top_tracks.select(
        "artist_id", "place", "track_id", "track_name", "album_id", "popularity"
    )


def build_artist_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of artists with their latest names."""
    artists = build_artist_directory(read_table(spark, data_dir, "track_docs"))
    return write_table(artists, resolve_output_folder(spark, output_dir, "artists"))


def artist_top_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each artist's most popular tracks."""
    return top_tracks_per_artist(read_table(spark, data_dir, "track_docs"), k)
