"""Summary statistics for playlists and curators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.functions.fields import argmax, first_element, total_seconds
from playlist_engine.sources.tables import read_table


def profile_playlists(entries: DataFrame) -> DataFrame:
    """Compute each playlist's counts, duration, popularity and release year range in one scan."""
    entry_artists = entries.select(
        "playlist_id",
        F.isnull("item").alias("is_dead"),
        F.col("item.id").alias("track_id"),
        F.col("item.album.id").alias("album_id"),
        "item.duration_ms",
        "item.popularity",
        release_year("item.album.release_date").alias("year"),
        F.col("item.artists.id").alias("artist_ids"),
    ).select("*", F.posexplode_outer("artist_ids").alias("credit_pos", "artist_id"))
    # Entries are exploded by artist, so entry-level metrics use only each entry's first row.
    is_first_row = F.coalesce("credit_pos", F.lit(0)) == 0

    def count_distinct_non_empty(col_name: str) -> Column:
        return F.count_distinct(F.nullif(col_name, F.lit("")))

    return entry_artists.groupBy("playlist_id").agg(
        F.count_if(is_first_row & ~F.col("is_dead")).alias("entries"),
        F.count_if("is_dead").alias("dead_entries"),
        count_distinct_non_empty("track_id").alias("tracks"),
        count_distinct_non_empty("album_id").alias("albums"),
        count_distinct_non_empty("artist_id").alias("artists"),
        total_seconds(F.when(is_first_row, F.col("duration_ms"))).alias(
            "total_seconds"
        ),
        F.avg(F.when(is_first_row, F.col("popularity"))).alias("avg_popularity"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def profile_curators(entries: DataFrame) -> DataFrame:
    """Compute each curator's entry and playlist counts, average popularity and top artist."""
    additions = entries.filter("item IS NOT NULL AND added_by IS NOT NULL").select(
        F.col("added_by").alias("curator_id"),
        "playlist_id",
        "item.popularity",
        first_element("item.artists.id").alias("artist_id"),
    )
    totals = additions.groupBy("curator_id").agg(
        F.count("*").alias("entries"),
        F.count_distinct("playlist_id").alias("playlists"),
        F.avg("popularity").alias("avg_popularity"),
    )
    top_artists = (
        additions.filter("artist_id IS NOT NULL")
        .groupBy("curator_id", "artist_id")
        .count()
        .groupBy("curator_id")
        .agg(
            argmax("artist_id", "count").alias("top_artist_id"),
            F.max("count").alias("most"),
        )
    )
    return totals.join(top_artists, "curator_id", "left").select(
        *totals.columns, "top_artist_id", F.expr("most / entries AS top_artist_share")
    )


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every stored playlist."""
    return profile_playlists(read_table(spark, data_dir, "playlist_entries"))


def curator_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each curator's additions across all playlists."""
    return profile_curators(read_table(spark, data_dir, "playlist_entries"))
