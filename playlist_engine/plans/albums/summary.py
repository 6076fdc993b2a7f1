"""Aggregate track statistics per album."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import (
    argmax,
    distinct_ids,
    millis_to_seconds,
    total_seconds,
)
from playlist_engine.operators.joins import skew_join
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)


def summarize_albums(album_docs: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Return one summary row per current album, including albums with no matching tracks.

    The exact median is safe at any scale because each group is bounded by one album's track list.
    """
    group_cols = ["album_id", "album_name", "album_popularity"]
    album_tracks = get_latest_albums(
        album_docs,
        album_name="name",
        album_popularity="popularity",
        track_ids="tracks.items.id",
    ).select(*group_cols, F.explode_outer(distinct_ids("track_ids")).alias("track_id"))
    tracks = get_latest_tracks(
        track_docs, "duration_ms", "popularity", found=F.lit(True)
    )
    return (
        skew_join(album_tracks, tracks, "track_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("found").alias("found_tracks"),
            total_seconds("duration_ms").alias("total_seconds"),
            millis_to_seconds(F.median("duration_ms")).alias("median_seconds"),
            F.avg("popularity").alias("avg_track_popularity"),
            argmax("track_id", "popularity").alias("top_track_id"),
        )
    )


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's total and median track duration, mean popularity and top track."""
    return summarize_albums(
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
    )
