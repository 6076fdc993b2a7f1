"""Aggregate statistics over the track catalog and all playlist entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.functions.fields import millis_to_seconds
from playlist_engine.session import materialize_measured
from playlist_engine.sources.tables import get_latest_tracks, read_table

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Indexed by `grouping_id(release_year, album_type)`.
_GRAINS = ["year_type", "year", "type", "all"]


def trends_by_year(track_docs: DataFrame) -> DataFrame:
    """Aggregate counts, duration and popularity by release year and album type, with subtotals.

    `grain` distinguishes subtotal rows from groups whose year or type is null.
    """
    tracks = get_latest_tracks(
        track_docs,
        "duration_ms",
        "popularity",
        album_id="album.id",
        album_type=F.lower("album.album_type"),
        release_year=release_year("album.release_date"),
    )
    stats = tracks.cube("release_year", "album_type").agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("tracks"),
        F.count_distinct("album_id").alias("albums"),
        millis_to_seconds(F.avg("duration_ms")).alias("avg_duration_seconds"),
        F.avg("popularity").alias("avg_popularity"),
    )
    return stats.select("grain", *[name for name in stats.columns if name != "grain"])


def estimate_duration_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of entry duration by release decade, using bounded-size sketches."""
    year = release_year("item.album.release_date")
    estimates = F.percentile_approx(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        entries.filter("item.duration_ms IS NOT NULL")
        .select(
            (F.floor(year / 10) * 10).cast("int").alias("decade"), "item.duration_ms"
        )
        .groupBy("decade")
        .agg(
            F.count("*").alias("entries"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitter_tracks(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return tracks that account for at least `min_share` of all entries, with exact counts."""
    counts, metrics = materialize_measured(
        entries.filter("item.id IS NOT NULL")
        .groupBy(F.col("item.id").alias("track_id"))
        .agg(F.count("*").alias("entries")),
        total=F.sum("entries"),
    )
    return counts.filter(F.col("entries") / (metrics["total"] or 1) >= min_share)


def release_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog size, track duration and popularity by release year and album type."""
    return trends_by_year(read_table(spark, data_dir, "track_docs"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of playlist tracks by release decade."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "playlist_entries"))


def frequent_tracks(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the tracks that account for at least `min_share` of all playlist entries."""
    return find_heavy_hitter_tracks(
        read_table(spark, data_dir, "playlist_entries"), min_share
    )
