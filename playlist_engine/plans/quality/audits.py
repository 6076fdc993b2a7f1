"""Find inconsistencies between playlists, albums and tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import first_element, is_non_empty
from playlist_engine.operators.joins import skew_join
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)


def album_completeness(
    entries: DataFrame, album_docs: DataFrame, track_docs: DataFrame
) -> DataFrame:
    """For each album in a playlist, return the first reason its expansion loses tracks, if any.

    An album document lists only its first page of tracks. Truncation is detected by comparing
    that list with the album's `total_tracks` in the playlist entries.
    """
    declared_counts = (
        entries.filter(is_non_empty("item.album.id"))
        .groupBy(F.col("item.album.id").alias("album_id"))
        .agg(F.max("item.album.total_tracks").alias("declared_tracks"))
    )
    album_tracks = get_latest_albums(album_docs, track_ids="tracks.items.id").select(
        "album_id", F.posexplode_outer("track_ids").alias("slot", "track_id")
    )
    known_tracks = track_docs.selectExpr(
        "id AS track_id", "true AS is_known"
    ).distinct()
    listed_counts = (
        skew_join(album_tracks, known_tracks, "track_id", "left")
        .groupBy("album_id")
        .agg(
            F.count("slot").alias("listed_tracks"),
            (F.count("slot") - F.count("is_known")).alias("unresolved_tracks"),
        )
    )
    verdict = F.expr("""
        CASE
            WHEN listed_tracks IS NULL THEN 'no_album'
            WHEN listed_tracks = 0 THEN 'no_tracks'
            WHEN listed_tracks < declared_tracks THEN 'cut_short'
            WHEN unresolved_tracks > 0 THEN 'tracks_missing'
            ELSE 'complete'
        END""")
    return declared_counts.join(listed_counts, "album_id", "left").withColumn(
        "verdict", verdict
    )


def audit_embedded_track_drift(entries: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Count, per track and field, the embedded copies that differ from the latest track document.

    Identical copies are pre-aggregated, so each variant of a track is joined only once.
    """
    embedded_cols = _comparison_columns("item.")
    variants = (
        entries.filter("item.id IS NOT NULL")
        .groupBy(F.col("item.id").alias("track_id"), *embedded_cols.values())
        .agg(F.count("*").alias("copies"))
    )
    tracks = get_latest_tracks(
        track_docs, current=F.struct(*_comparison_columns("").values())
    )
    mismatch_counts = [
        F.expr(f"sum(copies) FILTER (WHERE NOT {name} <=> current.{name})").alias(name)
        for name in embedded_cols
    ]
    return (
        skew_join(variants, tracks, "track_id")
        .groupBy("track_id")
        .agg(F.sum("copies").alias("compared"), *mismatch_counts)
        .unpivot(
            ["track_id", "compared"], list(embedded_cols), "field_name", "differing"
        )
        .filter("differing > 0")
        .select("track_id", "field_name", "compared", "differing")
    )


def _comparison_columns(prefix: str) -> dict[str, Column]:
    fields = {
        "track_name": F.col(f"{prefix}name"),
        "duration_ms": F.col(f"{prefix}duration_ms"),
        "album_id": F.col(f"{prefix}album.id"),
        "album_name": F.col(f"{prefix}album.name"),
        "release_date": F.col(f"{prefix}album.release_date"),
        "main_artist_name": first_element(f"{prefix}artists.name"),
    }
    return {name: column.alias(name) for name, column in fields.items()}


def audit_album_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which albums referenced by playlists lose tracks during expansion, and why."""
    return album_completeness(
        read_table(spark, data_dir, "playlist_entries"),
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
    )


def audit_embedded_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the tracks embedded in playlists and the latest track documents."""
    entries = read_table(spark, data_dir, "playlist_entries")
    return audit_embedded_track_drift(
        entries, read_table(spark, data_dir, "track_docs")
    )
