"""Deduplicate playlist entries and detect changes since the playlists were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.ordered import OrderedGroups
from playlist_engine.schemas import TRACK, select_fields, playlist_schema
from playlist_engine.session import materialize
from playlist_engine.sources.replies import (
    latest_per_resource,
    filter_by_endpoint,
    parse_valid_documents,
)
from playlist_engine.sources.tables import read_table


def dedupe_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry for each playlist and track, and renumber positions from 0.

    Entries with a null `item` are dropped. Local files have no track ID, so they are never treated
    as duplicates.
    """
    local_file_key = F.when(F.isnull("item.id"), F.col("entry_id")).alias("local_file")
    first_entries = (
        entries.filter("item IS NOT NULL")
        .groupBy("playlist_id", F.col("item.id").alias("track_id"), local_file_key)
        .agg(
            F.min(F.struct("entry_pos", "entry_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("playlist_id", "track_id", "first.*", "copies")
    )
    ordered = OrderedGroups.of(
        first_entries, ["playlist_id"], ["entry_pos", "entry_id"]
    )
    numbered = ordered.position("new_pos").rows
    new_pos = F.col("new_pos").cast("int")
    return numbered.select("entry_id", "playlist_id", "track_id", new_pos, "copies")


def diff_playlist_tracks(entries: DataFrame, replies: DataFrame) -> DataFrame:
    """Return tracks whose entry count differs between a stored playlist and its latest valid reply.

    Only playlists whose reply has an `items` array are compared, so a failed fetch never marks
    tracks as removed.
    """
    documents = parse_valid_documents(
        filter_by_endpoint(replies, "playlists"),
        playlist_schema(select_fields(TRACK, "id")),
    )
    fetched = materialize(
        latest_per_resource(documents)
        .filter("doc.items IS NOT NULL")
        .selectExpr("resource_id AS playlist_id", "doc.items.item.id AS track_ids")
    )
    stored = entries.selectExpr("playlist_id", "item.id AS track_id", "false AS is_new")
    old_tracks = skew_join(
        stored, fetched.select("playlist_id"), "playlist_id", "left_semi"
    )
    new_tracks = fetched.selectExpr(
        "playlist_id", "explode(track_ids) AS track_id", "true AS is_new"
    )
    change_type = (
        F.when(F.col("old_count") == 0, "added")
        .when(F.col("new_count") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        old_tracks.unionByName(new_tracks)
        .filter("track_id IS NOT NULL")
        .groupBy("playlist_id", "track_id")
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        .filter("old_count <> new_count")
        .withColumn("change", change_type)
    )


def dedupe_playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null items and duplicate tracks from stored playlists."""
    return dedupe_entries(read_table(spark, data_dir, "playlist_entries"))


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks added to and removed from playlists since they were stored."""
    entries = read_table(spark, data_dir, "playlist_entries")
    return diff_playlist_tracks(entries, read_table(spark, data_dir, "api_responses"))
