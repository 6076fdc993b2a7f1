"""Entity resolution for track ids that refer to the same recording or song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import distinct_ids, first_element
from playlist_engine.functions.titles import (
    normalize_title,
    extract_version_note,
    normalize_base_title,
)
from playlist_engine.operators.graph.components import connected_components
from playlist_engine.operators.joins import add_group_id_and_size, skew_join
from playlist_engine.operators.ordered import OrderedGroups
from playlist_engine.session import materialize
from playlist_engine.sources.tables import get_latest_tracks, read_table


def find_duplicate_recordings(
    track_docs: DataFrame, tolerance_ms: int = 2000
) -> DataFrame:
    """Find clusters of tracks with the same title and lead artist and similar durations.

    Tracks are sorted by duration, and a new cluster starts wherever the gap to the previous track
    exceeds `tolerance_ms`. This finds transitive matches without an all-pairs comparison.
    """
    song_keys = ["artist_id", "title"]
    tracks = (
        get_latest_tracks(
            track_docs, "name", "duration_ms", artist_id=first_element("artists.id")
        )
        .filter("duration_ms > 0 AND artist_id IS NOT NULL")
        .select(
            "track_id",
            "artist_id",
            "duration_ms",
            normalize_title("name").alias("title"),
        )
        .filter("title <> ''")
    )
    clustered_tracks = (
        OrderedGroups.of(tracks, song_keys, ["duration_ms", "track_id"])
        .previous("shorter_ms", "duration_ms")
        .run_number("chain", F.col("duration_ms") - F.col("shorter_ms") > tolerance_ms)
        .rows.select("track_id", *song_keys, "chain")
    )
    return (
        add_group_id_and_size(
            materialize(clustered_tracks), "track_id", [*song_keys, "chain"]
        )
        .filter("group_size > 1")
        .selectExpr(
            "track_id", "group_id AS canonical_track_id", "group_size AS copies"
        )
    )


def assign_track_works(track_docs: DataFrame) -> DataFrame:
    """Assign every current track to a work: the song that it is a version of.

    Two tracks belong to the same work if their normalized base titles match and the lead artist
    of one is credited on the other. Duration is ignored. A track with no artists is matched by
    title alone if exactly one work has that title. `work_id` is the work's smallest track id and
    `versions` is its track count.
    """
    tracks = materialize(
        get_latest_tracks(
            track_docs, "name", artist_ids=distinct_ids("artists.id")
        ).select(
            "*",
            normalize_base_title("name").alias("title"),
            first_element("artist_ids").alias("artist_id"),
        )
    )
    keyed = materialize(
        _with_work_key(tracks).select("track_id", "name", "title", "work_key")
    )
    return add_group_id_and_size(keyed, "track_id", ["work_key"]).select(
        "track_id",
        F.col("name").alias("track_name"),
        F.col("group_id").alias("work_id"),
        F.col("title").alias("work_title"),
        extract_version_note("name").alias("version"),
        F.col("group_size").alias("versions"),
    )


def _with_work_key(tracks: DataFrame) -> DataFrame:
    """Add a `work_key` shared by all versions of a work. Unmatched tracks get a unique key."""
    songs = materialize(
        _cluster_songs(tracks.filter("title <> '' AND artist_id IS NOT NULL"))
    )
    unambiguous_titles = (
        songs.groupBy("title")
        .agg(F.min("work").alias("sole_work"), F.max("work").alias("last_work"))
        .filter("sole_work = last_work")
    )
    joined = skew_join(tracks, songs, ["title", "artist_id"], "left")
    joined = skew_join(joined, unambiguous_titles, "title", "left")
    work = F.coalesce("work", "sole_work")
    return joined.withColumn(
        "work_key", F.struct(work, F.when(work.isNull(), F.col("track_id")))
    )


def _cluster_songs(tracks: DataFrame) -> DataFrame:
    """Label each `title` and lead `artist_id` pair with its connected component as `work`."""
    # Titles never contain a newline, so it is a safe delimiter for the composite key.
    node_id = F.concat("title", F.lit("\n"), "artist_id")
    songs = tracks.select("title", "artist_id", node_id.alias("node")).distinct()
    candidate_edges = (
        tracks.select(
            node_id.alias("src"), "title", F.explode("artist_ids").alias("artist_id")
        )
        .select("src", node_id.alias("node"))
        .filter("src <> node")
    )
    edges = skew_join(candidate_edges, songs, "node").selectExpr("src", "node AS dst")
    works = connected_components(songs.select("node"), edges)
    return songs.join(works, "node").selectExpr(
        "title", "artist_id", "group_id AS work"
    )


def duplicate_recordings(
    spark: SparkSession, data_dir: str, tolerance_ms: int = 2000
) -> DataFrame:
    """Find recordings released under multiple track ids and assign each a canonical id."""
    return find_duplicate_recordings(
        read_table(spark, data_dir, "track_docs"), tolerance_ms
    )


def match_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the live, remastered and edited versions of each song."""
    return assign_track_works(read_table(spark, data_dir, "track_docs"))
