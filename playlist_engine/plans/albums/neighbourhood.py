"""Shortest-path distances between albums connected by shared artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import is_non_empty
from playlist_engine.operators.graph.hops import hop_counts
from playlist_engine.session import materialize
from playlist_engine.sources.tables import get_latest_tracks, read_table


def find_most_playlisted_album(entries: DataFrame) -> DataFrame:
    """Return the `album_id` with the most playlist entries, as a DataFrame of at most one row."""
    albums = entries.select(F.col("item.album.id").alias("album_id")).filter(
        is_non_empty("album_id")
    )
    ranked = albums.groupBy("album_id").count().orderBy(F.desc("count"), "album_id")
    return ranked.limit(1).select("album_id")


def compute_album_distances(
    track_docs: DataFrame, start_albums: DataFrame
) -> DataFrame:
    """Return each album's minimum number of `hops` from a start album, or null if unreachable.

    The search runs on the bipartite album-artist graph, where two edges make one hop. An artist on
    many albums then needs one edge per album rather than one per pair of albums.
    """
    album_artists = materialize(
        get_latest_tracks(track_docs, album_id="album.id", artist_ids="artists.id")
        .filter(is_non_empty("album_id"))
        .select("album_id", F.explode_outer("artist_ids").alias("artist_id"))
        .distinct()
    )
    edges = album_artists.selectExpr(
        "'album:' || album_id AS src", "'artist:' || artist_id AS dst"
    )
    start_nodes = materialize(start_albums.selectExpr("'album:' || album_id"))
    return (
        hop_counts(edges.dropna(), start_nodes)
        .filter("node LIKE 'album:%'")
        .selectExpr(
            "substr(node, length('album:') + 1) AS album_id", "int(hops div 2) AS hops"
        )
        .unionByName(album_artists.select("album_id"), allowMissingColumns=True)
        .groupBy("album_id")
        .agg(F.min("hops").alias("hops"))
    )


def expand_catalog_by_hops(
    spark: SparkSession, data_dir: str, start_album: str | None = None
) -> DataFrame:
    """Compute album distances via shared artists from `start_album` (default: most playlisted)."""
    if start_album is None:
        start_albums = find_most_playlisted_album(
            read_table(spark, data_dir, "playlist_entries")
        )
    else:
        start_albums = spark.range(1).select(F.lit(start_album).alias("album_id"))
    return compute_album_distances(
        read_table(spark, data_dir, "track_docs"), start_albums
    )
