"""Analyze the collaboration graph of artists credited on the same tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import distinct_ids, first_element
from playlist_engine.operators.graph.communities import modularity_communities
from playlist_engine.operators.graph.components import connected_components
from playlist_engine.operators.graph.pagerank import pagerank
from playlist_engine.operators.pairs import explode_pairs
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize
from playlist_engine.sources.tables import get_latest_tracks, read_table


def find_collaborations(track_docs: DataFrame) -> DataFrame:
    """Return the track count, album count and mean popularity for each co-credited artist pair."""
    tracks = get_latest_tracks(
        track_docs,
        "popularity",
        album_id="album.id",
        artist_ids=distinct_ids("artists.id"),
    )
    return (
        explode_pairs(tracks.drop("track_id"), "artist_ids", "artist_a", "artist_b")
        .groupBy("artist_a", "artist_b")
        .agg(
            F.count("*").alias("shared_tracks"),
            F.count_distinct("album_id").alias("shared_albums"),
            F.avg("popularity").alias("avg_popularity"),
        )
    )


def find_artist_components(track_docs: DataFrame) -> DataFrame:
    """Find the connected components of the artist collaboration graph.

    Linking a track's artists to just one of them yields the same components as linking all pairs.
    """
    lineups = _count_lineups(track_docs)
    edges = lineups.selectExpr(
        "get(artist_ids, 0) AS src", "explode(artist_ids) AS dst"
    )
    components = connected_components(_get_distinct_artists(lineups), edges)
    return components.toDF("artist_id", "component_id", "component_size")


def compute_artist_pagerank(track_docs: DataFrame) -> DataFrame:
    """Compute PageRank over lead-to-featured artist edges, within 1% of the converged values."""
    lineups = _count_lineups(track_docs)
    edges = (
        lineups.selectExpr("lead_id AS src", "explode(artist_ids) AS dst", "tracks")
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(F.sum("tracks").alias("weight"))
    )
    return pagerank(_get_distinct_artists(lineups), edges).toDF(
        "artist_id", "influence"
    )


def detect_artist_communities(track_docs: DataFrame) -> DataFrame:
    """Detect artist communities by modularity, weighting edges by shared track count."""
    lineups = _count_lineups(track_docs)
    edges = (
        explode_pairs(lineups.drop("lead_id"), "artist_ids", "src", "dst")
        .groupBy("src", "dst")
        .agg(F.sum("tracks").alias("weight"))
    )
    communities, modularity = modularity_communities(
        _get_distinct_artists(lineups), edges
    )
    log_metrics("artist communities", {"modularity": modularity})
    return communities.toDF("artist_id", "community_id", "community_size")


def _count_lineups(track_docs: DataFrame) -> DataFrame:
    """Count the current `tracks` for each distinct list of credited artists."""
    credits = get_latest_tracks(
        track_docs,
        lead_id=first_element("artists.id"),
        artist_ids=distinct_ids("artists.id"),
    )
    return materialize(
        credits.groupBy("lead_id", "artist_ids").agg(F.count("*").alias("tracks"))
    )


def _get_distinct_artists(lineups: DataFrame) -> DataFrame:
    return lineups.select(F.explode("artist_ids")).distinct()


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List collaborating artist pairs with their track count, album count and mean popularity."""
    return find_collaborations(read_table(spark, data_dir, "track_docs"))


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared tracks."""
    return find_artist_components(read_table(spark, data_dir, "track_docs"))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by how often influential artists feature them, using PageRank."""
    return compute_artist_pagerank(read_table(spark, data_dir, "track_docs"))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of artists who mostly collaborate with each other."""
    return detect_artist_communities(read_table(spark, data_dir, "track_docs"))
