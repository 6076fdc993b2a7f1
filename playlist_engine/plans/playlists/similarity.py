"""Find duplicate and near-duplicate playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlist_engine.operators.set_similarity import find_similar_sets
from playlist_engine.plans.playlists.holdings import get_playlist_tracks
from playlist_engine.sources.tables import read_table


def find_similar_playlists(entries: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return playlist pairs whose track sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(get_playlist_tracks(entries), threshold)
    return pairs.toDF("playlist_a", "playlist_b", "shared_tracks", "jaccard")


def similar_playlists(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find duplicate and near-duplicate playlists by track overlap."""
    return find_similar_playlists(
        read_table(spark, data_dir, "playlist_entries"), threshold
    )
