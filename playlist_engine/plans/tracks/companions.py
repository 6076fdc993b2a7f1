"""Find tracks that frequently co-occur in playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlist_engine.operators.cooccurrence import top_cooccurring_items
from playlist_engine.plans.playlists.holdings import get_playlist_tracks
from playlist_engine.session import materialize
from playlist_engine.sources.tables import read_table


def find_cooccurring_tracks(
    entries: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each track's top k co-occurring tracks. `confidence` is the share of its playlists."""
    return top_cooccurring_items(
        materialize(get_playlist_tracks(entries)), k, min_shared
    ).selectExpr(
        "item AS track_id",
        "place",
        "other AS other_track_id",
        "shared AS shared_playlists",
        "shared / baskets AS confidence",
    )


def track_cooccurrence(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each track, find the tracks that most often appear in the same playlist."""
    return find_cooccurring_tracks(read_table(spark, data_dir, "playlist_entries"), k)
