"""Expand each playlist's albums into tracks, processing all playlists in one batch.

Each playlist-album pair fans out only to that album's tracks, so the work is linear in the number
of entries. Popular albums are hot keys in these pairs, hence the skew-aware joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import distinct_ids, size_or_zero
from playlist_engine.operators.groups import top_k
from playlist_engine.operators.joins import skew_join
from playlist_engine.plans.catalog.flatten import album_tracks
from playlist_engine.plans.catalog.stored import (
    get_stored_albums,
    get_stored_track_features,
)
from playlist_engine.plans.playlists.holdings import (
    group_playlist_tracks_by_album,
    get_playlist_albums,
)
from playlist_engine.session import materialize
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)


def longest_albums_per_playlist(
    entries: DataFrame, album_docs: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k albums referenced by each playlist, ranked by distinct track count."""
    albums = get_latest_albums(
        album_docs,
        album_name="name",
        slots=size_or_zero("tracks.items"),
        track_count=size_or_zero(distinct_ids("tracks.items.id")),
    ).filter("slots > 0")
    playlist_albums = skew_join(get_playlist_albums(entries), albums, "album_id")
    top_albums = top_k(
        playlist_albums, ["playlist_id"], [F.desc("track_count"), "album_id"], k
    )
    return top_albums.select(
        "playlist_id", "place", "album_id", "album_name", "track_count"
    )


def compute_album_coverage(entries: DataFrame, album_docs: DataFrame) -> DataFrame:
    """For each playlist-album pair, compute the fraction of the album's tracks in the playlist."""
    albums = get_latest_albums(album_docs, track_ids=distinct_ids("tracks.items.id"))
    playlist_tracks = entries.selectExpr(
        "playlist_id", "item.album.id AS album_id", "item.id AS track_id"
    )
    is_on_album = F.array_contains("track_ids", F.col("track_id"))
    return (
        skew_join(
            playlist_tracks.distinct(),
            albums.filter("array_size(track_ids) > 0"),
            "album_id",
        )
        .groupBy(
            "playlist_id", "album_id", size_or_zero("track_ids").alias("album_tracks")
        )
        .agg(F.count_if(is_on_album).alias("held_tracks"))
        .withColumn("coverage", F.expr("held_tracks / album_tracks"))
    )


def features_per_playlist(
    entries: DataFrame, album_docs: DataFrame, track_docs: DataFrame
) -> DataFrame:
    """Return features for all tracks on each playlist's albums, with an `in_playlist` flag."""
    features = materialize(get_stored_track_features(album_docs, track_docs))
    in_playlist = F.array_contains("held_ids", F.col("track_id")).alias("in_playlist")
    expanded = skew_join(
        group_playlist_tracks_by_album(entries, features), features, "album_id"
    )
    return expanded.select("playlist_id", *features.columns, in_playlist)


def album_suggestions(
    entries: DataFrame, album_docs: DataFrame, track_docs: DataFrame, k: int = 10
) -> DataFrame:
    """Return the k most popular tracks from each playlist's albums that are not in the playlist.

    Intermediate steps use `rank` as a surrogate key; track ID, name and popularity are joined back
    at the end. Candidates are pruned by the playlist's rank cutoff to limit the exploded rows.
    """
    tracks = _rank_tracks(
        get_latest_tracks(track_docs, "popularity", track_name="name")
    )
    track_listings = album_tracks(
        get_stored_albums(album_docs, "track_ids"), distinct=True
    )
    ranked_listings = materialize(
        skew_join(track_listings, tracks.select("track_id", "rank"), "track_id")
    )
    missing = materialize(_top_missing_tracks_by_album(entries, ranked_listings, k))
    candidates = (
        skew_join(missing, _compute_rank_cutoffs(missing, k), "playlist_id")
        .filter("cutoff IS NULL OR best <= cutoff")
        .withColumn("rank", F.explode("offers"))
        .filter("cutoff IS NULL OR rank <= cutoff")
        .groupBy("playlist_id", "rank")
        .agg(F.min("album_id").alias("album_id"))
    )
    top_candidates = top_k(candidates, ["playlist_id"], ["rank"], k)
    return skew_join(top_candidates, tracks, "rank").select(
        "playlist_id", "place", "track_id", "track_name", "album_id", "popularity"
    )


def _rank_tracks(tracks: DataFrame) -> DataFrame:
    """Assign each track a unique `rank`, most popular first. Ranks may have gaps."""
    # Materialize first: a global sort reads its input twice, once to sample partition boundaries.
    ordered = materialize(tracks).orderBy(F.desc_nulls_last("popularity"), "track_id")
    return materialize(ordered.withColumn("rank", F.monotonically_increasing_id()))


def _top_missing_tracks_by_album(
    entries: DataFrame, ranked_listings: DataFrame, k: int
) -> DataFrame:
    """Return the top k missing track ranks (`offers`) and the `best` one per playlist and album."""
    albums = ranked_listings.groupBy("album_id").agg(
        F.expr("sort_array(collect_list(rank)) AS offers")
    )
    return (
        skew_join(
            group_playlist_tracks_by_album(entries, ranked_listings, "rank"),
            albums,
            "album_id",
        )
        .filter("array_size(held_ids) < array_size(offers)")
        .withColumn("offers", F.slice(F.array_except("offers", "held_ids"), 1, k))
        .selectExpr("playlist_id", "album_id", "offers", "get(offers, 0) AS best")
    )


def _compute_rank_cutoffs(missing: DataFrame, k: int) -> DataFrame:
    """Compute an upper bound (`cutoff`) on the ranks of each playlist's top k missing tracks.

    The cutoff is the kth best distinct rank among the k albums with the best candidates, or null
    if they have fewer than k. If those albums share tracks, more than k tracks may pass the cutoff.
    """
    top_albums = top_k(missing, ["playlist_id"], ["best"], k)
    sorted_ranks_sql = "sort_array(array_distinct(flatten(collect_list(offers))))"
    return top_albums.groupBy("playlist_id").agg(
        F.expr(f"get({sorted_ranks_sql}, {k - 1}) AS cutoff")
    )


def top_albums_per_playlist(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find the albums with the most tracks among those referenced by each stored playlist."""
    entries = read_table(spark, data_dir, "playlist_entries")
    return longest_albums_per_playlist(
        entries, read_table(spark, data_dir, "album_docs"), k
    )


def playlist_album_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute album coverage per playlist to distinguish full albums from individual tracks."""
    entries = read_table(spark, data_dir, "playlist_entries")
    return compute_album_coverage(entries, read_table(spark, data_dir, "album_docs"))


def track_features_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a track catalog for each stored playlist."""
    return features_per_playlist(
        read_table(spark, data_dir, "playlist_entries"),
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
    )


def suggest_album_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest popular tracks from the albums that each playlist already references."""
    return album_suggestions(
        read_table(spark, data_dir, "playlist_entries"),
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
        k,
    )
