"""Extract the distinct tracks and albums in each playlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.joins import skew_join
from playlist_engine.session import materialize_and_count

FEW_ALBUMS = 8


def get_playlist_tracks(entries: DataFrame) -> DataFrame:
    """Return the distinct pairs of `playlist_id` and non-null `track_id`."""
    return _select_playlist_pairs(entries, "item.id", "track_id").distinct()


def get_playlist_albums(entries: DataFrame) -> DataFrame:
    """Return the distinct pairs of `playlist_id` and non-null `album_id`."""
    return _select_playlist_pairs(entries, "item.album.id", "album_id").distinct()


def group_playlist_tracks_by_album(
    entries: DataFrame, track_listings: DataFrame, key: str = "track_id"
) -> DataFrame:
    """Return each playlist-album pair with `held_ids`, the album's tracks that are in the playlist.

    Aggregating per album avoids shuffling the track-level expansion, which has ten times as many
    rows. A track counts toward every album that lists it, so playlist tracks are joined to
    `track_listings`. Tracks that appear on many albums would cause excessive fan-out, so these hot
    keys are joined through the playlist's albums instead.

    `held_ids` contains values of `key`, a non-null track identifier column in `track_listings`.
    """
    track_listings = track_listings.select(
        *dict.fromkeys(["album_id", "track_id", key])
    )
    playlist_tracks = _select_playlist_pairs(entries, "item.id", "track_id")
    hot_keys, hot_key_count = materialize_and_count(
        track_listings.groupBy(key).count().filter(F.col("count") > FEW_ALBUMS)
    )
    if hot_key_count:
        regular_listings = skew_join(track_listings, hot_keys, key, "left_anti")
        hot_listings = skew_join(track_listings, hot_keys, key, "left_semi")
        candidates = skew_join(get_playlist_albums(entries), hot_listings, "album_id")
        matches = skew_join(playlist_tracks, regular_listings, "track_id").unionByName(
            candidates.join(playlist_tracks.distinct(), ["playlist_id", "track_id"])
        )
    else:
        matches = skew_join(playlist_tracks, track_listings, "track_id")
    return (
        matches.unionByName(
            _select_playlist_pairs(entries, "item.album.id", "album_id"),
            allowMissingColumns=True,
        )
        .groupBy("playlist_id", "album_id")
        .agg(
            F.expr(f"collect_set({key}) AS held_ids"),
            F.expr(f"any({key} IS NULL) AS named"),
        )
        .filter("named")
        .drop("named")
    )


def _select_playlist_pairs(entries: DataFrame, field: str, alias: str) -> DataFrame:
    return entries.selectExpr("playlist_id", f"{field} AS {alias}").filter(
        f"{alias} IS NOT NULL"
    )
