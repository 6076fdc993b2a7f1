"""Recommend tracks for playlists using popularity rankings (charts) built from all playlists.

There is one chart per album and one per group of similar playlists. Each playlist has a weight for
the charts of its albums and groups, and a candidate's score is its maximum weighted score across
them. If a playlist already contains n tracks from a chart, that chart's top k candidates are within
its first n + k entries, so the cost is linear and the top-k result is still exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.learning.features import is_held_out
from playlist_engine.operators.groups import top_k
from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.minhash import band_keys
from playlist_engine.operators.ordered import OrderedGroups
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize, materialize_measured, choose_task_count
from playlist_engine.sources.tables import read_table

HOLDOUT_MODULUS = 10

# MinHashes per LSH band. Playlists that match on a band form a taste group; size 0 matches all.
TASTE_BANDS = (0, 2, 2, 4, 4, 4, 4)
TASTE_WEIGHT = 2.0

# Smoothing terms added to a chart's size to down-weight charts with little support.
ALBUM_PRIOR, TASTE_PRIOR = 5, 1

OFFERS_PER_TASK = 500_000

_PAIR_KEYS = ["playlist_id", "track_id"]


def recommend(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Recommend k new tracks per playlist.

    `pairs` must contain distinct (`playlist_id`, `track_id`) pairs with an `album_id` column.
    """
    by_album = _build_album_charts(pairs)
    by_taste = _build_taste_charts(pairs)
    charts, weights = (
        left.unionByName(right) for left, right in zip(by_album, by_taste)
    )
    return select_top_candidates(charts, weights, pairs, k)


def recommend_most_popular(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top k tracks by playlist count that each playlist does not already contain."""
    members = pairs.withColumn("chart", F.lit(0))
    counts = members.groupBy("playlist_id", "chart").agg(F.count("*").alias("own"))
    return select_top_candidates(
        _count_chart_tracks(members), counts.withColumn("weight", F.lit(1.0)), pairs, k
    )


def select_top_candidates(
    charts: DataFrame, weights: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    """Return each playlist's top k new tracks, scored by `weight` times the chart's `playlists`.

    In `weights`, `own` is an upper bound on how many tracks of the `chart` the playlist already
    has, so each row joins only to the pages covering the first `own` + k ranks. Page size grows
    with rank, so about sqrt(`own` + k) pages are enough.

    Spark sizes tasks by their input, but the join produces far more candidates than input rows.
    Candidates are therefore repartitioned according to their estimated count before aggregation.
    """
    weights, metrics = materialize_measured(weights, offers=F.sum(F.col("own") + k))
    num_partitions = choose_task_count(
        pairs.sparkSession, metrics["offers"] or 0, OFFERS_PER_TASK
    )
    sortable = charts.withColumn("falling", -F.col("playlists"))
    ranked = (
        OrderedGroups.of(sortable, ["chart"], ["falling", "track_id"])
        .position("rank")
        .rows
    )
    pages = ranked.withColumn("page", F.floor(F.sqrt("rank")))
    required_pages = weights.selectExpr(
        "*", f"explode(sequence(0L, floor(sqrt(own + {k} - 1)))) AS page"
    )
    candidates = (
        skew_join(required_pages, pages, ["chart", "page"])
        .filter(f"rank < own + {k}")
        .selectExpr(*_PAIR_KEYS, "weight * playlists AS score")
        .repartition(num_partitions, *_PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(pairs, _PAIR_KEYS, "left_anti")
    )
    top_candidates = top_k(
        candidates, ["playlist_id"], [F.desc("score"), "track_id"], k
    )
    return top_candidates.select("playlist_id", "place", "track_id", "score")


def _count_chart_tracks(members: DataFrame) -> DataFrame:
    return members.groupBy("chart", "track_id").agg(F.count("*").alias("playlists"))


def _build_album_charts(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return album charts and weights based on each playlist's share of the album's pairs.

    If playlists disagree on a track's album, the maximum album id is used for all of them.
    """
    by_track = pairs.filter("album_id <> ''").groupBy("track_id")
    track_charts = by_track.agg(F.xxhash64(F.max("album_id")).alias("chart"))
    members = materialize(
        skew_join(pairs.select(*_PAIR_KEYS), track_charts, "track_id")
    )
    counts = members.groupBy("playlist_id", "chart").agg(F.count("*").alias("own"))
    totals = members.groupBy("chart").agg(F.count("*").alias("total"))
    weights = skew_join(counts, totals, "chart").selectExpr(
        "playlist_id", "chart", "own", f"own / (total + {ALBUM_PRIOR}) AS weight"
    )
    return _count_chart_tracks(members), weights


def _build_taste_charts(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return charts and weights for groups of similar playlists found by MinHash LSH.

    A track is scored by the fraction of the group's playlists that contain it.
    """
    buckets = (
        pairs.groupBy("playlist_id")
        .agg(
            F.count("*").alias("own"),
            band_keys("track_id", TASTE_BANDS).alias("charts"),
        )
        .select("playlist_id", "own", F.explode("charts").alias("chart"))
    )
    bucket_sizes = buckets.groupBy("chart").count().filter("count > 1")
    weight = (TASTE_WEIGHT / (F.col("count") + TASTE_PRIOR)).alias("weight")
    weights = materialize(
        skew_join(buckets, bucket_sizes, "chart").select(
            "playlist_id", "chart", "own", weight
        )
    )
    return _count_chart_tracks(skew_join(pairs, weights, "playlist_id")), weights


def split_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct (`playlist_id`, `track_id`) pairs, with about 10% flagged `is_held_out`."""
    return materialize(
        entries.filter("item.id IS NOT NULL")
        .groupBy("playlist_id", F.col("item.id").alias("track_id"))
        .agg(
            is_held_out(F.min("entry_id"), HOLDOUT_MODULUS).alias("is_held_out"),
            F.max("item.album.id").alias("album_id"),
        )
    )


def recommend_and_evaluate(entries: DataFrame, k: int = 10) -> DataFrame:
    """Generate recommendations from 90% of the pairs and log hit counts on the held-out 10%."""
    pairs = split_pairs(entries)
    training = pairs.filter("NOT is_held_out").drop("is_held_out")
    recommendations = materialize(recommend(training, k))
    metrics = (
        pairs.filter("is_held_out")
        .join(recommendations.select(*_PAIR_KEYS, "score"), _PAIR_KEYS, "left")
        .join(
            recommend_most_popular(training, k).select(*_PAIR_KEYS, "place"),
            _PAIR_KEYS,
            "left",
        )
        .agg(
            F.count("*").alias("held_out_pairs"),
            F.count("score").alias("hits"),
            F.count("place").alias("most_playlisted_hits"),
        )
    )
    log_metrics("recommendations", metrics.first().asDict())
    return recommendations


def recommend_playlist_tracks(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend additional tracks for each playlist based on all playlists."""
    return recommend_and_evaluate(read_table(spark, data_dir, "playlist_entries"), k)
