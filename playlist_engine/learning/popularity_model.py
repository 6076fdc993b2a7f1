"""Estimate a track's popularity from album, artist and track features."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import first_element, size_or_zero
from playlist_engine.learning.features import feature_vector, is_held_out, log_scale
from playlist_engine.operators.joins import skew_join
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize, materialize_measured
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0
TEST_SPLIT_MODULUS = 5


def estimate_popularity(track_docs: DataFrame, album_docs: DataFrame) -> DataFrame:
    """Predict the popularity of every current track with ridge regression.

    Test track scores are never used for training or as features.
    """
    tracks = get_latest_tracks(
        track_docs,
        "popularity",
        "duration_ms",
        "track_number",
        is_test=is_held_out("doc_id", TEST_SPLIT_MODULUS),
        album_id="album.id",
        total_tracks="album.total_tracks",
        artist_id=first_element("artists.id"),
        artist_count=size_or_zero("artists"),
    ).withColumn("label", F.when(~F.col("is_test"), _valid_score()))
    tracks, train_stats = materialize_measured(
        tracks, rows=F.count("label"), mean=F.avg("label")
    )

    if train_stats["rows"]:
        global_mean = train_stats["mean"]
        examples = materialize(_build_examples(tracks, album_docs, global_mean))
        regression = LinearRegression(solver="normal", regParam=0.01)
        scored = regression.fit(examples.filter("label IS NOT NULL")).transform(
            examples
        )
    else:
        global_mean = (LOWEST_SCORE + HIGHEST_SCORE) / 2
        scored = tracks.withColumn("prediction", F.lit(global_mean))

    def compute_test_rmse(prediction: Column) -> Column:
        return F.sqrt(
            F.avg(F.when(F.col("is_test"), (_valid_score() - prediction) ** 2))
        )

    clipped = F.least(
        F.greatest("prediction", F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )
    predictions, test_metrics = materialize_measured(
        scored.select(
            "track_id", "is_test", "popularity", clipped.alias("predicted_popularity")
        ),
        test_rmse=compute_test_rmse(F.col("predicted_popularity")),
        training_mean_rmse=compute_test_rmse(F.lit(global_mean)),
    )
    log_metrics(
        "popularity model", {"training_tracks": train_stats["rows"], **test_metrics}
    )
    return predictions


def _valid_score() -> Column:
    return F.when(
        F.col("popularity").between(LOWEST_SCORE, HIGHEST_SCORE), F.col("popularity")
    )


def _build_examples(
    tracks: DataFrame, album_docs: DataFrame, global_mean: float
) -> DataFrame:
    albums = get_latest_albums(album_docs, album_score=_valid_score())
    enriched = skew_join(tracks, albums, "album_id", "left")
    enriched = _add_target_encoding(
        enriched, tracks, "artist_id", "artist_peers", F.lit(global_mean)
    )
    album_prior = F.coalesce("album_score", "artist_peers")
    enriched = _add_target_encoding(
        enriched, tracks, "album_id", "album_peers", album_prior
    )
    features = feature_vector(
        F.coalesce("album_score", "album_peers"),
        F.isnull("album_score"),
        "album_peers",
        "artist_peers",
        F.col("track_number") == 1,
        *map(
            log_scale, ["track_number", "total_tracks", "duration_ms", "artist_count"]
        ),
    )
    return enriched.select("track_id", "is_test", "popularity", "label", features)


def _add_target_encoding(
    df: DataFrame, tracks: DataFrame, key: str, output_col: str, prior: Column
) -> DataFrame:
    """Add a leave-one-out target encoding of `key`, smoothed with `prior` as one observation."""
    stats = tracks.groupBy(key).agg(
        F.sum("label").alias("_sum"), F.count("label").alias("_count")
    )
    loo_sum = F.expr("coalesce(_sum, 0) - coalesce(label, 0)")
    loo_count = F.expr("coalesce(_count, 0) - IF(label IS NULL, 0, 1)")
    encoding = F.when(F.isnull(key), prior).otherwise(
        (loo_sum + prior) / (loo_count + 1)
    )
    return (
        skew_join(df, stats, key, "left")
        .withColumn(output_col, encoding)
        .drop("_sum", "_count")
    )


def predict_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the popularity of every track, including those that have no score."""
    return estimate_popularity(
        read_table(spark, data_dir, "track_docs"),
        read_table(spark, data_dir, "album_docs"),
    )
