"""Classify releases as albums, singles or compilations. Only track documents carry the label."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import first_element, size_or_zero
from playlist_engine.learning.features import feature_vector, is_held_out
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize_measured
from playlist_engine.sources.tables import (
    get_latest_albums,
    get_latest_tracks,
    read_table,
)

# Sorted alphabetically; this order breaks ties between equally frequent types.
ALBUM_TYPES = ["album", "compilation", "single"]
TEST_SPLIT_MODULUS = 5


def classify_albums(album_docs: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Return each current album's decision tree prediction and the known type from its tracks."""
    examples, train_metrics = materialize_measured(
        _build_examples(album_docs, track_docs), training_albums=F.count("label")
    )
    if train_metrics["training_albums"]:
        classifier = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=3, seed=0)
        scored = classifier.fit(examples.filter("label IS NOT NULL")).transform(
            examples
        )
    else:
        scored = examples.withColumn("prediction", F.lit(0))
    predicted = F.get(F.lit(ALBUM_TYPES), F.col("prediction").cast("int")).alias(
        "predicted_type"
    )
    predictions, test_metrics = materialize_measured(
        scored.select("album_id", "is_test", "known_type", predicted),
        test_albums=F.expr("count(IF(is_test, known_type, NULL))"),
        test_accuracy=F.expr(
            "avg(IF(is_test, CAST(known_type = predicted_type AS INT), NULL))"
        ),
    )
    log_metrics("album type model", {**train_metrics, **test_metrics})
    return predictions


def _build_examples(album_docs: DataFrame, track_docs: DataFrame) -> DataFrame:
    tracks = get_latest_tracks(
        track_docs,
        "track_number",
        album_id="album.id",
        album_type=F.lower("album.album_type"),
        total_tracks="album.total_tracks",
        artist=F.xxhash64(first_element("artists.id")),
    )
    track_stats = tracks.groupBy("album_id").agg(
        F.array(
            *[F.count_if(F.col("album_type") == name) for name in ALBUM_TYPES]
        ).alias("votes"),
        F.count("*").alias("known_tracks"),
        F.max("total_tracks").alias("declared_tracks"),
        F.max("track_number").alias("last_number"),
        (F.min("artist") != F.max("artist")).alias("has_several_leads"),
    )
    albums = get_latest_albums(
        album_docs,
        is_test=is_held_out("doc_id", TEST_SPLIT_MODULUS),
        listed_tracks=size_or_zero("tracks.items"),
        by_various=F.lower(first_element("artists.name")).startswith("various"),
    )
    mode_idx = F.expr(
        "IF(array_max(votes) > 0, array_position(votes, array_max(votes)) - 1, NULL)"
    )
    label = F.when(~F.col("is_test"), mode_idx.cast("double"))
    # Declare the classes explicitly because a small training set may not contain all of them.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": ALBUM_TYPES}}
    count_cols = ["listed_tracks", "known_tracks", "declared_tracks", "last_number"]
    artist_cols = ["by_various", "has_several_leads"]
    return albums.join(track_stats, "album_id", "left").select(
        "album_id",
        "is_test",
        F.get(F.lit(ALBUM_TYPES), mode_idx.cast("int")).alias("known_type"),
        label.alias("label", metadata=label_metadata),
        feature_vector(*count_cols, F.greatest(*count_cols), *artist_cols, missing=-1),
    )


def classify_album_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict for each album document whether it is an album, a single or a compilation."""
    return classify_albums(
        read_table(spark, data_dir, "album_docs"),
        read_table(spark, data_dir, "track_docs"),
    )
