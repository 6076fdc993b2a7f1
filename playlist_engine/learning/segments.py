"""Segment playlists by average track popularity, duration and release year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.functions.fields import millis_to_seconds
from playlist_engine.learning.features import feature_vector
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize_measured
from playlist_engine.sources.tables import read_table

FEATURE_COLUMNS = ("avg_popularity", "avg_seconds", "avg_year")


def segment_playlists(entries: DataFrame, k: int = 8) -> DataFrame:
    """Run k-means on standardized `FEATURE_COLUMNS`. `segment` is null if any feature is null."""
    features = entries.groupBy("playlist_id").agg(
        F.avg("item.popularity").alias("avg_popularity"),
        millis_to_seconds(F.avg("item.duration_ms")).alias("avg_seconds"),
        F.avg(release_year("item.album.release_date")).alias("avg_year"),
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)
    )
    feature_values = {
        name: F.when(is_complete, F.col(name)) for name in FEATURE_COLUMNS
    }
    playlists, stats = materialize_measured(
        features,
        **{f"{name}_mean": F.avg(value) for name, value in feature_values.items()},
        **{
            f"{name}_spread": F.stddev_pop(value)
            for name, value in feature_values.items()
        },
    )
    if any(stats[f"{name}_spread"] for name in FEATURE_COLUMNS):
        standardized = [
            (F.col(name) - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
            for name in FEATURE_COLUMNS
        ]
        vectors = playlists.select("*", feature_vector(*standardized))
        model = KMeans(k=k, seed=0, maxIter=30, tol=0.02, solver="row").fit(
            vectors.filter(is_complete)
        )
        segment = F.when(is_complete, F.col("prediction")).alias("segment")
        segmented = model.transform(vectors).select(*playlists.columns, segment)
    else:
        # K-means needs at least two distinct points.
        segmented = playlists.withColumn("segment", F.when(is_complete, 0))
    summary = describe_segments(segmented).collect()
    log_metrics(
        "playlist segments", {"segments": [row.asDict() for row in sorted(summary)]}
    )
    return segmented


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's playlist count and its centroid in the original units."""
    segments = segmented.filter("segment IS NOT NULL").groupBy("segment")
    return segments.agg(
        F.count("*").alias("size"),
        *[F.avg(name).alias(name) for name in FEATURE_COLUMNS],
    )


def cluster_playlists(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Group playlists into segments of similar popularity, track length and age."""
    return segment_playlists(read_table(spark, data_dir, "playlist_entries"), k)
