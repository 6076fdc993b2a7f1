"""Validation rules that a stored track document must pass before it is flattened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.functions.fields import first_element, is_non_empty
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.store import ValidationSplit, write_split
from playlist_engine.sources.tables import read_table


def track_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a document violates the rule."""
    release_date = F.col("album.release_date")
    return {
        "no_id": ~is_non_empty("id"),
        "no_name": ~is_non_empty("name"),
        "bad_duration": F.coalesce("duration_ms", F.lit(0)) <= 0,
        "bad_popularity": ~F.col("popularity").between(0, 100),
        "no_artist": first_element("artists.name").isNull(),
        "no_album": ~is_non_empty("album.id"),
        "bad_release_date": release_date.isNotNull()
        & release_year(release_date).isNull(),
    }


def quarantine_tracks(track_docs: DataFrame, path: str) -> ValidationSplit:
    """Write valid documents as kept, and each invalid one once as rejected with `broken_rules`."""
    violations = F.array(
        *[F.when(condition, name) for name, condition in track_rules().items()]
    )
    validated_docs = track_docs.withColumn("broken_rules", F.array_compact(violations))
    return write_split(validated_docs, F.array_size("broken_rules") == 0, path)


def validate_track_docs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid track documents and return one row per rule violation."""
    track_docs = read_table(spark, data_dir, "track_docs")
    split = quarantine_tracks(
        track_docs, resolve_output_folder(spark, output_dir, "validated-tracks")
    )
    return split.rejected.select("doc_id", F.explode("broken_rules").alias("rule_name"))
