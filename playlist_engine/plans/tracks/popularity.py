"""Track popularity percentiles, history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.ordered import OrderedGroups, as_of_join
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.store import write_table
from playlist_engine.sources.tables import get_latest_tracks, read_table

# Cohorts are release years. These sentinel values cannot collide with a real year.
_UNKNOWN_YEAR = 0
_ALL_YEARS = -1


def compute_popularity_percentiles(track_docs: DataFrame) -> DataFrame:
    """Compute each scored track's exact popularity percentile, overall and by release year.

    The percentile is the share of tracks at or below the track's score. It is computed from a
    cumulative histogram of scores, which avoids sorting the tracks.
    """
    tracks = materialize(
        get_latest_tracks(
            track_docs, "popularity", release_year=release_year("album.release_date")
        )
        .filter("popularity IS NOT NULL")
        .withColumn("cohort", F.coalesce("release_year", F.lit(_UNKNOWN_YEAR)))
    )
    cohort_tracks = tracks.withColumn(
        "cohort", F.explode(F.array("cohort", F.lit(_ALL_YEARS)))
    )
    counts = cohort_tracks.groupBy("cohort", "popularity").agg(
        F.count("*").alias("tied")
    )
    histogram = OrderedGroups.of(counts, ["cohort"], ["popularity"])
    totals = histogram.rows.groupBy("cohort").agg(F.sum("tied").alias("total"))
    shares = skew_join(
        histogram.sum_before("below", "tied").rows, totals, "cohort"
    ).selectExpr("cohort", "popularity", "(below + tied) / total AS year_share")
    # Window partitions are bounded: each score has at most one row per four-digit year.
    overall_sql = f"max(IF(cohort = {_ALL_YEARS}, year_share, NULL)) OVER (PARTITION BY popularity)"
    shares = shares.withColumn("overall_share", F.expr(overall_sql))
    return skew_join(tracks, shares, ["cohort", "popularity"]).select(
        "track_id", "release_year", "popularity", "overall_share", "year_share"
    )


def build_popularity_history(track_docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per track and period of unchanged popularity."""
    readings = (
        _get_popularity_readings(track_docs)
        .groupBy("track_id", "fetched_at")
        .agg(F.max_by("popularity", "doc_id").alias("popularity"))
    )
    has_changed = F.expr("NOT popularity <=> score_before")
    runs = (
        OrderedGroups.of(readings, ["track_id"], ["fetched_at"])
        .previous("score_before", "popularity")
        .run_number("run", has_changed)
        .rows
    )
    # A score change belongs to two periods: it opens a new one and closes the previous one.
    periods = F.when(has_changed, F.array("run", F.col("run") - 1)).otherwise(
        F.array("run")
    )
    return (
        runs.withColumn("period", F.explode(periods))
        .filter("period > 0")
        .groupBy("track_id", "period")
        .agg(
            F.expr("min(fetched_at) AS valid_from"),
            F.expr("min(fetched_at) FILTER (WHERE run > period) AS valid_to"),
            F.expr("min_by(popularity, fetched_at) AS popularity"),
            F.expr("count_if(run = period) AS readings"),
            F.min_by(F.try_subtract("popularity", "score_before"), "fetched_at").alias(
                "popularity_change"
            ),
        )
        .drop("period")
    )


def get_popularity_at_addition(entries: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Return each entry's track popularity as of `added_at`, and the change since then."""
    additions = entries.filter(
        "item.id IS NOT NULL AND added_at IS NOT NULL"
    ).selectExpr("entry_id", "item.id AS track_id", "added_at", "item.popularity")
    joined = as_of_join(
        additions,
        _get_popularity_readings(track_docs),
        "track_id",
        probe_order=("added_at", "entry_id"),
        reading_order=("fetched_at", "doc_id"),
    )
    return joined.selectExpr(
        "entry_id",
        "track_id",
        "reading.fetched_at AS observed_at",
        "reading.popularity AS popularity_then",
        "try_subtract(popularity, reading.popularity) AS popularity_change",
    )


def _get_popularity_readings(track_docs: DataFrame) -> DataFrame:
    scored_docs = track_docs.filter("id IS NOT NULL AND popularity IS NOT NULL")
    return scored_docs.selectExpr(
        "id AS track_id", "fetched_at", "doc_id", "popularity"
    )


def track_popularity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's popularity percentile within the catalog and its release year."""
    return compute_popularity_percentiles(read_table(spark, data_dir, "track_docs"))


def track_popularity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each track's popularity values with their validity periods."""
    history = build_popularity_history(read_table(spark, data_dir, "track_docs"))
    return write_table(
        history, resolve_output_folder(spark, output_dir, "popularity-history")
    )


def popularity_when_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up how popular each playlist entry's track was when it was added."""
    entries = read_table(spark, data_dir, "playlist_entries")
    return get_popularity_at_addition(
        entries, read_table(spark, data_dir, "track_docs")
    )
