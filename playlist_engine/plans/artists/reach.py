"""Measure each artist's playlist reach, either exactly or from sketches for any range of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlist_engine.functions.dates import is_valid_timestamp, utc_month
from playlist_engine.functions.fields import distinct_ids, first_element
from playlist_engine.operators.joins import skew_join
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.store import write_table
from playlist_engine.sources.tables import read_table

# 2**13 registers: a standard error of about 1.1% in at most 8 KB per sketch.
SKETCH_PRECISION = 13


def compute_exact_reach(entries: DataFrame) -> DataFrame:
    """Count each artist's entries, playlists, tracks and curators, and rank by playlist count."""
    artists = materialize(
        _explode_credits(entries, F.col("item.id").alias("track_id"))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("artist_id") == first_element("artist_ids")).alias(
                "lead_entries"
            ),
            F.count_distinct("playlist_id").alias("playlists"),
            F.count_distinct("track_id").alias("tracks"),
            F.count_distinct("added_by").alias("curators"),
        )
    )
    # Rank only the distinct playlist counts to keep the unpartitioned window small. With n credits,
    # they sum to at most n, so there are fewer than sqrt(2n) of them.
    rank_window = Window.orderBy(F.desc("playlists")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = (
        artists.groupBy("playlists")
        .count()
        .select("playlists", rank.alias("reach_rank"))
    )
    return skew_join(artists, ranks, "playlists").select(*artists.columns, "reach_rank")


def build_monthly_sketches(entries: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of playlists and curators per artist and month."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first because the sketch would otherwise skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), SKETCH_PRECISION
        )

    period = F.when(is_valid_timestamp("added_at"), utc_month("added_at")).otherwise(
        "unknown"
    )
    return (
        _explode_credits(entries, period.alias("period"))
        .groupBy("artist_id", "period")
        .agg(
            build_sketch("playlist_id").alias("playlists"),
            build_sketch("added_by").alias("curators"),
        )
    )


def estimate_reach(
    sketches: DataFrame, by: Sequence[str] = ("artist_id",)
) -> DataFrame:
    """Merge monthly sketches and estimate distinct counts.

    Filter the sketches by `period` first to restrict the estimate to a range of months.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(col_name)
        for col_name in ("playlists", "curators")
    ]
    return sketches.groupBy(*by).agg(*estimates)


def _explode_credits(entries: DataFrame, extra_col: Column) -> DataFrame:
    """Return one row per entry and distinct artist."""
    projected = entries.select(
        "playlist_id",
        "added_by",
        extra_col,
        F.col("item.artists.id").alias("artist_ids"),
    )
    return projected.withColumn("artist_id", F.explode(distinct_ids("artist_ids")))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by the number of playlists they appear in."""
    return compute_exact_reach(read_table(spark, data_dir, "playlist_entries"))


def approx_artist_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate each artist's reach per month and overall."""
    sketches = write_table(
        build_monthly_sketches(read_table(spark, data_dir, "playlist_entries")),
        resolve_output_folder(spark, output_dir, "artist-reach"),
    )
    rollup_sketches = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return estimate_reach(rollup_sketches, by=["artist_id", "period"])
