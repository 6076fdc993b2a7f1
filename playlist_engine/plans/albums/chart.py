"""The weekly chart of albums added to playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.dates import is_valid_timestamp, utc_week
from playlist_engine.functions.fields import is_non_empty
from playlist_engine.operators.groups import top_k
from playlist_engine.operators.joins import skew_join
from playlist_engine.session import materialize
from playlist_engine.sources.tables import read_table


def get_album_additions(entries: DataFrame) -> DataFrame:
    """Return `playlist_id`, `album_id` and `added_at` for entries with a valid album and time."""
    valid_entries = entries.filter(
        is_non_empty("item.album.id") & is_valid_timestamp("added_at")
    )
    return valid_entries.select(
        "playlist_id", F.col("item.album.id").alias("album_id"), "added_at"
    )


def build_weekly_chart(entries: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's k albums added to the most playlists, with their previous week's rank.

    The previous rank may be far outside the top k. Instead of ranking entire weeks, it is computed
    by counting the higher-ranked albums, which avoids a sort and aggregates before the shuffle.
    """
    weekly_counts = materialize(
        get_album_additions(entries)
        .groupBy(utc_week("added_at").alias("week_start"), "album_id")
        .agg(F.count_distinct("playlist_id").alias("playlists"))
    )
    chart = top_k(weekly_counts, ["week_start"], [F.desc("playlists"), "album_id"], k)
    previous_week = weekly_counts.withColumn("week_start", F.date_add("week_start", 7))
    album_counts = previous_week.withColumnRenamed("playlists", "own_playlists")
    other_counts = previous_week.toDF("week_start", "rival_id", "rival_playlists")
    ranks_at_or_above = F.expr(
        "(-rival_playlists, rival_id) <= (-own_playlists, album_id)"
    )
    return (
        skew_join(
            other_counts,
            chart.join(album_counts, ["week_start", "album_id"]),
            "week_start",
        )
        .groupBy("week_start", "album_id")
        .agg(F.count_if(ranks_at_or_above).alias("previous_place"))
        .join(chart, ["week_start", "album_id"], "right")
        .select("week_start", "place", "album_id", "playlists", "previous_place")
    )


def weekly_album_chart(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each week's top k albums by the number of playlists that added them."""
    return build_weekly_chart(read_table(spark, data_dir, "playlist_entries"), k)
