"""Count how often albums are added to playlists, over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.plans.albums.chart import get_album_additions
from playlist_engine.schemas import BIGINT, STRING, TIMESTAMP, struct
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.store import StoredTable
from playlist_engine.sources.tables import read_stream
from playlist_engine.streaming.base import StreamingTable

_WINDOW_SCHEMA = struct(
    window_start=TIMESTAMP, album_id=STRING, adds=BIGINT, last_day_adds=BIGINT
)


class TrendingAlbums(StreamingTable):
    """Playlist additions per album in seven-day sliding windows starting at each UTC midnight.

    Entries arrive out of event-time order, so windows are never finalized. Each micro-batch appends
    partial counts, which the table sums.
    """

    def __init__(self, spark: SparkSession, folder: str, min_adds: int = 5):
        super().__init__(folder)
        self._min_adds = min_adds
        self._windows = StoredTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, combine=_sum_by_window
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_album_additions(stream_df).drop("playlist_id")

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        # Pre-aggregate by day so that only daily totals are expanded into seven sliding windows.
        daily_df = batch_df.groupBy(
            "album_id", F.window("added_at", "1 day").alias("day")
        ).count()
        windowed_df = daily_df.withColumn(
            "week", F.window("day.start", "7 days", "1 day")
        ).selectExpr(
            "week.start AS window_start",
            "album_id",
            "count AS adds",
            "IF(day.end = week.end, count, 0) AS last_day_adds",
        )
        self._windows.append(_sum_by_window(windowed_df), version)

    def read(self) -> DataFrame:
        return self._windows.read().filter(F.col("adds") >= self._min_adds)


def _sum_by_window(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "album_id").agg(
        F.sum("adds").alias("adds"), F.sum("last_day_adds").alias("last_day_adds")
    )


def stream_trending_albums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_adds: int = 5
) -> DataFrame:
    """Incrementally update and return seven-day counts of playlist additions per album."""
    table = TrendingAlbums(
        spark, resolve_output_folder(spark, output_dir, "trending-albums"), min_adds
    )
    return table.catch_up(read_stream(spark, data_dir, "playlist_entries"))
