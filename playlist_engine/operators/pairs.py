"""Explode arrays into pairs for pairwise results, distributing large arrays across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.session import get_shuffle_partitions

TILE_SIDE = 256


def explode_pairs(
    rows: DataFrame, array_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Explode an array of distinct values into one row per pair, with `left_col` < `right_col`.

    The array is split into blocks, and pairs of blocks are repartitioned before being exploded.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    starts = f"sequence(1, array_size({array_col}), {TILE_SIDE})"
    blocks = f"transform({starts}, start -> slice({array_col}, start, {TILE_SIDE}))"
    tiles = (
        rows.filter(F.array_size(array_col) > 1)
        .withColumn(array_col, F.sort_array(array_col))
        .select(*other_cols, F.expr(blocks).alias("_blocks"))
        .select("*", F.posexplode("_blocks").alias("_index", "_left"))
        .withColumn(
            "_right", F.expr("explode(slice(_blocks, _index + 1, array_size(_blocks)))")
        )
        .select(*other_cols, "_left", "_right")
    )
    return (
        tiles.repartition(get_shuffle_partitions(rows.sparkSession))
        .select(*other_cols, F.explode("_left").alias(left_col), "_right")
        .select(*other_cols, left_col, F.explode("_right").alias(right_col))
        .filter(F.col(left_col) < F.col(right_col))
    )
