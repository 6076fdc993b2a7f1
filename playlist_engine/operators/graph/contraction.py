"""Resolve nodes to their final groups after multi-level graph contraction."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.joins import (
    add_group_id_and_size,
    broadcast_or_skew_join,
)


def resolve_final_groups(
    nodes: DataFrame, levels: Sequence[DataFrame], max_rows: float = inf
) -> DataFrame:
    """Return each `node` with its final group's `group_id` (the smallest node) and `group_size`.

    Each level maps a `node` to its `leader`, which is a node in the next level. Levels are joined
    in reverse, starting from the smallest, so join sizes shrink with the contracted graph.
    `max_rows` is an upper bound on the row count of any level.
    """
    mappings = [nodes.toDF("node").withColumn("leader", F.col("node")), *levels]
    resolved = mappings.pop()
    while mappings:
        final_leaders = resolved.selectExpr("node AS leader", "leader AS final")
        resolved = broadcast_or_skew_join(
            mappings.pop(), final_leaders, max_rows, "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    groups = add_group_id_and_size(
        CountedDataFrame.of(resolved).rows, "node", ["leader"]
    )
    return groups.select("node", "group_id", "group_size")
