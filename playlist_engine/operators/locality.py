"""Partition groups into blocks of bounded size, co-locating most groups that share items.

Each item's data then only needs to be shuffled to a few blocks. The assignment affects where work
runs but never its result, so groups and items can safely be represented by hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.joins import skew_join
from playlist_engine.session import (
    materialize,
    materialize_and_count,
    choose_task_count,
)

MEMBERS_PER_BLOCK = 400_000
LABEL_PROPAGATION_ROUNDS = 3

# Items that appear in more groups than this are too common to be a useful clustering signal.
HUB_GROUP_THRESHOLD = 256

# Clusters are salted into buckets of at most this fraction of a block, to balance block sizes.
LANE_SHARE = 1 / 4


class BlockAssignment(NamedTuple):
    """A mapping from each group, identified by `keys`, to a block ID in `range(blocks)`."""

    keys: Sequence[str]
    groups: CountedDataFrame
    blocks: int

    @classmethod
    def of(cls, members: DataFrame, keys: Sequence[str], item: str) -> BlockAssignment:
        """Assign groups to blocks by their items. Groups must be small relative to a block."""
        members, row_count = materialize_and_count(
            members.select(
                F.xxhash64(*keys).alias("_group"), F.xxhash64(item).alias("item")
            )
        )
        num_blocks = choose_task_count(
            members.sparkSession, row_count, MEMBERS_PER_BLOCK
        )
        groups = members.groupBy("_group").agg(F.count("*").alias("size"))
        partition_hash = F.xxhash64("_group")
        # Clustering is not worth its cost when all rows would fit in a single block.
        if row_count > MEMBERS_PER_BLOCK:
            groups = skew_join(groups, _cluster_groups(members), "_group", "left")
            groups = materialize(
                groups.withColumn("scene", F.coalesce("scene", "_group"))
            )
            num_salts = F.ceil(
                F.sum("size") / (LANE_SHARE * row_count / num_blocks)
            ).alias("lanes")
            groups = skew_join(groups, groups.groupBy("scene").agg(num_salts), "scene")
            partition_hash = F.xxhash64("scene", F.pmod("_group", "lanes"))
        block_id = F.pmod(partition_hash, num_blocks).cast("int").alias("block")
        return cls(
            keys, CountedDataFrame.of(groups.select("_group", block_id)), num_blocks
        )

    def deal(self, members: DataFrame) -> DataFrame:
        """Add `block` to members of assigned groups and repartition to one partition per block."""
        members = members.withColumn("_group", F.xxhash64(*self.keys))
        assigned = self.groups.joined_to(members, "_group").drop("_group")
        return assigned.repartitionById(self.blocks, "block")


def _cluster_groups(members: DataFrame) -> DataFrame:
    """Assign a cluster label (`scene`) to each group that shares an item, by label propagation.

    Each group's initial label is its most frequent item. Items and groups then alternately adopt
    the most common label among their neighbours.
    """
    shared_items = (
        members.groupBy("item")
        .count()
        .filter(F.col("count").between(2, HUB_GROUP_THRESHOLD))
    )
    edges = skew_join(members, shared_items, "item")
    label_agg = F.max_by("item", F.struct("count", "item"))
    mode_label = F.mode("scene", True)
    for node_col in ["_group", "item"] * LABEL_PROPAGATION_ROUNDS:
        label = label_agg.over(Window.partitionBy(node_col)).alias("scene")
        edges = edges.select("_group", "item", label)
        label_agg = mode_label
    return edges.repartition("_group").groupBy("_group").agg(mode_label.alias("scene"))
