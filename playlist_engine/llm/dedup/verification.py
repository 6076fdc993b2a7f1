"""Verify edges within LSH buckets on full shingle sets, without enumerating all pairs.

Only connectivity matters, so each member is first compared with one pivot per bucket. This resolves
duplicate groups of any size in linear time. The remaining candidates are resolved exactly: count
filters prune texts with too many unique shingles or too little overlap with a large cluster as a
whole. The rest are compared in bounded-size tiles, each of which returns a spanning forest.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import parent_indices
from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.joins import skew_join
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize, register_library_by_value

# A tile holds two blocks. The minimum weight per set also bounds the number of sets in a tile.
BLOCK_SHINGLES = 200_000
MIN_WEIGHT = 256

# With at least this many members in a bucket, a cluster is cheaper to verify once than per band.
HOST_MEMBERS = 16
MIN_BLOCK_FRACTION = 1 / 8


def verify_pivot_pairs(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`src`, `dst`) edges for the (`doc_id`, `pivot`) pairs that meet the threshold."""
    pairs = CountedDataFrame.of(
        members.filter("doc_id <> pivot").select("doc_id", "pivot").distinct()
    )
    pivot_lookup = shingle_sets.selectExpr(
        "doc_id AS pivot", "shingles AS pivot_shingles"
    )
    pivot_sets = CountedDataFrame.of(members.select("pivot").distinct()).joined_to(
        pivot_lookup, "pivot"
    )
    set_pairs = skew_join(pairs.joined_to(shingle_sets, "doc_id"), pivot_sets, "pivot")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    return set_pairs.filter(_is_similar(overlap, total_size, threshold)).selectExpr(
        "doc_id AS src", "pivot AS dst"
    )


def find_cross_cluster_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    clusters: CountedDataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return edges connecting any two clusters that have similar members in the same bucket.

    `clusters` maps each `doc_id` to its `class_id` after pivot verification.
    """
    non_pivots = members.filter("doc_id <> pivot AND bucket_size > 2").select(
        "bucket", "doc_id"
    )
    labeled = CountedDataFrame.of(clusters.joined_to(non_pivots, "doc_id"))
    unresolved = CountedDataFrame.of(_filter_mixed_buckets(labeled.rows))
    if not unresolved.count:
        return unresolved.rows.selectExpr("doc_id AS src", "doc_id AS dst")

    unresolved_ids = CountedDataFrame.of(unresolved.rows.select("doc_id").distinct())
    shingle_sets = _prune_candidates(
        unresolved_ids.joined_to(shingle_sets, "doc_id", "left_semi"), threshold
    )
    weights = shingle_sets.selectExpr(
        "doc_id", f"greatest(size(shingles), {MIN_WEIGHT}) AS weight"
    )
    weighted = CountedDataFrame.of(unresolved.joined_to(weights, "doc_id"))
    tile_members = CountedDataFrame.of(
        _replicate_to_tiles(
            _isolate_large_clusters(weighted.rows, shingle_sets, threshold)
        )
    )
    log_metrics(
        "near-duplicate verification",
        {"undecided": unresolved_ids.count, "in_tiles": tile_members.count},
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    register_library_by_value()
    tiles = tile_members.joined_to(shingle_sets, "doc_id").groupBy(
        "bucket", "row", "column"
    )
    return tiles.applyInArrow(find_tile_edges, "src long, dst long")


def _is_similar(overlap, total_size, threshold: Fraction):
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple clusters, deduplicating those with identical members."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min("class_id") < F.max("class_id")).alias("is_mixed"),
            F.min("doc_id").alias("first"),
            F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
        )
        .filter("is_mixed")
        .groupBy("first", "membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_join(members, mixed_buckets.select("bucket"), "bucket")


def _prune_candidates(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets that share too few shingles with other sets to meet the threshold.

    This eliminates, in linear time, large buckets of texts that only share a passage.
    """
    unique_counts = (
        shingle_sets.select("set_hash", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_hash").alias("set_hash"))
        .filter("holders = 1")
        .groupBy("set_hash")
        .agg(F.count("*").alias("private"))
    )
    size = F.size("shingles").cast("long")
    max_overlap = size - F.coalesce("private", F.lit(0))
    candidates = shingle_sets.join(unique_counts, "set_hash", "left").filter(
        max_overlap * threshold.denominator >= size * threshold.numerator
    )
    return materialize(candidates.select("doc_id", "set_hash", "shingles"))


def _isolate_large_clusters(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Move each large (host) cluster to a dedicated bucket and flag its members as `at_home`.

    A large group of near duplicates fills a bucket in every band. Once isolated, it is verified
    only once, and only against external documents from its buckets that could meet the threshold.
    """
    hosts = CountedDataFrame.of(_find_host_clusters(members))
    members = members.withColumn("at_home", F.lit(False))
    if not hosts.count:
        return members
    rebucketed = CountedDataFrame.of(
        hosts.joined_to(members, "bucket")
        .selectExpr(
            "host AS bucket",
            "doc_id",
            "class_id",
            "weight",
            "class_id = host AS at_home",
        )
        .distinct()
    )
    candidate_keys = _filter_host_candidates(
        rebucketed.joined_to(shingle_sets, "doc_id"), threshold
    )
    candidates = rebucketed.rows.join(candidate_keys, ["bucket", "doc_id"], "left_semi")
    join_keys = ["bucket", "class_id"]
    remaining = skew_join(members, hosts.rows.toDF(*join_keys), join_keys, "left_anti")
    return CountedDataFrame.of(
        remaining.unionByName(rebucketed.rows.filter("at_home")).unionByName(candidates)
    ).rows


def _find_host_clusters(members: DataFrame) -> DataFrame:
    """Return (`bucket`, `host`) pairs for large clusters that overflow a tile or dominate a bucket.

    A host is compared with its whole bucket, so tiling is cheaper for many small clusters.
    """
    cluster_weight = F.col("load")
    exceeds_tile = cluster_weight > 2 * BLOCK_SHINGLES
    large_clusters = (
        members.groupBy("bucket", F.col("class_id").alias("host"))
        .agg(F.sum("weight").alias("load"), F.count("*").alias("members"))
        .filter(exceeds_tile | (F.col("members") >= HOST_MEMBERS))
    )
    bucket_weights = members.groupBy("bucket").agg(F.sum("weight").alias("total"))
    hosts = skew_join(large_clusters, bucket_weights, "bucket").filter(
        exceeds_tile | (2 * cluster_weight > F.col("total"))
    )
    return hosts.select("bucket", "host")


def _filter_host_candidates(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `bucket` and `doc_id` of external documents that may match a host cluster's set.

    The similarity upper bound assumes that the smallest overlapping host set contains every
    shingle the document shares with the cluster.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = shingle_sets.select(
        "bucket",
        "doc_id",
        "set_hash",
        "at_home",
        size,
        F.explode("shingles").alias("shingle"),
    )
    host_shingles = (
        exploded.filter("at_home")
        .groupBy("bucket", "shingle")
        .agg(F.min("size").alias("smallest"))
    )
    min_total_size = F.col("size") + F.greatest("smallest", "shared")
    return (
        skew_join(exploded.filter("NOT at_home"), host_shingles, ["bucket", "shingle"])
        .groupBy("bucket", "doc_id", "set_hash", "size")
        .agg(F.count("*").alias("shared"), F.min("smallest").alias("smallest"))
        .filter(_is_similar(F.col("shared"), min_total_size, threshold))
        .select("bucket", "doc_id")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate members to their bucket's tiles (`row`, `column`) so each pair is compared once.

    The host cluster gets separate blocks with negative ids, which are not compared with each other,
    so a huge duplicate group's cost scales with its external candidates. When those are few, host
    blocks shrink to match, which improves parallelism and at most doubles the row count.
    """
    is_host = F.col("at_home")
    host_weight, external_weight = (
        F.sum(F.when(side, F.col("weight")).otherwise(0))
        for side in (is_host, ~is_host)
    )
    min_block_size = F.lit(MIN_BLOCK_FRACTION * BLOCK_SHINGLES)
    max_block_size = F.lit(BLOCK_SHINGLES)
    fits_one_tile = host_weight + external_weight <= 2 * BLOCK_SHINGLES
    layouts = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_mixed"),
        F.ceil(
            host_weight
            / F.least(F.greatest(external_weight, min_block_size), max_block_size)
        ).alias("inside"),
        F.when(fits_one_tile, 1)
        .otherwise(F.ceil(external_weight / BLOCK_SHINGLES))
        .alias("outside"),
    )
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_host, -1 - F.pmod(doc_hash, "inside")).otherwise(
        F.pmod(doc_hash, "outside")
    )
    paired_blocks = F.sequence(
        F.when(is_host, 0).otherwise(-F.col("inside")), F.col("outside") - 1
    )
    return (
        skew_join(members, layouts.filter("is_mixed"), "bucket")
        .select(
            "bucket",
            "doc_id",
            "class_id",
            block.alias("block"),
            F.explode(paired_blocks),
        )
        .withColumns(
            {"row": F.least("block", "col"), "column": F.greatest("block", "col")}
        )
        .drop("col")
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the tile's two blocks as bit vectors, skipping sets that are already connected."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    bits = _build_shingle_bit_matrix(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    cluster_ids = tile["class_id"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    right_indices = np.flatnonzero(blocks == tile["column"][0].as_py())
    edges = {"src": [], "dst": []}
    for left_index in np.flatnonzero(blocks == tile["row"][0].as_py()):
        candidates = right_indices[
            cluster_ids[right_indices] != cluster_ids[left_index]
        ]
        nonzero_words = np.flatnonzero(bits[left_index])
        common_bits = (
            bits[np.ix_(candidates, nonzero_words)] & bits[left_index, nonzero_words]
        )
        overlap = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        is_match = _is_similar(
            overlap, sizes[candidates] + sizes[left_index], threshold
        )
        for matched_cluster in np.unique(cluster_ids[candidates[is_match]]):
            edges["src"].append(matched_cluster)
            edges["dst"].append(cluster_ids[left_index])
            cluster_ids[cluster_ids == matched_cluster] = cluster_ids[left_index]
    return pa.table({name: pa.array(ids, pa.int64()) for name, ids in edges.items()})


def _build_shingle_bit_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bit matrix with one row per set and one bit per shingle shared by multiple sets."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[shingle_ids]
    word_index, bit_index = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64
    )
    bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits,
        (parent_indices(sizes)[shared_mask], word_index),
        np.uint64(1) << bit_index.astype(np.uint64),
    )
    return bits
