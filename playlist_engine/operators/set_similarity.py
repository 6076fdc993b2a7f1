"""Jaccard self-join: MinHash LSH generates candidate pairs, whose overlap is then counted exactly.

Identical sets are deduplicated and compared once, through a representative. Buckets are never
truncated: a skewed bucket is split by the rarest items of its sets (prefix filtering), which loses
no pair that meets the threshold.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.joins import add_group_id_and_size, skew_join
from playlist_engine.operators.minhash import band_keys, set_fingerprint
from playlist_engine.operators.ordered import OrderedGroups
from playlist_engine.reporting import log_metrics
from playlist_engine.session import (
    materialize,
    materialize_and_count,
    materialize_measured,
    get_shuffle_partitions,
)

ITEMS_PER_PIECE = 4_096
COPIES_PER_CHUNK = 256
FALSE_NEGATIVE_RATE = 0.02

# Buckets with more sets than this are considered for splitting before pairs are generated.
CROWD = 8

# Spark's code generation supports aggregates of up to 100 columns.
_HASH_BUDGET = 96


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs `set_a` < `set_b` whose `jaccard` meets the threshold, with the `shared` count.

    `members` must have two non-null columns, set and item, and no duplicate rows. Identical sets
    are always found. A pair exactly at the threshold is missed with probability at most
    `FALSE_NEGATIVE_RATE`, and more similar pairs are missed less often.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    members = materialize(members.toDF("set_id", "item"))
    signatures = materialize(
        members.groupBy("set_id").agg(
            F.count("*").alias("size"),
            set_fingerprint("item").alias("print"),
            band_keys("item", _choose_band_sizes(threshold)).alias("buckets"),
        )
    )
    duplicate_groups = materialize(
        add_group_id_and_size(signatures, "set_id", ["size", "print"]).drop("print")
    )
    representatives = duplicate_groups.filter("set_id = group_id")
    candidates, count = materialize_and_count(
        _generate_candidate_pairs(representatives, members, threshold)
    )
    log_metrics("similar sets", {"candidates": count})
    matches = _compute_intersections(candidates, members).filter(
        F.col("jaccard") >= threshold
    )
    exact_matches = representatives.filter("group_size > 1").selectExpr(
        "set_id AS small", "set_id AS large", "size AS shared", "1D AS jaccard"
    )
    return _expand_to_duplicates(matches.union(exact_matches), duplicate_groups)


def _choose_band_sizes(threshold: float) -> list[int]:
    """Choose the most rows per band that the hash budget allows, to minimise candidate pairs."""
    for band_size in range(8, 0, -1):
        num_bands = _HASH_BUDGET // band_size
        if (1 - threshold**band_size) ** num_bands <= FALSE_NEGATIVE_RATE:
            return [band_size] * num_bands
    return [1] * ceil(log(FALSE_NEGATIVE_RATE) / log(1 - threshold))


def _generate_candidate_pairs(
    sets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Pair sets that share a bucket and have enough items left (`open`) to meet the threshold."""
    bucketed = sets.select(F.explode("buckets").alias("bucket"), "set_id", "size")
    shared_buckets = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    bucketed, metrics = materialize_measured(
        skew_join(bucketed, shared_buckets, "bucket").withColumn("open", F.col("size")),
        most=F.max("sets"),
    )
    if (metrics["most"] or 0) > CROWD:
        bucketed = _split_skewed_buckets(bucketed, members, threshold)
    small, large = (
        df.selectExpr(
            "bucket",
            f"set_id AS {side}",
            f"size AS {side}_size",
            f"open AS {side}_open",
        )
        for side, df in [
            ("small", bucketed.filter(_passes_positional_filter(threshold))),
            ("large", bucketed),
        ]
    )
    max_overlap = "least(small_open, large_open)"
    return (
        skew_join(small, large, "bucket")
        .filter("(small_size, small) < (large_size, large)")
        .filter(
            F.expr(f"{max_overlap} / (small_size + large_size - {max_overlap})")
            >= threshold
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _split_skewed_buckets(
    bucketed: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Split each skewed bucket into one sub-bucket per prefix item, if that yields fewer pairs.

    A frequent item fills buckets with sets that share little else, so the number of pairs would
    grow quadratically. Near-duplicates also share their rare items, so their bucket is not split.
    """
    skewed = bucketed.filter(F.col("sets") > CROWD).drop("open")
    prefixes = _select_prefix_items(
        skewed.select("set_id", "size").distinct(), members, threshold
    )
    sub_buckets = materialize(skew_join(skewed, prefixes, "set_id"))
    to_split = CountedDataFrame.of(
        sub_buckets.groupBy("bucket", "sets", "item")
        .agg(
            (
                F.count_if(_passes_positional_filter(threshold)).cast("double")
                * F.count("*")
            ).alias("pairs")
        )
        .groupBy("bucket", "sets")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs / sets < sets")
        .select("bucket")
    )
    sub_buckets = to_split.joined_to(sub_buckets, "bucket").withColumn(
        "bucket", F.xxhash64("bucket", "item")
    )
    return to_split.joined_to(bucketed, "bucket", "left_anti").unionByName(
        sub_buckets.drop("item")
    )


def _select_prefix_items(
    sets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return the hash of each `item` that could be the rarest one shared with a similar set.

    `open` is the maximum overlap in that case: the item itself plus the set's more frequent items.
    """
    members = skew_join(members, sets, "set_id")
    item_counts = members.groupBy("item").agg(F.count("*").alias("holders"))
    ordered = OrderedGroups.of(
        skew_join(members, item_counts, "item"), ["set_id"], ["holders", "item"]
    )
    return (
        ordered.position("rarer")
        .rows.filter(F.expr("(size - rarer) / size") >= threshold)
        .selectExpr("set_id", "xxhash64(item) AS item", "size - rarer AS open")
    )


def _passes_positional_filter(threshold: float) -> Column:
    """Check if the maximum overlap (`open`) can meet the threshold with a set at least as large."""
    return F.expr("open / (2 * size - open)") >= threshold


def _compute_intersections(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Intersect candidate pairs shard by shard, so that no row holds an entire large set.

    Each set is hash-partitioned by item into a power-of-two number of shards. Each shard of the
    larger set therefore overlaps exactly one shard of the smaller.
    """

    def shard_count(size_col: str) -> str:
        return f"shiftleft(1L, CAST(greatest(ceil(log2({size_col} / {ITEMS_PER_PIECE})), 0) AS INT))"

    sizes = candidates.selectExpr("stack(2, small, small_size, large, large_size)")
    shards = (
        skew_join(members, sizes.toDF("set_id", "size").distinct(), "set_id")
        .groupBy(
            "set_id", F.expr(f"pmod(xxhash64(item), {shard_count('size')}) AS piece")
        )
        .agg(F.collect_list("item"))
    )
    shard_pairs = candidates.withColumn(
        "large_piece", F.expr(f"explode(sequence(0L, {shard_count('large_size')} - 1))")
    ).withColumn("small_piece", F.expr(f"large_piece % {shard_count('small_size')}"))
    for side in ("small", "large"):
        join_keys = [side, f"{side}_piece"]
        shard_pairs = skew_join(
            shard_pairs, shards.toDF(*join_keys, f"{side}_items"), join_keys
        )
    return (
        shard_pairs.groupBy(*candidates.columns)
        .agg(
            F.expr(
                "sum(array_size(array_intersect(small_items, large_items))) AS shared"
            )
        )
        .selectExpr(
            "small",
            "large",
            "shared",
            "shared / (small_size + large_size - shared) AS jaccard",
        )
    )


def _expand_to_duplicates(matches: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Expand matches between representatives to all their duplicates, one chunk pair at a time."""
    chunk_count = f"ceil(group_size / {COPIES_PER_CHUNK})"
    chunk_id = F.expr(f"pmod(xxhash64(set_id), {chunk_count}) AS chunk")
    chunks = (
        duplicate_groups.groupBy("group_id", chunk_id)
        .agg(F.collect_list("set_id"))
        .drop("chunk")
    )
    for side in ("small", "large"):
        matches = skew_join(matches, chunks.toDF(side, f"{side}_copies"), side)
        matches = matches.repartition(get_shuffle_partitions(matches.sparkSession))
    return (
        matches.withColumn("one", F.explode("small_copies"))
        .withColumn("other", F.explode("large_copies"))
        .filter("small <> large OR one < other")
        .select(
            F.least("one", "other"), F.greatest("one", "other"), "shared", "jaccard"
        )
        .toDF("set_a", "set_b", "shared", "jaccard")
    )
