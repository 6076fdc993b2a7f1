"""Exact top-k co-occurrence of items in baskets, without materializing every pair.

Items are partitioned into blocks of roughly equal work. Each block receives its items' baskets as
packed arrays, counts co-occurrences and returns only the top k per item. All baskets are processed
the same way, and four optimizations limit computation and shuffle size:

- Identical baskets are deduplicated into one weighted basket.
- Co-occurring items are colocated, so each basket is replicated to few blocks.
- If one large basket accounts for most of an item's pairs, it is that item's `home`. Items with the
  same home are known to co-occur there, so those pairs are skipped. A large basket only generates
  pairs involving its `guests`, the items whose home is another basket or unset.
- An item whose work exceeds one block is sharded across several, and Spark sums the partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.groups import top_k
from playlist_engine.operators.joins import broadcast_or_skew_join, skew_join
from playlist_engine.operators.minhash import set_fingerprint
from playlist_engine.operators.pair_counting import COUNT_COLUMNS, count_cooccurrences
from playlist_engine.session import (
    materialize,
    materialize_measured,
    register_library_by_value,
    choose_task_count,
)

PIECE_SIZE = 4_000
PAIRS_PER_BLOCK = 32_000_000

# Baskets up to this size have too few pairs to benefit from the home basket optimization.
SHORT_BASKET = 256
NO_HOME = -1

_SUBJECT_EXPR = "struct(code, home, home_weight, shards > 1 AS is_split)"


class _BlockLayout(NamedTuple):
    """Per-item block allocation (`lanes`), the number of `blocks`, and whether any item is sharded."""

    lanes: CountedDataFrame
    blocks: int
    splits_items: bool

    def block(self, salt_columns: str) -> Column:
        """Return the `block` for a row joined to `lanes`, salting sharded items by `salt_columns`."""
        offset_expr = (
            f"pmod(hash(code) + pmod(xxhash64({salt_columns}), shards), lanes)"
        )
        return F.expr(
            f"int(pmod(hash(cluster) + {offset_expr}, {self.blocks})) AS block"
        )


def top_cooccurring_items(
    basket_items: DataFrame, k: int, min_shared: int = 2
) -> DataFrame:
    """Return the k items sharing the most baskets with each item, breaking ties by smallest item.

    `basket_items` must have two non-null columns, basket and item, and no duplicate rows. It is read
    twice, so it should be materialized. The result has `item`, `place`, `other`, `shared`, and the
    item's basket count as `baskets`.
    """
    basket_items = materialize(
        _deduplicate_baskets(basket_items.toDF("basket", "item"))
    )
    items = CountedDataFrame.of(_build_item_metadata(basket_items, k, min_shared))
    encoded_items = items.joined_to(
        basket_items.select("basket", "weight", "item"), "item"
    ).selectExpr(
        "basket",
        "weight",
        "code",
        "home",
        "home_weight",
        "cluster",
        "home <> basket AS is_guest",
    )
    encoded_items = materialize(_filter_baskets_with_guests(encoded_items))
    layout = _plan_block_layout(encoded_items)

    def count_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return count_cooccurrences(batches, k, min_shared)

    register_library_by_value()
    top_pairs = (
        _build_work_blocks(encoded_items, layout)
        .groupBy("block")
        .applyInArrow(
            count_block_pairs, ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
        )
    )
    if layout.splits_items:
        pair_counts = top_pairs.groupBy("code", "other_code").agg(
            F.expr("sum(counted) + max(at_home) AS shared")
        )
        frequent_pairs = pair_counts.filter(F.col("shared") >= min_shared)
        top_pairs = top_k(frequent_pairs, ["code"], [F.desc("shared"), "other_code"], k)
    else:
        top_pairs = top_pairs.selectExpr(
            "code", "other_code", "counted + at_home AS shared", "int(place)"
        )
    other_items = items.rows.selectExpr("code AS other_code", "item AS other")
    top_pairs = broadcast_or_skew_join(
        items.joined_to(top_pairs, "code"), other_items, items.count, "other_code"
    )
    return top_pairs.select("item", "place", "other", "shared", "baskets")


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Return each distinct basket's items, with its `size`, `weight` and surrogate key `basket`."""
    baskets = CountedDataFrame.of(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"), set_fingerprint("item").alias("print"))
        .groupBy("size", "print")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
        .select(
            "basket", "size", "weight", F.monotonically_increasing_id().alias("number")
        )
    )
    deduplicated = baskets.joined_to(basket_items, "basket")
    return deduplicated.selectExpr("number AS basket", "size", "weight", "item")


def _build_item_metadata(basket_items: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return the items in at least `min_shared` baskets, each with an order-preserving `code`.

    `home` is shuffled with every occurrence of an item, so it is only assigned when the basket is
    large and accounts for most of the item's pairs. An item with no home is a guest in all of its
    baskets and is paired with every item in them.

    Items that share only their home basket all tie, so only its first k + 1 items can reach a top k
    through that basket alone. Those items are not assigned a home either.
    """
    home_expr = "struct(size, basket AS home, weight AS home_weight)"
    # Materialize first: a sort reads its input twice, once to sample the range partition bounds.
    sorted_items = materialize(
        basket_items.groupBy("item")
        .agg(
            F.sum("weight").alias("baskets"),
            F.sum("size").alias("pairs"),
            F.expr(f"max({home_expr}) FILTER (WHERE size > {SHORT_BASKET}) AS longest"),
            F.min(F.xxhash64("basket")).alias("cluster"),
        )
        .filter(F.col("baskets") >= min_shared)
        .withColumn("longest", F.expr("IF(longest.size > pairs / 2, longest, NULL)"))
        .select("item", "baskets", "cluster", "longest.home", "longest.home_weight")
    ).orderBy("item")
    items, item_count = CountedDataFrame.of(
        sorted_items.withColumn("code", F.monotonically_increasing_id())
    )
    first_per_home = top_k(
        items.filter(F.col("home_weight") >= min_shared), ["home"], ["code"], k + 1
    )
    has_home = "home IS NOT NULL AND place IS NULL"
    return (
        broadcast_or_skew_join(
            items, first_per_home.select("code", "place"), item_count, "code", "left"
        )
        .withColumn("home_weight", F.expr(f"IF({has_home}, home_weight, 0)"))
        .withColumn("home", F.expr(f"IF({has_home}, home, {NO_HOME})"))
        .drop("place")
    )


def _filter_baskets_with_guests(encoded_items: DataFrame) -> DataFrame:
    """Keep rows of baskets with guests, adding the basket's `size`, `guests` and minimum `cluster`."""
    basket_stats = encoded_items.groupBy("basket").agg(
        F.count("*").alias("size"),
        F.count_if("is_guest").alias("guests"),
        F.min("cluster").alias("cluster"),
    )
    return CountedDataFrame.of(basket_stats.filter("guests > 0")).joined_to(
        encoded_items.drop("cluster"), "basket"
    )


def _build_work_blocks(encoded_items: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Build bounded arrays of `subjects` and the items to pair them with, partitioned by `block`."""
    use_full_pairing = F.expr(f"guests = size AND size <= {PIECE_SIZE}")
    pair_lists = _build_full_pair_lists(
        encoded_items.filter(use_full_pairing), layout
    ).unionByName(
        _build_chunked_pair_lists(encoded_items.filter(~use_full_pairing), layout)
    )
    return pair_lists.repartitionById(layout.blocks, "block")


def _build_full_pair_lists(encoded_items: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Pair all items in each basket. Both sides hold the same items, so one shuffle builds both."""
    return (
        layout.lanes.joined_to(encoded_items.drop("cluster"), "code")
        .select(
            "basket",
            "weight",
            layout.block("basket"),
            F.expr(f"{_SUBJECT_EXPR} AS subject"),
        )
        .repartition(layout.blocks, "basket")
        .groupBy("basket", "weight", "block")
        .agg(F.collect_list("subject").alias("subjects"))
        .groupBy("basket", "weight")
        .agg(F.expr("collect_list((block, subjects)) AS lists"))
        .withColumn("partners", F.flatten("lists.subjects"))
        .selectExpr(
            "inline(lists)",
            "weight",
            "partners.code AS codes",
            "partners.home AS homes",
        )
    )


def _build_chunked_pair_lists(
    encoded_items: DataFrame, layout: _BlockLayout
) -> DataFrame:
    """Pair guest items with the whole basket and other items with guests only, in chunks."""
    # Guest chunks are numbered from 0 upward, and home item chunks from -1 downward.
    num_guest_chunks = f"ceil(guests / {PIECE_SIZE})"
    num_home_chunks = f"ceil((size - guests) / {PIECE_SIZE})"
    chunk_id_expr = f"IF(is_guest, pmod(hash(code), {num_guest_chunks}), ~pmod(hash(code), {num_home_chunks}))"
    partners = (
        encoded_items.groupBy("basket", F.expr(chunk_id_expr).alias("piece"))
        .agg(F.expr("collect_list(struct(code, home)) AS partners"))
        .selectExpr(
            "basket", "piece", "partners.code AS codes", "partners.home AS homes"
        )
    )
    target_chunks_expr = f"explode(sequence(IF(is_guest, -{num_home_chunks}, 0), {num_guest_chunks} - 1))"
    subjects = (
        layout.lanes.joined_to(encoded_items.drop("cluster"), "code")
        .withColumn("piece", F.expr(target_chunks_expr))
        .groupBy(
            "basket",
            "weight",
            "piece",
            F.expr(f"pmod(xxhash64(code), ceil(size / {PIECE_SIZE})) AS chunk"),
            layout.block("basket, piece"),
        )
        .agg(F.expr(f"collect_list({_SUBJECT_EXPR}) AS subjects"))
    )
    pair_lists = skew_join(subjects, partners, ["basket", "piece"])
    return pair_lists.select("block", "weight", "subjects", "codes", "homes")


def _plan_block_layout(encoded_items: DataFrame) -> _BlockLayout:
    """Compute each item's `cluster` and the number of blocks needed per cluster and per item.

    The cluster is a MinHash of the baskets within two hops, so co-occurring items usually share it.
    """
    items, metrics = materialize_measured(
        encoded_items.groupBy("code").agg(
            F.expr("sum(IF(is_guest, size, guests)) AS work"),
            F.min("cluster").alias("cluster"),
        ),
        work=F.sum(F.col("work").cast("double")),
        most=F.max("work"),
        items=F.count("*"),
    )
    num_blocks = choose_task_count(
        encoded_items.sparkSession, metrics["work"] or 0, PAIRS_PER_BLOCK
    )
    work_per_block = ceil((metrics["work"] or 1) / num_blocks)
    clusters = items.groupBy("cluster").agg(
        F.ceil(F.sum("work") / work_per_block).alias("lanes")
    )
    allocations = broadcast_or_skew_join(
        items, clusters, metrics["items"], "cluster"
    ).selectExpr("code", "cluster", "lanes", f"ceil(work / {work_per_block}) AS shards")
    return _BlockLayout(
        CountedDataFrame(allocations, metrics["items"]),
        num_blocks,
        (metrics["most"] or 0) > work_per_block,
    )
