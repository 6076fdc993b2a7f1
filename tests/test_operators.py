"""Tests for the skew-resistant operators, using Python reference results and hot keys."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlist_engine.operators import (
    cooccurrence,
    joins,
    pair_counting,
    pairs,
    set_similarity,
)
from playlist_engine.operators.groups import get_latest_records, top_k
from playlist_engine.operators.ordered import OrderedGroups, as_of_join
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_rows,
    timestamp_at,
    get_final_plan,
    settings,
)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=6)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id", "xxhash64(id) AS payload"
    )


def test_latest_records_and_top_k_reduce_groups_before_shuffle(hot_rows):
    before_shuffle = get_final_plan(
        get_latest_records(hot_rows, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "partial_max_by" in before_shuffle
    plan = get_final_plan(top_k(hot_rows, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, hot_rows, how
):
    lookup_df = hot_rows.groupBy("key").agg(F.max("id").alias("last_id"))

    def max_per_key(joined_df):
        return joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))

    with settings(spark, SKEW_JOIN_SETTINGS):
        expected_df = max_per_key(hot_rows.join(lookup_df, "key", how))
        result_df = max_per_key(joins.skew_join(hot_rows, lookup_df, "key", how))
        assert "skew=true" in get_final_plan(result_df)
        assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_broadcast_respects_size_limits(scattered):
    df = scattered.range(100)
    keys_df = scattered.range(3)
    assert joins.prefilter_by_keys(df, keys_df, 3).count() == 3
    assert joins.prefilter_by_keys(df, keys_df, joins.MAX_BROADCAST_KEYS + 1) is df
    for size, is_broadcast in [(3, True), (joins.MAX_BROADCAST_ROWS + 1, False)]:
        joined_df = df.join(joins.broadcast_if_small(keys_df, size), "id")
        assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast


def test_ordered_scans_handle_groups_spanning_slices(scattered):
    rng = Random(0)
    keys = [None, None, None, "a", "hot", "hot", "hot", "hot", "hot", "z"]
    rows = [
        (rng.choice(keys), n, n if rng.random() < 0.03 else None) for n in range(1000)
    ]
    expected, seen = [], defaultdict(list)
    for key, n, value in rows:
        prior_values = [prior for prior in seen[key] if prior is not None]
        run_number = len(prior_values) + (value is not None)
        previous = prior_values[-1] if prior_values else None
        expected.append(
            (key, n, value, len(seen[key]), sum(prior_values), previous, run_number)
        )
        seen[key].append(value)

    df = scattered.createDataFrame(rows, "key STRING, n INT, value INT")
    ordered = OrderedGroups.of(df, ["key"], ["n"])
    scanned = (
        ordered.position("position")
        .sum_before("sum", "value")
        .previous("previous", "value")
        .run_number("run", F.col("value") >= 0)
    )
    assert_rows(scanned.rows, expected)
    slice_sizes = ordered.sliced.groupBy("_slice").count().collect()
    assert max(row["count"] for row in slice_sizes) < 350


def test_only_boundary_groups_carry_state_across_slices(scattered):
    df = scattered.range(20_000).selectExpr("id div 7 AS key", "id")
    ordered = OrderedGroups.of(df, ["key"], ["id"])
    assert ordered.slices > 1 and ordered.edges.count() == 2 * ordered.slices
    assert (
        ordered.position("position").rows.filter("position = id % 7").count() == 20_000
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_record(scattered, forward):
    rng = Random(1)

    def make_events(count):
        keys = [None, "a", "hot", "hot", "hot"]
        return [
            (rng.choice(keys), timestamp_at(hours=rng.randrange(30)), n)
            for n in range(count)
        ]

    def find_nearest(key, time):
        candidates = [(t, n) for k, t, n in right_rows if k == key and k is not None]
        if forward:
            return min(
                [record for record in candidates if record[0] >= time], default=None
            )
        return max([record for record in candidates if record[0] <= time], default=None)

    left_rows = make_events(300)
    right_rows = make_events(40)
    dfs = [
        scattered.createDataFrame(rows, "key STRING, time TIMESTAMP, n BIGINT")
        for rows in (left_rows, right_rows)
    ]
    joined_df = as_of_join(*dfs, "key", ("time", "n"), ("time", "n"), forward)
    assert_rows(
        joined_df,
        [(key, time, n, find_nearest(key, time)) for key, time, n in left_rows],
    )


def test_explode_pairs_handles_arrays_spanning_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    arrays = [None, [], [1], [2, 1], list(range(8)), list(range(13, 0, -1))]
    df = spark.createDataFrame(enumerate(arrays), "n INT, members ARRAY<INT>")
    expected = [
        (n, *pair)
        for n, row in enumerate(arrays)
        for pair in combinations(sorted(row or []), 2)
    ]
    assert_rows(pairs.explode_pairs(df, "members", "a", "b"), expected)


def random_baskets(seed: int) -> dict[str, set[str]]:
    """Generate mostly small baskets with a hot item, plus large, duplicate and similar ones."""
    rng = Random(seed)
    items = ["", "😀", "\uffee", *[f"i{n}" for n in range(150)]]
    sizes = [rng.choice([1, 2, 3, 5, 9]) for _ in range(60)] + [40, 60, 120, 130]
    baskets = [
        set(rng.sample(items, size) + ["hot"] * rng.randrange(2)) for size in sizes
    ]
    baskets += [baskets[5]] * 9
    baskets += [
        set(sorted(basket)[len(basket) // 3 :]) | {"new"} for basket in baskets[40:64]
    ]
    return {f"b{n}": basket for n, basket in enumerate(baskets)}


def make_members_df(spark, baskets):
    rows = [(name, item) for name, basket in baskets.items() for item in basket]
    return spark.createDataFrame(rows, "name STRING, member STRING")


def brute_force_cooccurrences(baskets, k: int, min_shared: int) -> list[tuple]:
    items = sorted(set().union(*baskets.values()))
    incidence = np.array(
        [[item in basket for item in items] for basket in baskets.values()], float
    )
    expected = []
    for item_idx, counts in enumerate((incidence.T @ incidence).astype(int).tolist()):
        basket_count, counts[item_idx] = counts[item_idx], 0
        top_indices = np.argsort(np.negative(counts), kind="stable")[:k]
        expected += [
            (items[item_idx], rank, items[other_idx], counts[other_idx], basket_count)
            for rank, other_idx in enumerate(top_indices, start=1)
            if counts[other_idx] >= min_shared
        ]
    return expected


@pytest.mark.parametrize(
    "min_shared, limits",
    [
        (2, {}),
        (1, {"PIECE_SIZE": 16}),
        (2, {"PAIRS_PER_BLOCK": 400}),
        (3, {"PIECE_SIZE": 7, "PAIRS_PER_BLOCK": 4000}),
    ],
)
def test_top_cooccurrences_are_exact_for_any_partitioning(
    spark, monkeypatch, min_shared, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(cooccurrence, name, value)
    monkeypatch.setattr(pair_counting, "PAIRS_PER_BATCH", 500)
    baskets = random_baskets(seed=min_shared) | dict.fromkeys("xyz", set("abcdefgh"))
    result_df = cooccurrence.top_cooccurring_items(
        make_members_df(spark, baskets), 3, min_shared
    )
    assert_rows(result_df, brute_force_cooccurrences(baskets, 3, min_shared))


def test_cooccurrences_are_exact_when_hot_item_is_split(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_BLOCK", 200)
    baskets = {f"b{n}": {"hot", f"i{n // 3}", f"j{n // 2}"} for n in range(300)}
    result_df = cooccurrence.top_cooccurring_items(make_members_df(spark, baskets), 3)
    assert_rows(result_df, brute_force_cooccurrences(baskets, 3, 2))


def test_cooccurrence_scales_to_many_large_baskets(spark):
    """70 baskets of 3,000 items each appear twice, giving over a billion pairs if materialized."""
    members_df = spark.range(420_000).selectExpr("id div 3000", "id % 210000")
    result_df = cooccurrence.top_cooccurring_items(members_df, 1)
    first_item = "item - item % 3000"
    is_correct = f"shared = 2 AND other = {first_item} + IF(item = {first_item}, 1, 0)"
    assert result_df.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        210_000,
        210_000,
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 2 / 3, 1.0])
def test_finds_all_identical_sets_and_nearly_all_similar_sets(
    scattered, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "ITEMS_PER_PIECE", 8)
    monkeypatch.setattr(set_similarity, "COPIES_PER_CHUNK", 3)
    baskets = random_baskets(seed=7)
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sorted(baskets.items()), 2)
        if len(set_a & set_b) / len(set_a | set_b) >= threshold
    }
    actual = set_similarity.find_similar_sets(
        make_members_df(scattered, baskets), threshold
    ).collect()
    non_identical = {pair for pair in expected if pair[3] < 1}
    missed = expected - set(actual)
    assert len(actual) == len(expected) - len(missed)
    assert missed <= non_identical and len(missed) <= 0.05 * len(non_identical)


def test_sets_of_frequent_items_generate_few_candidate_pairs(spark, reported):
    rng = Random(3)
    baskets = {f"p{n}": set(map(str, rng.sample(range(1000), 24))) for n in range(4000)}
    assert set_similarity.find_similar_sets(
        make_members_df(spark, baskets), 0.5
    ).isEmpty()
    assert reported("similar sets")["candidates"] < 10_000
