"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlist_engine.llm.dedup import verification
from playlist_engine.llm.dedup.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from playlist_engine.llm.dedup.sketches import (
    FALSE_NEGATIVE_RATE,
    LshBanding,
    compute_fast_sketches,
)
from playlist_engine.llm.jobs import near_duplicates
from playlist_engine.operators.counted import CountedDataFrame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    lower,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows, collect_multiset


def shingles(text) -> set:
    words = split_on_whitespace(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def label_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label < max_label
            else labels
        )
    return labels


def brute_force_clusters(shingle_sets: list[set]) -> list[int]:
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    )
    return label_components(len(shingle_sets), edges)


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_without_bias(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=(400, size * 3 // 2), dtype=np.uint64)
    left_sketches, right_sketches = (
        compute_fast_sketches(list(s), 64)
        for s in (hashes[:, :size], hashes[:, -size:])
    )
    assert left_sketches.max() < 2**56
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < 1.2 * (1 / 3) * (2 / 3) / 64
    assert (
        compute_fast_sketches([hashes[7, :size][::-1]], 64) == left_sketches[7]
    ).all()


@pytest.mark.parametrize("threshold", [0.02, 0.5, 0.8, 0.85, 1])
def test_lsh_banding_bounds_false_negative_rate_at_threshold(threshold):
    bands, rows_per_band = LshBanding.for_threshold(threshold)
    assert (1 - threshold**rows_per_band) ** bands <= FALSE_NEGATIVE_RATE


def test_clusters_match_brute_force(scattered):
    rng = Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b c",
        "é",
        "É",
        "a " * 5,
        "a " * 9,
        "a " * 4,
    ]
    words = random_text(rng, 400).split()
    texts += [" ".join(words[:n_words]) for n_words in (24, 21, 18)]
    texts += [" ".join(words[start : start + 100]) for start in range(50, 300, 6)]
    shared_prefix = random_text(rng, 80)
    original_words = random_text(rng, 150).split()
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(4, 30))}" for _ in range(60)
    ]
    for _ in range(80):
        edit_positions = {rng.randrange(150) for _ in range(rng.randrange(5))}
        texts.append(
            " ".join(
                "x" if i in edit_positions else word
                for i, word in enumerate(original_words)
            )
        )
    long_text = random_text(rng, 3000)
    texts += [f"{long_text} " * 150, f"{long_text} end"]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    labels = brute_force_clusters(shingle_sets)
    expected = [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]
    assert_rows(cluster_near_duplicates(documents(scattered, texts), 0.85), expected)


@pytest.fixture
def settled_in_small_tiles(spark, monkeypatch):
    """Return a function that computes final cluster labels from initial ones, using small tiles.

    Every shingle set is placed in every LSH bucket.
    """
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 10 * verification.MIN_WEIGHT)

    def merge_clusters(
        shingle_sets: list[set], initial_labels: list[int], n_buckets: int = 1
    ) -> list[int]:
        shingles_df = spark.createDataFrame(
            [
                (i, sorted(shingle_set), i, initial_labels[i])
                for i, shingle_set in enumerate(shingle_sets)
            ],
            "doc_id long, shingles array<long>, set_hash long, class_id long",
        )
        bucket_expr = f"explode(sequence(-1L, -{n_buckets}L)) AS bucket"
        edges_df = verification.find_cross_cluster_edges(
            shingles_df.selectExpr(
                bucket_expr,
                "doc_id",
                "0L AS pivot",
                f"{len(shingle_sets)} AS bucket_size",
            ),
            shingles_df.drop("class_id"),
            CountedDataFrame.of(shingles_df.select("doc_id", "class_id")),
            Fraction(85, 100),
        )
        return label_components(
            len(shingle_sets), [*enumerate(initial_labels), *edges_df.collect()]
        )

    return merge_clusters


def test_splitting_bucket_into_tiles_preserves_clusters(settled_in_small_tiles):
    rng = Random(12)
    starts = [*range(0, 120, 4), 122, *rng.sample(range(140, 900), 70)]
    shingle_sets = [set(range(start, start + 100)) for start in starts]
    initial_labels = [0 if i < 30 else i for i in range(len(shingle_sets))]
    assert settled_in_small_tiles(shingle_sets, initial_labels) == brute_force_clusters(
        shingle_sets
    )


@pytest.mark.parametrize("has_bridge", [False, True])
def test_tiled_verification_is_bounded_for_two_large_similar_clusters(
    settled_in_small_tiles, reported, has_bridge
):
    shingle_sets = [{*range(100), 1000 + n} for n in range(200)]
    shingle_sets += [{*range(10, 110), 2000 + n} for n in range(199)]
    shingle_sets.append(set(range(5, 105) if has_bridge else range(10, 110)))
    shingle_sets += [set(range(-6, 94)), set(range(-12, 88)), set(range(22, 122))]
    labels = settled_in_small_tiles(
        shingle_sets, [0] * 200 + [200] * 200 + [400, 401, 402], n_buckets=5
    )
    assert labels == brute_force_clusters(shingle_sets)
    assert (labels[200] == 0) == has_bridge
    assert reported("near-duplicate verification")["in_tiles"] < (
        20_000 if has_bridge else 500
    )


def test_single_tile_group_is_verified_once_across_bands(spark, reported):
    shingle_sets = [{*range(100), 1000 + n} for n in range(300)]
    shingle_sets += [set(range(-6, 94)), set(range(-12, 88)), set(range(12, 112))]
    initial_labels = [0] * 300 + [300, 301, 302]
    shingles_df = spark.createDataFrame(
        [
            (i, sorted(shingle_set), i, initial_labels[i])
            for i, shingle_set in enumerate(shingle_sets)
        ],
        "doc_id long, shingles array<long>, set_hash long, class_id long",
    )
    members_df = shingles_df.selectExpr(
        "explode(sequence(-1L, -20L)) AS bucket",
        "doc_id",
        "0L AS pivot",
        "302 AS bucket_size",
    ).filter("doc_id <> -bucket")
    clusters = CountedDataFrame.of(shingles_df.select("doc_id", "class_id"))
    edges_df = verification.find_cross_cluster_edges(
        members_df, shingles_df.drop("class_id"), clusters, Fraction(85, 100)
    )
    labels = label_components(
        len(shingle_sets), [*enumerate(initial_labels), *edges_df.collect()]
    )
    assert labels == brute_force_clusters(shingle_sets) == [0] * 302 + [302]
    assert reported("near-duplicate verification")["in_tiles"] < 400


def test_dedup_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    ids = [1, 1, 2, None, None, 3, 4, 5, 5]
    texts = ["a", "a", "A", "a", "a", None, None, "b", "c"]
    docs_df = documents(spark, texts, ids).withColumns(
        {"exception": F.lit(1), "kept": F.lit(False)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, "a"),
        (None, "a"),
        (None, "a"),
        (3, None),
        (4, None),
        (5, "b"),
        (5, "c"),
    ]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_job_matches_sql(near_duplicates, spark, sample_dir)
