"""Tests for oversized buckets in the Jaccard self-join."""

from __future__ import annotations

from random import Random

import pytest

from playlist_engine.operators import set_similarity
from tests.support import assert_rows, collect_rows


def test_item_in_every_set_does_not_cause_candidate_explosion(spark, reported):
    """Only sets 0 and -1 have a Jaccard similarity above 1/3, although all sets share item 0."""
    members_df = spark.range(1, 1500).selectExpr("id", "explode(array(0L, id)) AS item")
    similar_rows = [(0, 0), (0, -1), (-1, 0), (-1, -1), (-1, -2)]
    result_df = set_similarity.find_similar_sets(
        members_df.union(spark.createDataFrame(similar_rows)), 0.5
    )
    assert_rows(result_df, [(-1, 0, 2, 2 / 3)])
    assert reported("similar sets")["candidates"] < 1500


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_bucket_splitting_preserves_similar_pairs(
    spark, monkeypatch, reported, threshold
):
    rng = Random(5)
    zipf_weights = [1 / rank for rank in range(1, 201)]
    rows = {
        (n, item)
        for n in range(400)
        for item in rng.choices(range(200), zipf_weights, k=rng.randint(1, 9))
    }
    members_df = spark.createDataFrame(sorted(rows), "name INT, member INT")
    monkeypatch.setattr(set_similarity, "CROWD", 400)
    baseline_pairs = collect_rows(
        set_similarity.find_similar_sets(members_df, threshold)
    )
    baseline_candidates = reported("similar sets")["candidates"]
    monkeypatch.setattr(set_similarity, "CROWD", 1)
    assert_rows(set_similarity.find_similar_sets(members_df, threshold), baseline_pairs)
    assert (
        baseline_pairs
        and reported("similar sets")["candidates"] < baseline_candidates / 2
    )
