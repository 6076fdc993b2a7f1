"""Test co-occurrence shuffle behavior and edge-case handling."""

from __future__ import annotations

import pytest

from playlist_engine.operators import cooccurrence
from playlist_engine.operators.joins import skew_join
from playlist_engine.plans.tracks.companions import track_cooccurrence
from tests.support import assert_matches_sql, assert_rows, entries, track
from tests.test_operators import (
    brute_force_cooccurrences,
    make_members_df,
    random_baskets,
)


def test_joins_item_lists_only_for_large_baskets(spark, monkeypatch):
    right_dfs = []

    def skew_join_spy(left_df, right_df, on):
        right_dfs.append(right_df)
        return skew_join(left_df, right_df, on)

    monkeypatch.setattr(cooccurrence, "skew_join", skew_join_spy)
    baskets = random_baskets(seed=1) | {"long": {f"i{n}" for n in range(400)}}
    result = cooccurrence.top_cooccurring_items(make_members_df(spark, baskets), 3)
    assert_rows(result, brute_force_cooccurrences(baskets, 3, 2))
    assert right_dfs[0].select("basket").distinct().count() == 1


@pytest.mark.parametrize(
    "min_shared, limits",
    [(1, {"PIECE_SIZE": 16}), (2, {"PAIRS_PER_BLOCK": 400}), (3, {"PIECE_SIZE": 7})],
)
def test_counts_are_exact_for_items_with_and_without_assigned_block(
    spark, monkeypatch, min_shared, limits
):
    for name, value in {"SHORT_BASKET": 2, **limits}.items():
        monkeypatch.setattr(cooccurrence, name, value)
    baskets = random_baskets(seed=min_shared) | dict.fromkeys("xyz", set("abcdefgh"))
    baskets |= {"housemates": {"g", "h", "hot"}}
    result = cooccurrence.top_cooccurring_items(
        make_members_df(spark, baskets), 3, min_shared
    )
    assert_rows(result, brute_force_cooccurrences(baskets, 3, min_shared))


def test_handles_nulls_duplicates_and_empty_ids(spark, data_dir_of):
    playlists = {
        "": ["a", "a", "", None, "b", "c", "d"],
        "copy": ["d", "c", "b", "", "a", track(None)],
        "part": ["a", "b", "b", "rare"],
        "alone": ["a", "a"],
        "dead": [None, track(None)],
    }
    entry_rows = [
        row
        for playlist_id, items in playlists.items()
        for row in entries(playlist_id, items)
    ]
    data_dir = data_dir_of(playlist_entries=entry_rows)
    result = track_cooccurrence(spark, data_dir)
    assert assert_matches_sql(track_cooccurrence, result, data_dir) == 20
