"""Test that approximate aggregates stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from playlist_engine.functions.dates import release_year
from playlist_engine.plans.artists.reach import approx_artist_reach, estimate_reach
from playlist_engine.plans.tracks.trends import QUANTILES, approx_duration_quantiles
from playlist_engine.sources.store import read_stored_table
from playlist_engine.sources.tables import read_table
from tests.odd_catalog import EPOCH
from tests.support import (
    assert_rows,
    timestamp_at,
    entries,
    collect_rows,
    read_table_rows,
    track,
)


def compute_expected_reach(data_dir: str) -> dict[tuple, tuple]:
    """Return exact distinct playlist and curator counts by artist and period."""
    playlists = defaultdict(set)
    curators = defaultdict(set)
    for row in read_table_rows(data_dir, "playlist_entries"):
        month = (
            f"{row['added_at']:%Y-%m}"
            if (row["added_at"] or EPOCH) > EPOCH
            else "unknown"
        )
        credits = (row["item"] or {}).get("artists") or []
        artist_ids = {artist and artist["id"] for artist in credits} - {None}
        for key in product(artist_ids, [month, "all"]):
            playlists[key].add(row["playlist_id"])
            curators[key].add(row["added_by"])
    return {
        key: (len(playlists[key]), len(curators[key] - {None})) for key in playlists
    }


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_reach_estimates_are_within_tolerance(scattered, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = compute_expected_reach(data_dir)
    estimates = collect_rows(approx_artist_reach(scattered, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=1)
        assert [count == 0 for count in row[2:]] == [
            count == 0 for count in exact[row[:2]]
        ]


def test_estimates_reach_for_date_range_from_stored_sketches(
    spark, data_dir_of, tmp_path
):
    tracks = [track("t", artists=["ada", "ada"])]
    additions = [("p", 0), ("p", 31), ("q", 31), ("r", 62)]
    entry_rows = [
        entries(playlist_id, tracks, added_at=timestamp_at(days=days))[0]
        for playlist_id, days in additions
    ]
    approx_artist_reach(spark, data_dir_of(playlist_entries=entry_rows), str(tmp_path))
    sketches_df = read_stored_table(spark, str(tmp_path)).filter(
        "period BETWEEN '2026-01' AND '2026-02'"
    )
    assert_rows(estimate_reach(sketches_df), [("ada", 2, 0)])


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_duration_quantiles_are_observed_values_within_rank_error(
    scattered, request, tables
):
    data_dir = request.getfixturevalue(tables)
    year = release_year("item.album.release_date")
    durations = dict(
        read_table(scattered, data_dir, "playlist_entries")
        .filter("item.duration_ms IS NOT NULL")
        .groupBy(year - year % 10)
        .agg(F.sort_array(F.collect_list("item.duration_ms")))
        .collect()
    )
    rows = collect_rows(approx_duration_quantiles(scattered, data_dir))
    assert {row[:2] for row in rows} == {
        (decade, len(values)) for decade, values in durations.items()
    }
    for decade, count, *estimates in rows:
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert estimate in durations[decade]
            assert (
                bisect_left(durations[decade], estimate)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect_right(durations[decade], estimate)
                >= (quantile - 0.002) * count - 1
            )
