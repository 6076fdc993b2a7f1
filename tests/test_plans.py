"""Tests for physical plan properties that matter at scale."""

from __future__ import annotations

import re
from hashlib import sha1

import pytest

from playlist_engine.jobs import JOBS
from playlist_engine.plans.albums.rankings import top_by_track_count
from playlist_engine.plans.catalog import flatten
from playlist_engine.sources.tables import read_table
from tests.support import (
    SKEW_JOIN_SETTINGS,
    album,
    assert_matches_sql,
    entries,
    get_final_plan,
    settings,
    document_row,
    track,
    write_tables,
)


@pytest.fixture(autouse=True)
def unabridged_scans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture(scope="module")
def hit_album_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hit-album")
    keys = ["hit", *[f"n{n}" for n in range(500)]]
    for part in range(4):
        entry_rows = []
        for n in range(2000):
            tracks = [track(key, key) for key in ("hit", keys[1 + n % 500])]
            entry_rows += entries(sha1(f"{part} {n}".encode()).hexdigest(), tracks)
        write_tables(data_dir, playlist_entries=entry_rows)
    albums = [document_row(album(key, [key])) for key in keys]
    return write_tables(
        data_dir,
        album_docs=albums,
        track_docs=[document_row(track(key)) for key in keys],
    )


def test_flattening_does_not_shuffle(spark, odd_dir):
    entries_df = read_table(spark, odd_dir, "playlist_entries")
    albums_df = flatten.flatten_albums(read_table(spark, odd_dir, "album_docs"))
    assert "Exchange" not in get_final_plan(flatten.extract_entry_metadata(entries_df))
    assert "Exchange" not in get_final_plan(flatten.explode_artist_credits(entries_df))
    assert "Exchange" not in get_final_plan(
        flatten.album_tracks(albums_df, distinct=True)
    )


def test_skewed_playlist_with_tied_albums_is_split_across_tasks(spark, tmp_path):
    for part in range(4):
        keys = [sha1(f"{part} {n}".encode()).hexdigest() for n in range(1500)]
        entry_rows = entries("huge", [track(None, key) for key in keys])
        entry_rows += [
            entry for key in keys[:300] for entry in entries(key, [track(None, key)])
        ]
        albums = [document_row(album(key, ["hit"])) for key in keys]
        write_tables(tmp_path, playlist_entries=entry_rows, album_docs=albums)
    data_dir = write_tables(tmp_path, track_docs=[document_row(track("hit"))])
    with settings(spark, SKEW_JOIN_SETTINGS):
        result_df = JOBS["suggest_album_tracks"](spark, data_dir)
        assert re.search(r"skew=true.*best", get_final_plan(result_df))
        assert_matches_sql(JOBS["suggest_album_tracks"], result_df, data_dir)


def test_top_albums_avoid_full_sort(spark, odd_dir):
    plan = get_final_plan(top_by_track_count(flatten.playlist_metadata(spark, odd_dir)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_endpoint_and_status_filters_are_pushed_down(spark, odd_dir):
    plan = get_final_plan(JOBS["check_playlist_payloads"](spark, odd_dir))
    assert (
        "EqualTo(endpoint,playlists)" in plan
        and "GreaterThanOrEqual(status,200)" in plan
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("rank_albums_by_playlist_entries", "artists"),
        ("avg_popularity_by_album", "artists"),
        ("expand_to_album_tracks", "duration_ms"),
        ("top_albums_per_playlist", "artists"),
        ("track_features_by_playlist", "artists"),
        ("playlist_profile", "track_number"),
        ("curator_taste", "album"),
        ("audit_album_completeness", "name"),
    ],
)
def test_jobs_prune_nested_fields_and_stay_distributed_in_the_jvm(
    scattered, odd_dir, name, unread
):
    plan = get_final_plan(JOBS[name](scattered, odd_dir))
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert read_schemas and not any(f"{unread}:" in schema for schema in read_schemas)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Arrow", plan
    )
