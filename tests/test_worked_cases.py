"""Tests for ties, nulls and boundary conditions in the reporting jobs, with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from playlist_engine.jobs import JOBS
from playlist_engine.plans.catalog.stored import STALE_BEFORE
from tests.support import (
    album,
    assert_rows,
    timestamp_at,
    entries,
    playlist,
    reply,
    document_row,
    track,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def run(spark, data_dir_of):
    def run_job(name: str, options: dict | None = None, **tables):
        return JOBS[name](spark, data_dir_of(**tables), **(options or {}))

    return run_job


def make_album_entries(playlist_id: str, album_ids, **fields) -> list[dict]:
    return entries(
        playlist_id, [track(None, album_id) for album_id in album_ids], **fields
    )


def test_document_fetched_at_stale_cutoff_is_fresh(run):
    plan_df = run(
        "plan_fetch_keys",
        playlist_entries=make_album_entries("p", ["a", "a", "b", "", None]),
        album_docs=[
            document_row(album("a", [*"tt", "", None]), STALE_BEFORE),
            document_row(album("c", "u")),
        ],
        track_docs=[document_row(track("t"), STALE_BEFORE - timedelta(microseconds=1))],
    )
    expected = [("a", 2, "fresh"), ("b", 1, "missing"), ("t", 2, "stale")]
    assert_rows(plan_df.select("resource_id", "mentions", "state"), expected)


def test_backlog_counts_failures_after_last_success_with_tied_timestamps(run):
    history = [
        reply("albums", "a", *args) for args in [(None, 500), ({"x": 1},), ("{}",)]
    ]
    timeout = reply("albums", "a", status=None, fetched_at=timestamp_at(hours=1))
    recovered = [reply("albums", "b", status=404), reply("albums", "b", {"x": 1})]
    responses = [
        timeout,
        timeout,
        *history,
        *recovered,
        reply("albums", "", status=400),
    ]
    backlog_df = run("dead_letter_backlog", api_responses=responses)
    assert_rows(
        backlog_df,
        [("albums", "a", 2, timestamp_at(), timestamp_at(hours=1), None, True)],
    )


def test_chart_weeks_start_on_monday_and_keep_previous_rank_outside_top_k(run):
    entry_rows = make_album_entries("p", "bba", added_at=timestamp_at(microseconds=-1))
    for added_at in (timestamp_at(), timestamp_at(weeks=2), EPOCH, None):
        entry_rows += make_album_entries("q", "b", added_at=added_at)
    assert_rows(
        run("weekly_album_chart", {"k": 1}, playlist_entries=entry_rows),
        [
            (date(2025, 12, 29), 1, "a", 1, None),
            (date(2026, 1, 5), 1, "b", 1, 2),
            (date(2026, 1, 19), 1, "b", 1, None),
        ],
    )


def test_album_summary_interpolates_median_and_breaks_ties_by_lowest_id(run):
    track_metrics = {"x": (1000, 7), "y": (2001, 7), "w": (None, None)}
    summary_df = run(
        "album_summary",
        album_docs=[
            document_row(album("a", "wxyyz", popularity=3)),
            document_row(album("empty")),
        ],
        track_docs=[
            document_row(track(t, duration_ms=ms, popularity=p))
            for t, (ms, p) in track_metrics.items()
        ],
    )
    empty_album_row = ("empty", None, None, 0, None, None, None, None)
    assert_rows(summary_df, [("a", None, 3, 3, 3.001, 1.5005, 7, "x"), empty_album_row])


def test_entries_without_track_id_are_not_deduplicated(run):
    entry_rows = entries("p", [None, "a", track(None), "a", track(None), "A"])
    deduped_df = run("dedupe_playlist_entries", playlist_entries=entry_rows[::-1])
    expected = [("a", 0, 2), (None, 1, 1), (None, 2, 1), ("A", 3, 1)]
    assert_rows(deduped_df.select("track_id", "new_pos", "copies"), expected)


def test_playlist_changes_ignores_responses_without_items_array(run):
    bodies = {
        "p": playlist(*map(track, "cba")),
        "emptied": playlist(),
        "odd": {"items": None},
    }
    changes_df = run(
        "playlist_changes",
        playlist_entries=entries("p", "aab")
        + entries("emptied", "a")
        + entries("odd", "a"),
        api_responses=[reply("playlists", key, body) for key, body in bodies.items()],
    )
    expected = [("p", "a", 2, 1, "recounted"), ("p", "c", 0, 1, "added")]
    assert_rows(changes_df, [*expected, ("emptied", "a", 1, 0, "removed")])


def test_top_albums_ranks_album_with_null_track_ids_but_excludes_empty_album(run):
    tracks_by_album = {"b": "xxy", "a": "xy", "nulls": [None], "empty": []}
    ranked_df = run(
        "top_albums_per_playlist",
        playlist_entries=make_album_entries("p", [*tracks_by_album, "unknown"]),
        album_docs=[document_row(album(*args)) for args in tracks_by_album.items()],
    )
    expected = [(1, "a", 2), (2, "b", 2), (3, "nulls", 0)]
    assert_rows(ranked_df.select("place", "album_id", "track_count"), expected)


@pytest.fixture
def shared_track() -> dict:
    """Return tables where track x is on albums a and b, but its playlist entries reference only a."""
    popularity_by_track = {"x": 9, "y": 5, "z": 5, "n": None}
    return {
        "playlist_entries": entries(
            "p", [track("x", "a"), track("x", "a"), track("stray", "b")]
        ),
        "album_docs": [
            document_row(album("a", "xxzq", release_date="2021-02-29")),
            document_row(
                album("b", ["x", "z", "y", "n", None], release_date="2020-02")
            ),
        ],
        "track_docs": [
            document_row(track(key, popularity=score))
            for key, score in popularity_by_track.items()
        ],
    }


def test_coverage_counts_track_only_for_album_referenced_by_entry(run, shared_track):
    coverage_df = run("playlist_album_coverage", **shared_track)
    assert_rows(coverage_df, [("p", "a", 3, 1, 1 / 3), ("p", "b", 4, 0, 0)])


def test_features_flag_playlist_track_on_every_album_listing_it(run, shared_track):
    features_df = run("track_features_by_playlist", **shared_track)
    expected = [("a", key, None, key == "x") for key in "xz"]
    expected += [("b", key, 2020, key == "x") for key in "xzyn"]
    assert_rows(
        features_df.select("album_id", "track_id", "release_year", "in_playlist"),
        expected,
    )


def test_suggestions_break_ties_by_id_and_sort_null_popularity_last(run, shared_track):
    suggestions_df = run("suggest_album_tracks", **shared_track).select(
        "place", "track_id", "album_id"
    )
    assert_rows(suggestions_df, [(1, "y", "b"), (2, "z", "a"), (3, "n", "b")])


def test_playlist_profile_ignores_empty_ids_and_year_zero(run):
    tracks = [
        track(
            "t",
            {"id": "a", "release_date": "1999"},
            ["x", "x"],
            duration_ms=1500,
            popularity=3,
        ),
        track("", {"id": "", "release_date": "0000"}, [""], popularity=4),
    ]
    profiles_df = run(
        "playlist_profile", playlist_entries=entries("p", tracks) + entries("q", [None])
    )
    null_track_profile = ("q", 0, 1, 0, 0, 0, None, None, None, None)
    assert_rows(
        profiles_df, [("p", 2, 0, 1, 1, 1, 1.5, 3.5, 1999, 1999), null_track_profile]
    )


def test_curator_taste_uses_primary_artist_and_computes_share_over_all_track_entries(
    run,
):
    tracks = [
        track("t", artists=artist_ids) for artist_ids in (["b"], ["a"], [None, "b"], [])
    ]
    entry_rows = entries("p", [*tracks, None], added_by="c") + entries(
        "p", "t", added_by=""
    )
    taste_df = run("curator_taste", playlist_entries=entry_rows + entries("q", "t"))
    assert_rows(taste_df, [("c", 4, 1, None, "a", 0.25), ("", 1, 1, None, None, None)])


def test_artist_table_uses_first_non_null_name_from_latest_row_with_a_name(run):
    def make_track_row(track_id, day, *artist_names):
        artists = [{"id": "a", "name": name} for name in artist_names]
        return document_row(track(track_id, artists=artists), timestamp_at(days=day))

    rows = [
        make_track_row("t", 0, "old"),
        make_track_row(None, 1, None, "New", "NEW"),
        make_track_row("t", 2, None),
    ]
    assert_rows(
        run("build_artist_table", track_docs=rows),
        [("a", "New", 3, 1, timestamp_at(), timestamp_at(days=2))],
    )


def test_artists_with_equal_reach_share_a_rank(run):
    entry_rows = entries("p", [track("t", artists="aab")] * 2, added_by="c")
    reach_df = run(
        "artist_reach",
        playlist_entries=entry_rows + entries("q", [track(None, artists="bac")]),
    )
    assert_rows(
        reach_df,
        [("a", 3, 2, 2, 1, 1, 1), ("b", 3, 1, 2, 1, 1, 1), ("c", 1, 0, 1, 0, 0, 3)],
    )


def test_tied_tracks_share_a_percentile_and_null_years_form_a_group(run):
    track_attrs = {
        "a": ("1999", 5),
        "b": ("1999", 5),
        "c": ("bad", 1),
        "d": (None, 9),
        "e": (None, None),
    }
    rows = [
        document_row(track(t, {"release_date": day}, popularity=p))
        for t, (day, p) in track_attrs.items()
    ]
    expected = [(key, 1999, 5, 0.75, 1) for key in "ab"]
    expected += [("c", None, 1, 0.25, 0.5), ("d", None, 9, 1, 1)]
    assert_rows(run("track_popularity_percentiles", track_docs=rows), expected)


def test_popularity_history_ignores_nulls_and_starts_new_period_when_value_reverts(run):
    snapshots = [(4, 5), (0, 5), (1, None), (2, 5), (3, 1), (3, 8)]
    rows = [
        document_row(track("t", popularity=score), timestamp_at(days=day))
        for day, score in snapshots
    ]
    assert_rows(
        run("track_popularity_history", track_docs=rows),
        [
            ("t", timestamp_at(), timestamp_at(days=3), 5, 2, None),
            ("t", timestamp_at(days=3), timestamp_at(days=4), 8, 1, 3),
            ("t", timestamp_at(days=4), None, 5, 1, -3),
        ],
    )


def test_grain_distinguishes_null_year_from_subtotal(run):
    albums = [
        {"id": "a", "album_type": "SINGLE", "release_date": "1999"},
        {"album_type": "single"},
    ]
    rows = [
        document_row(track(f"t{n}", embedded_album))
        for n, embedded_album in enumerate(albums)
    ]
    assert_rows(
        run("release_year_trends", track_docs=rows).drop(
            "avg_duration_seconds", "avg_popularity"
        ),
        [
            ("year_type", 1999, "single", 1, 1),
            ("year_type", None, "single", 1, 0),
            ("year", 1999, None, 1, 1),
            ("year", None, None, 1, 0),
            ("type", None, "single", 2, 1),
            ("all", None, None, 2, 1),
        ],
    )


def test_frequent_tracks_threshold_is_inclusive(run):
    entry_rows = entries(
        "p", ["edge"] * 4 + ["rare"] + ["common"] * 1995 + [track(None)] * 500
    )
    assert_rows(
        run("frequent_tracks", playlist_entries=entry_rows),
        [("edge", 4), ("common", 1995)],
    )


def test_album_completeness_audit_reports_first_matching_reason(run):
    declared_track_counts = {
        "lost": 1,
        "empty": 1,
        "short": 3,
        "holed": 2,
        "whole": None,
    }
    tracks_by_album = {
        "empty": [],
        "short": ["t", None],
        "holed": ["t", "u"],
        "whole": ["t", "t"],
    }
    embedded_albums = [
        {"id": key, "total_tracks": total}
        for key, total in declared_track_counts.items()
    ]
    audit_df = run(
        "audit_album_completeness",
        playlist_entries=make_album_entries("p", embedded_albums),
        album_docs=[document_row(album(*args)) for args in tracks_by_album.items()],
        track_docs=[document_row(track("t"))],
    )
    assert_rows(
        audit_df,
        [
            ("lost", 1, None, None, "no_album"),
            ("empty", 1, 0, 0, "no_tracks"),
            ("short", 3, 2, 1, "cut_short"),
            ("holed", 2, 2, 1, "tracks_missing"),
            ("whole", None, 2, 0, "complete"),
        ],
    )


def test_embedded_track_audit_uses_null_safe_equality(run):
    embedded_tracks = [
        track("t", name="Song"),
        track("t", name="song", duration_ms=1),
        track("t"),
        "other",
    ]
    audit_df = run(
        "audit_embedded_tracks",
        playlist_entries=entries("p", embedded_tracks),
        track_docs=[document_row(track("t", name="Song"))],
    )
    assert_rows(audit_df, [("t", "track_name", 3, 2), ("t", "duration_ms", 3, 1)])
