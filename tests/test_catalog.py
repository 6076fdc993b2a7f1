"""Test the main catalog job and album rankings on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from playlist_engine.equivalent_sql import get_equivalent_sql
from playlist_engine.plans.albums import rankings
from playlist_engine.plans.catalog import build, flatten
from tests.small_catalog import EXPECTED_FEATURES, make_api_traffic
from tests.support import (
    album,
    assert_rows,
    timestamp_at,
    collect_multiset,
    playlist,
    reply,
    request,
    collect_rows,
    run_sql,
    track,
)


@pytest.fixture
def inputs(spark, data_dir_of):
    data_dir = data_dir_of(**make_api_traffic())
    return build.read_requested_playlists(spark, data_dir), build.load_archived_replies(
        spark, data_dir
    )


def test_builds_features_views_rejections_and_counts(spark, inputs, reported, tmp_path):
    result = build.build_catalog(*inputs, output_dir=str(tmp_path))
    assert_rows(result.rows, EXPECTED_FEATURES)
    assert_rows(
        spark.sql("SELECT * FROM full_albums_with_tracks_features"), EXPECTED_FEATURES
    )
    assert spark.table("full_albums").columns == list(flatten.DETAIL_COLUMNS)
    assert_rows(
        result.rejected.drop("response_id"),
        [("albums", "al5", "http_error", 404), ("tracks", "t3", "http_error", 404)],
    )
    assert list(tmp_path.glob("rejected/*/_SUCCESS"))
    assert reported("catalog run") == result.counts
    assert result.counts == {
        "playlists_requested": 1,
        "playlists_found": 1,
        "entries": 7,
        "albums_requested": 5,
        "albums_found": 4,
        "album_tracks": 7,
        "distinct_album_tracks": 7,
        "tracks_requested": 6,
        "tracks_found": 5,
        "joined_tracks": 5,
    }


def test_rankings_differ_between_playlist_entries_and_album_tracks(inputs):
    playlist_ids_df, source = inputs
    album_tracks_df = build.CatalogRun(source).album_tracks(playlist_ids_df)
    entries_df = build.CatalogRun(source).playlist_entries(playlist_ids_df)

    def collect_ranking(df):
        return collect_rows(df.drop("album_name"))

    assert collect_ranking(rankings.rank_by_row_count(album_tracks_df)) == [
        ("al1", 3),
        ("al2", 2),
        ("al3", 2),
    ]
    assert collect_ranking(rankings.top_by_track_count(album_tracks_df)) == [
        ("al1", 3),
        ("al2", 2),
        ("al3", 1),
    ]
    assert collect_ranking(rankings.top_by_track_count(album_tracks_df, k=1)) == [
        ("al1", 3)
    ]
    assert collect_ranking(rankings.rank_by_popularity(album_tracks_df)) == [
        ("al1", 70),
        ("al2", 40),
        ("al3", None),
    ]
    entry_ranking_df = rankings.rank_by_popularity(
        flatten.extract_entry_metadata(entries_df)
    )
    assert collect_ranking(entry_ranking_df) == [
        ("al5", 65),
        ("al1", 60),
        ("al4", 20),
        ("al3", 0),
        ("al2", None),
    ]
    credit_counts = collect_multiset(flatten.explode_artist_credits(entries_df))
    assert credit_counts == {("p1", "ada", "Ada"): 4, ("p1", "bo", "Bo"): 4}


@pytest.mark.parametrize(
    "job",
    [
        rankings.rank_albums_by_track_count,
        rankings.rank_albums_by_own_popularity,
        rankings.rank_albums_by_playlist_entries,
        rankings.avg_popularity_by_album,
    ],
)
def test_ranking_order_matches_equivalent_sql(scattered, odd_dir, job):
    assert collect_rows(job(scattered, odd_dir)) == collect_rows(
        run_sql(odd_dir, get_equivalent_sql(job))
    )


def test_rejects_each_invalid_playlist_with_reason(spark, data_dir_of):
    # Synthetic invalid responses, keyed by expected rejection reason.
    invalid_cases = {
        "io_error": {"status": None},
        "rate_limited": {"status": 429},
        "http_error": {"status": 500},
        "malformed": {"body": "{bad"},
        "missing": {"body": {"total": 0}},
        "null": {"body": {"items": None}},
        "not_array": {"body": {"items": {"item": {}}}},
        "empty": {"body": {"items": []}},
        "no_records": {"body": playlist(None, 7)},
    }
    responses = [
        reply("playlists", name, **fields) for name, fields in invalid_cases.items()
    ] + [
        reply(
            "playlists",
            "empty",
            playlist(track("outdated")),
            fetched_at=timestamp_at(days=-1),
        ),
        reply("playlists", "good", playlist(None, track("t"))),
        reply("playlists", "good", status=500, fetched_at=timestamp_at(days=1)),
    ]
    requests = [
        request(name) for name in [*invalid_cases, "good", "unanswered", "", None]
    ]
    data_dir = data_dir_of(playlist_requests=requests, api_responses=responses)
    run = build.CatalogRun(build.load_archived_replies(spark, data_dir))
    result = run.finish(
        run.playlist_entries(build.read_requested_playlists(spark, data_dir))
    )
    assert_rows(
        result.rows.select("playlist_id", "entry_pos", "item.id"), [("good", 1, "t")]
    )
    reasons_df = result.rejected.select("resource_id", "reason")
    assert_rows(reasons_df, [(name, name) for name in [*invalid_cases, "unanswered"]])


def test_preserves_schema_when_all_lookups_fail(spark, data_dir_of):
    failures = [reply("playlists", "p", status=503)]
    data_dir = data_dir_of(playlist_requests=[request("p")], api_responses=failures)
    features_df = build.build_track_catalog(spark, data_dir)
    assert features_df.isEmpty()
    assert features_df.dtypes[-2:] == [
        ("track_number", "bigint"),
        ("release_year", "int"),
    ]


@pytest.mark.parametrize(
    "items, artists, release_date, message",
    [
        ([], ["Ada"], "2020-03-15", "Playlist p cannot be loaded: empty"),
        ([track("t", "a")], [], "2020-03-15", "Album a has no artist"),
        ([track("t", "a")], ["Ada"], "1999", "'1999' is not a full day"),
        ([track("t", "a")], ["Ada"], "2020-03-15", None),
    ],
)
def test_strict_mode_raises_only_on_invalid_data(
    spark, data_dir_of, items, artists, release_date, message
):
    responses = [
        reply("playlists", "p", playlist(*items)),
        reply("playlists", "not requested", playlist()),
        reply("albums", "a", album("a", ["t"], artists, release_date=release_date)),
        reply("tracks", "t", track("t")),
    ]
    data_dir = data_dir_of(playlist_requests=[request("p")], api_responses=responses)
    if message:
        with pytest.raises(PySparkException, match=message):
            build.build_track_catalog(spark, data_dir, strict=True)
    else:
        assert build.build_track_catalog(spark, data_dir, strict=True).count() == 1
