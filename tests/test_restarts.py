"""Tests that batch jobs with persisted output can be interrupted and rerun."""

from __future__ import annotations

from dataclasses import dataclass, field

import pytest

from playlist_engine.jobs import JOBS
from playlist_engine.plans.catalog.build import build_catalog
from playlist_engine.plans.catalog.crawl import CrawlStore
from playlist_engine.plans.catalog.maintenance import (
    refresh_album_tracks,
    upsert_track_docs,
)
from playlist_engine.sources.lookup import ArchivedReplies
from playlist_engine.sources.store import RETIRED_PREFIX
from tests.small_catalog import EXPECTED_FEATURES, make_api_traffic
from tests.support import (
    album,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    collect_multiset,
    playlist,
    reply,
    collect_rows,
    document_row,
    track,
)


@dataclass
class SpyArchive:
    archive: ArchivedReplies
    asked: list = field(default_factory=list)

    def replies_for(self, endpoint, ids_df):
        self.asked += [resource_id for (resource_id,) in collect_rows(ids_df)]
        return self.archive.replies_for(endpoint, ids_df)


def test_crawl_requests_only_missing_resources(
    spark, table_of, stopping_at_write, tmp_path
):
    playlist_ids_df = spark.createDataFrame([("p1",)], "id STRING")

    def run_crawl(responses, **options):
        source = SpyArchive(ArchivedReplies(table_of("api_responses", responses)))
        CrawlStore(spark, str(tmp_path)).crawl(playlist_ids_df, source, **options)
        return sorted(source.asked)

    responses = make_api_traffic()["api_responses"]
    with stopping_at_write(3):
        run_crawl(responses)
    responses.append(
        reply(
            "playlists",
            "p1",
            playlist(track("t", "ignored")),
            fetched_at=timestamp_at(days=1),
        )
    )
    assert run_crawl(responses, keys_per_commit=3) == [
        "al5",
        "t1",
        "t2",
        "t3",
        "t4",
        "t5",
        "t6",
    ]
    assert run_crawl(responses) == ["al5", "t3"]

    documents_df = CrawlStore(spark, str(tmp_path)).documents()
    expected_counts = {("playlists", 1): 1, ("albums", 1): 4, ("tracks", 2): 5}
    assert collect_multiset(documents_df, "endpoint", "run_no") == expected_counts
    assert_rows(
        build_catalog(playlist_ids_df, ArchivedReplies(documents_df)).rows,
        EXPECTED_FEATURES,
    )


def test_track_upsert_is_idempotent(spark, odd_dir, stopping_at_write, tmp_path):
    with stopping_at_write(3):
        upsert_track_docs(spark, odd_dir, str(tmp_path))
    merged_df = upsert_track_docs(spark, odd_dir, str(tmp_path))
    assert_matches_sql(upsert_track_docs, merged_df, odd_dir)
    rerun_df = upsert_track_docs(spark, odd_dir, str(tmp_path))
    assert_rows(rerun_df, [(*row[:-1], "kept") for row in collect_rows(merged_df)])
    reasons = collect_multiset(
        spark.read.parquet(str(tmp_path / "rejected" / "*")), "reason"
    )
    assert {("no_id",), ("malformed",), ("rate_limited",)} <= reasons.keys()


def test_album_refresh_is_idempotent(spark, odd_dir, stopping_at_write, tmp_path):
    with stopping_at_write(2):
        refresh_album_tracks(spark, odd_dir, str(tmp_path))
    refreshed_df = refresh_album_tracks(spark, odd_dir, str(tmp_path))
    assert_matches_sql(refresh_album_tracks, refreshed_df, odd_dir)
    rerun_df = refresh_album_tracks(spark, odd_dir, str(tmp_path))
    remaining_rows = collect_rows(refreshed_df.filter("change <> 'removed'"))
    assert_rows(rerun_df, [(*row[:-1], "kept") for row in remaining_rows])


def test_late_stale_response_does_not_restore_deleted_album(
    spark, data_dir_of, tmp_path
):
    not_found = reply("albums", "a", status=404, fetched_at=timestamp_at(days=2))
    initial_dir = data_dir_of(
        album_docs=[document_row(album("a", ["t"]))], api_responses=[not_found]
    )
    assert_rows(
        refresh_album_tracks(spark, initial_dir, str(tmp_path)),
        [("a", "t", None, "removed")],
    )
    stale_response = reply(
        "albums", "a", album("a", ["t"]), fetched_at=timestamp_at(days=1)
    )
    late_dir = data_dir_of(api_responses=[stale_response])
    assert refresh_album_tracks(spark, late_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "store_track_catalog",
        "build_artist_table",
        "track_popularity_history",
        "split_responses",
        "validate_track_docs",
    ],
)
def test_rerun_overwrites_stored_table(spark, odd_dir, data_dir_of, tmp_path, name):
    JOBS[name](spark, odd_dir, output_dir=str(tmp_path))
    data_dir = data_dir_of(
        album_docs=[document_row(album("a", ["t"], release_date="1984"))],
        track_docs=[document_row(track("t", "a", ["ada"], popularity=1))],
        **make_api_traffic(),
    )
    assert_matches_sql(
        JOBS[name], JOBS[name](spark, data_dir, output_dir=str(tmp_path)), data_dir
    )


def test_direct_parquet_read_returns_only_latest_track_catalog(
    spark, odd_dir, tmp_path
):
    job = JOBS["store_track_catalog"]
    (tmp_path / "_notes.txt").write_text("not part of the table")
    initial_df = job(spark, odd_dir, str(tmp_path))
    no_marker_writer = initial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.partitionBy("release_year").parquet(
        f"{tmp_path}/00000000-00000001-{'0' * 12}"
    )
    columns = job(spark, odd_dir, str(tmp_path)).columns
    assert_matches_sql(job, spark.read.parquet(str(tmp_path)).select(columns), odd_dir)
    assert (tmp_path / "_notes.txt").exists() and len(
        list(tmp_path.glob(f"{RETIRED_PREFIX}*"))
    ) == 2


def test_response_compaction_frees_space_and_recovers_from_interruption(
    spark, sample_dir, stopping_at_write, reported, tmp_path
):
    job = JOBS["compact_response_store"]
    (tmp_path / "notes.txt").write_text("not part of the table")
    job(spark, sample_dir, str(tmp_path))
    before, after = reported("reply compaction").values()
    assert after["rows"] < before["rows"] and after["bytes"] < before["bytes"]
    assert len(list(tmp_path.iterdir())) == 2
    with stopping_at_write(1):
        job(spark, sample_dir, str(tmp_path))
    assert_matches_sql(job, job(spark, sample_dir, str(tmp_path)), sample_dir)
    assert (tmp_path / "notes.txt").exists()
