"""Tests that streaming results do not depend on arrival order, batch boundaries or restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlist_engine.jobs import JOBS
from playlist_engine.sources import store
from playlist_engine.sources.tables import read_stream, read_table
from playlist_engine.streaming.base import StreamingTable
from playlist_engine.streaming.documents import PlaylistEntries, stream_track_details
from playlist_engine.streaming.monitoring import stream_rate_limit_episodes
from playlist_engine.streaming.outcomes import stream_request_outcomes
from tests.odd_catalog import generate_edge_case_tables
from tests.support import (
    album,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    collect_multiset,
    playlist,
    reply,
    request,
    track,
    write_tables,
)

WRITES_PER_BATCH = {
    "stream_playlist_metadata": 3,
    "stream_latest_tracks": 1,
    "stream_track_details": 4,
    "stream_fetch_health": 2,
    "stream_rate_limit_episodes": 2,
    "stream_request_outcomes": 2,
    "stream_trending_albums": 1,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input tables, resume a job from its checkpoint, and return its result."""

    def run_job(job, **tables):
        return job(
            spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
        )

    return run_job


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restarts_and_out_of_order_batches_do_not_change_result(
    deliver, stopping_at_write, monkeypatch, tmp_path, name
):
    job = JOBS[name]
    tables = generate_edge_case_tables(seed=2)
    batches = [
        {table: rows[start::3] for table, rows in tables.items()} for start in range(3)
    ]
    monkeypatch.setattr(store, "COMMITS_PER_COMPACTION", 3)

    with stopping_at_write(WRITES_PER_BATCH[name]):
        deliver(job, **batches[0])

    # Now fail after a batch is fully written but before it is committed to the checkpoint.
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the batch"
    ):
        for table_cls in StreamingTable.__subclasses__():

            def process_then_fail(
                self, batch_df, version, process_batch=table_cls.absorb
            ):
                process_batch(self, batch_df, version)
                assert version < 1, "stopped after the batch"

            patch.setattr(table_cls, "absorb", process_then_fail)
        deliver(job, **batches[1])

    deliver(job)
    assert_matches_sql(job, deliver(job, **batches[2]), str(tmp_path / "in"))


def test_supports_responses_partitioned_by_endpoint(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "api_responses")
    responses_df.write.partitionBy("endpoint").parquet(
        str(tmp_path / "api_responses.parquet")
    )
    for job in (JOBS["stream_latest_tracks"], JOBS["dead_letter_backlog"]):
        assert_matches_sql(job, job(spark, str(tmp_path)), odd_dir)


def test_late_file_with_old_modification_time_is_processed(deliver, tmp_path):
    job = JOBS["stream_fetch_health"]
    deliver(job, api_responses=[reply("albums", "a")])
    write_tables(tmp_path / "in", api_responses=[reply("albums", "b")])
    for file in tmp_path.glob("in/api_responses.parquet/*"):
        os.utime(file, (1, 1))
    assert deliver(job).first().replies == 2


def test_late_rate_limit_response_merges_two_episodes(deliver):
    def make_429_responses(*minutes):
        return [
            reply("albums", "a", None, 429, timestamp_at(minutes=m), retry_after="2")
            for m in minutes
        ]

    assert (
        deliver(
            stream_rate_limit_episodes, api_responses=make_429_responses(0, 10)
        ).count()
        == 2
    )
    merged_df = deliver(stream_rate_limit_episodes, api_responses=make_429_responses(5))
    assert_rows(merged_df, [("albums", timestamp_at(), timestamp_at(minutes=10), 3, 6)])


def test_late_responses_update_request_outcome(deliver):
    def get_delays_after(response_time, **tables):
        responses = [reply("playlists", "p", fetched_at=response_time)]
        outcomes_df = deliver(
            stream_request_outcomes, api_responses=responses, **tables
        )
        return [row.delay_seconds for row in outcomes_df.collect()]

    requests = [request("p", timestamp_at(minutes=14))]
    assert get_delays_after(
        timestamp_at(minutes=29, microseconds=1), playlist_requests=requests
    ) == [None]
    assert get_delays_after(timestamp_at(minutes=29)) == [900]
    assert get_delays_after(timestamp_at(minutes=14, seconds=0.5)) == [0.5]


def test_track_details_reflect_album_and_track_updates(deliver):
    def get_details_after(*responses):
        details_df = deliver(stream_track_details, api_responses=list(responses))
        return sorted((row.track_id, row.popularity) for row in details_df.collect())

    def make_response(day, endpoint, key, document):
        return reply(endpoint, key, document, fetched_at=timestamp_at(days=day))

    assert get_details_after(make_response(0, "albums", "a", album("a", "xyz"))) == []
    tracks = [
        make_response(0, "tracks", key, track(key, popularity=1)) for key in "xyz"
    ]
    assert get_details_after(*tracks) == [("x", 1), ("y", 1), ("z", 1)]
    popularity_update = make_response(1, "tracks", "x", track("x", popularity=2))
    relinked_track = make_response(1, "tracks", "y", track("other"))
    assert get_details_after(popularity_update, relinked_track) == [("x", 2), ("z", 1)]
    assert get_details_after(make_response(1, "albums", "a", album("a", "z"))) == [
        ("z", 1)
    ]


def test_single_response_batch_scans_few_stored_files(deliver, monkeypatch, tmp_path):
    responses = [
        reply("albums", f"a{n}", album(f"a{n}", [f"t{n}", f"u{n}"])) for n in range(100)
    ]
    responses += [
        reply("tracks", f"t{n}", track(f"t{n}", popularity=1)) for n in range(100)
    ]
    deliver(stream_track_details, api_responses=responses)
    stored_files = list(tmp_path.glob("out/*/*/_bucket=*/*.parquet"))
    scanned_files = set()
    original_join = store.skew_join

    def spy_join(df, *args):
        scanned_files.update(df.select(F.input_file_name()).collect())
        return original_join(df, *args)

    monkeypatch.setattr(store, "skew_join", spy_join)
    popularity_update = reply("tracks", "t7", track("t7", popularity=2))
    details_df = deliver(stream_track_details, api_responses=[popularity_update])
    assert collect_multiset(details_df, "popularity") == {(1,): 99, (2,): 1}
    assert 0 < len(scanned_files) <= 0.1 * len(stored_files)


def test_running_stream_deduplicates_quarantined_responses(spark, tmp_path):
    bad_responses = [
        reply("playlists", "p", status=429),
        reply("playlists", "q", playlist()),
    ]
    data_dir = write_tables(tmp_path / "in", api_responses=bad_responses)
    table = PlaylistEntries(spark, str(tmp_path / "out"))
    query = table.start(
        read_stream(spark, data_dir, "api_responses"), processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "in", api_responses=bad_responses)
        query.processAllAvailable()
    finally:
        query.stop()
    quarantined_df = table.quarantine.read().select("resource_id", "reason", "body")
    assert_rows(
        quarantined_df, [("p", "rate_limited", None), ("q", "empty", '{"items": []}')]
    )
