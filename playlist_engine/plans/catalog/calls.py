"""Crawl playlists, albums and tracks with the caller's settings, and log every API call."""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.plans.catalog.build import (
    CatalogRun,
    RunResult,
    read_requested_playlists,
)
from playlist_engine.schemas import ALBUM, ANY_OBJECT, TRACK_ALBUM_ID, select_fields
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.fetch import (
    RetryPolicy,
    Service,
    build_call_log,
    open_reply_log,
)
from playlist_engine.sources.lookup import FetchedReplies
from playlist_engine.sources.recorded import RecordedService
from playlist_engine.sources.tables import read_table


def crawl_with_log(
    playlist_ids: DataFrame,
    service: Service,
    output_dir: str,
    policy: RetryPolicy = RetryPolicy(),
) -> RunResult:
    """Fetch each required key once from a live or recorded service and return this run's call log.

    Replies and calls are stored together in the `replies` log (see `open_reply_log`). Keys that
    returned no document are written to `rejected`, and the counts compare found and requested keys.
    """
    source = FetchedReplies(service, f"{output_dir}/replies", policy)
    reply_log = open_reply_log(playlist_ids.sparkSession, source.folder)
    start_version = reply_log.version()
    run = CatalogRun(source, output_dir)
    entries = run.playlist_entries(playlist_ids, TRACK_ALBUM_ID)
    albums = run.albums(entries.select("item.album.id"), select_fields(ALBUM, "tracks"))
    run.tracks(albums.select(F.explode("tracks.items.id")), ANY_OBJECT)
    return run.finish(build_call_log(reply_log.written_after(start_version)))


def crawl_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: str = "market=XA&client=catalog crawl/1",
    max_calls: int = RetryPolicy.max_attempts,
    default_wait: int = RetryPolicy.default_wait_seconds,
) -> DataFrame:
    """Replay the full crawl against recorded API traffic and list every call it makes."""
    query_params = dict(parse_qsl(parameters, keep_blank_values=True))
    return crawl_with_log(
        read_requested_playlists(spark, data_dir),
        RecordedService(read_table(spark, data_dir, "api_responses"), query_params),
        resolve_output_folder(spark, output_dir, "crawl"),
        RetryPolicy(max_calls, default_wait),
    ).rows
