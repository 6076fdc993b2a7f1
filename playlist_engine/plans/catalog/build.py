"""The main job: resolve playlist ids to albums, then build features for all their tracks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlist_engine.functions.dates import release_year
from playlist_engine.operators.guards import fail_if
from playlist_engine.operators.parsing import parse_json
from playlist_engine.plans.catalog import flatten
from playlist_engine.plans.ingest.inference import (
    extract_documents,
    infer_schema,
    disambiguate_field_names,
)
from playlist_engine.plans.ingest.payloads import (
    playlist_rejection_reason,
    classify_playlist_payload,
)
from playlist_engine.reporting import log_metrics
from playlist_engine.schemas import (
    ALBUM,
    ANY_OBJECT,
    TRACK,
    TRACK_ALBUM_ID,
    TRACK_ATTRIBUTES,
    select_fields,
    playlist_schema,
)
from playlist_engine.session import materialize_measured, resolve_output_folder
from playlist_engine.sources.lookup import ArchivedReplies, ReplySource, look_up
from playlist_engine.sources.replies import is_valid_reply
from playlist_engine.sources.store import write_table
from playlist_engine.sources.tables import get_latest_albums, read_table

DETAILS_VIEW = "full_albums"
FEATURES_VIEW = "full_albums_with_tracks_features"


@dataclass(frozen=True)
class RunResult:
    """The output rows, rejected lookups and per-stage row counts of a run."""

    rows: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


class CatalogRun:
    """The stages of one run. Each takes a single-column DataFrame of ids and looks up each id once.

    Stages are evaluated eagerly and collect their counts in the same pass. A failed lookup does
    not stop the others; `finish` writes all failures. With `strict`, the run fails instead on a
    playlist that yields nothing, an album without artists or a release date that is not yyyy-MM-dd.

    Passing None as a stage's schema keeps every document field and records the inferred schema in
    `inferred`, keyed by endpoint.
    """

    def __init__(
        self, source: ReplySource, output_dir: str | None = None, strict: bool = False
    ):
        self._source = source
        self._output_dir = output_dir
        self._strict = strict
        self._counts: dict[str, int] = {}
        self._rejected: list[DataFrame] = []
        self.inferred: dict[str, StructType] = {}

    def playlist_entries(
        self, playlist_ids: DataFrame, track_schema: StructType | None = TRACK
    ) -> DataFrame:
        """Return the non-null playlist entries, parsing each `item` with `track_schema`."""
        derived_cols = {
            "verdict": classify_playlist_payload(),
            **_raw_body_if_no_schema(track_schema),
        }
        schema = playlist_schema(track_schema or ANY_OBJECT)
        results = look_up(self._source, "playlists", playlist_ids, schema, derived_cols)
        results = results.withColumn("reason", playlist_rejection_reason())
        if self._strict:
            message = "Playlist %s cannot be loaded: %s"
            results = fail_if(
                results, F.isnotnull("reason"), message, "resource_id", "reason"
            )
        entry_count = F.sum(F.array_size(F.array_compact("doc.items.item")))
        valid = self._settle("playlists", results, entries=entry_count)
        return flatten.explode_playlist_items(
            self._whole("playlists", valid) if track_schema is None else valid
        )

    def albums(
        self,
        album_ids: DataFrame,
        schema: StructType | None = ALBUM,
        at_most: int | None = None,
    ) -> DataFrame:
        """Look up albums and return `requested_id` followed by the document fields."""
        metrics = (
            {"album_tracks": F.sum(F.array_size("doc.tracks.items"))}
            if schema == ALBUM
            else {}
        )
        return _opened(self.documents("albums", album_ids, schema, at_most, **metrics))

    def tracks(
        self,
        track_ids: DataFrame,
        schema: StructType | None = TRACK,
        at_most: int | None = None,
    ) -> DataFrame:
        """Look up tracks and return `requested_id` followed by the document fields."""
        return _opened(self.documents("tracks", track_ids, schema, at_most))

    def documents(
        self,
        endpoint: str,
        ids: DataFrame,
        schema: StructType | None,
        at_most: int | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Return `resource_id` and `doc` for each id that the endpoint has a document for."""
        derived_cols = _raw_body_if_no_schema(schema)
        results = look_up(
            self._source, endpoint, ids, schema or ANY_OBJECT, derived_cols, at_most
        )
        results = results.withColumn("reason", F.expr("nullif(outcome, 'kept')"))
        valid = self._settle(endpoint, results, **metrics)
        valid = self._whole(endpoint, valid) if schema is None else valid
        return valid.select("resource_id", "doc")

    def album_tracks(self, playlist_ids: DataFrame) -> DataFrame:
        """Return the distinct tracks of all referenced albums, including tracks in no playlist."""
        entries = self.playlist_entries(playlist_ids, TRACK_ALBUM_ID)
        albums = self.albums(
            entries.select("item.album.id"), at_most=self._counts["entries"]
        )
        if self._strict:
            albums = fail_if(
                albums, F.array_size("artists") == 0, "Album %s has no artist", "id"
            )
        album_tracks = flatten.album_tracks(flatten.flatten_albums(albums)).distinct()
        return self._measure(album_tracks, distinct_album_tracks=F.count("*"))

    def track_details(self, playlist_ids: DataFrame) -> DataFrame:
        """Join the playlists' `album_tracks` with their track documents."""
        album_tracks = self.album_tracks(playlist_ids)
        tracks = self.tracks(
            album_tracks.select("track_id"),
            TRACK_ATTRIBUTES,
            self._counts["album_tracks"],
        )
        details = flatten.join_track_details(album_tracks, tracks).select(
            *flatten.DETAIL_COLUMNS
        )
        if self._strict:
            date = F.col("release_date")
            is_full_date = (F.length(date) == len("yyyy-MM-dd")) & release_year(
                date
            ).isNotNull()
            message = "The release date '%s' is not a full day"
            details = fail_if(details, date.isNotNull() & ~is_full_date, message, date)
        return self._measure(details, joined_tracks=F.count("*"))

    def finish(self, rows: DataFrame) -> RunResult:
        """Write the failed lookups to the `rejected` table and log the counts."""
        folder = resolve_output_folder(
            rows.sparkSession, self._output_dir, "catalog-run"
        )
        rejected = write_table(
            reduce(DataFrame.union, self._rejected), f"{folder}/rejected"
        )
        log_metrics("catalog run", self._counts)
        return RunResult(rows, rejected, dict(self._counts))

    def _whole(self, endpoint: str, replies: DataFrame) -> DataFrame:
        """Re-parse the reply bodies with a schema inferred from all of them."""
        replies = replies.drop("doc").withColumn("endpoint", F.lit(endpoint))
        schema = self.inferred[endpoint] = infer_schema(extract_documents(replies))
        schema = playlist_schema(schema) if endpoint == "playlists" else schema
        disambiguated_doc = F.col("doc").cast(disambiguate_field_names(schema))
        return parse_json(replies, "body", schema).withColumn("doc", disambiguated_doc)

    def _settle(
        self, endpoint: str, results: DataFrame, **metrics: Column
    ) -> DataFrame:
        """Count a stage's lookups, record those with a `reason` as rejected and return the rest."""
        lookup_counts = {
            f"{endpoint}_requested": F.count("*"),
            f"{endpoint}_found": F.count_if(is_valid_reply()),
        }
        results = self._measure(results, **lookup_counts, **metrics)
        self._rejected.append(
            results.filter("reason IS NOT NULL").select(
                F.lit(endpoint).alias("endpoint"),
                "resource_id",
                "reason",
                "response_id",
                "status",
            )
        )
        return results.filter("reason IS NULL")

    def _measure(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        rows, metric_values = materialize_measured(rows, **metrics)
        self._counts.update({name: metric_values[name] or 0 for name in metrics})
        return rows


def _raw_body_if_no_schema(schema: StructType | None) -> dict[str, Column]:
    return {"body": F.col("body")} if schema is None else {}


def _opened(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("resource_id").alias("requested_id"), "doc.*")


def build_catalog(
    playlist_ids: DataFrame,
    source: ReplySource,
    output_dir: str | None = None,
    strict: bool = False,
) -> RunResult:
    """Build track features for the playlists and register details and features as temp views."""
    run = CatalogRun(source, output_dir, strict)
    details = run.track_details(playlist_ids)
    features = flatten.select_track_features(details)
    details.createOrReplaceTempView(DETAILS_VIEW)
    features.createOrReplaceTempView(FEATURES_VIEW)
    return run.finish(features)


def read_requested_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the playlist ids from the `playlist_requests` table."""
    return read_table(spark, data_dir, "playlist_requests").select("playlist_id")


def load_archived_replies(spark: SparkSession, data_dir: str) -> ArchivedReplies:
    """Load the table of raw API replies as a lookup source."""
    return ArchivedReplies(read_table(spark, data_dir, "api_responses"))


def build_track_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build features for all tracks on the albums referenced by the requested playlists."""
    playlist_ids = read_requested_playlists(spark, data_dir)
    source = load_archived_replies(spark, data_dir)
    return build_catalog(playlist_ids, source, output_dir, strict).rows


def track_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job and return the joined albums and tracks from its temp view."""
    build_track_catalog(spark, data_dir, output_dir)
    return spark.table(DETAILS_VIEW)


def catalog_stage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count keys, documents and rows at each stage of the main job to show where data is lost."""
    folder = resolve_output_folder(spark, output_dir, "catalog-run")
    run = CatalogRun(load_archived_replies(spark, data_dir), folder)
    counts = run.finish(
        run.track_details(read_requested_playlists(spark, data_dir))
    ).counts
    totals = [
        F.lit(total).cast("bigint").alias(stage) for stage, total in counts.items()
    ]
    stages = spark.range(1, numPartitions=1).unpivot([], totals, "stage", "total")
    return write_table(stages, f"{folder}/stage_counts")


def catalog_failed_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the playlist, album and track ids rejected by the main job, with the reason."""
    run = CatalogRun(load_archived_replies(spark, data_dir), output_dir)
    album_tracks = run.album_tracks(read_requested_playlists(spark, data_dir))
    return run.finish(
        run.tracks(album_tracks.select("track_id"), select_fields(TRACK, "id"))
    ).rejected


def ingest_playlist_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    all_fields: bool = False,
) -> DataFrame:
    """Load the requested playlists as one nested track document per entry."""
    run = CatalogRun(load_archived_replies(spark, data_dir), output_dir, strict)
    playlist_ids = read_requested_playlists(spark, data_dir)
    entries = run.playlist_entries(playlist_ids, None if all_fields else TRACK)
    return run.finish(entries.select("playlist_id", "entry_pos", "item.*")).rows


def list_playlist_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every artist credit in the requested playlists."""
    run = CatalogRun(load_archived_replies(spark, data_dir), output_dir)
    entries = run.playlist_entries(
        read_requested_playlists(spark, data_dir), select_fields(TRACK, "artists")
    )
    return run.finish(flatten.explode_artist_credits(entries)).rows


def lookup_albums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Resolve the album ids in stored playlists to nested album documents."""
    entries = read_table(spark, data_dir, "playlist_entries")
    run = CatalogRun(load_archived_replies(spark, data_dir), output_dir)
    albums = run.albums(entries.select("item.album.id"), None if all_fields else ALBUM)
    return run.finish(albums).rows


def lookup_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Resolve the track ids on stored albums to nested track documents."""
    albums = get_latest_albums(
        read_table(spark, data_dir, "album_docs"), track_ids="tracks.items.id"
    )
    run = CatalogRun(load_archived_replies(spark, data_dir), output_dir)
    tracks = run.tracks(
        albums.select(F.explode("track_ids")), None if all_fields else TRACK
    )
    return run.finish(tracks).rows
