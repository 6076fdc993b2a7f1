"""A resumable crawl of playlists, albums and tracks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playlist_engine import schemas
from playlist_engine.reporting import log_metrics
from playlist_engine.schemas import BIGINT, INT, STRING, TIMESTAMP
from playlist_engine.session import materialize_measured
from playlist_engine.sources.lookup import ReplySource, look_up
from playlist_engine.sources.portions import iter_chunks
from playlist_engine.sources.replies import is_valid_reply
from playlist_engine.sources.store import StoredTable

# In crawl order: (endpoint, document schema, SQL expression for the next endpoint's ids).
_CRAWL_STEPS = (
    (
        "playlists",
        schemas.playlist_schema(schemas.TRACK_ALBUM_ID),
        "doc.items.item.album.id",
    ),
    ("albums", schemas.select_fields(schemas.ALBUM, "tracks"), "doc.tracks.items.id"),
    ("tracks", schemas.ANY_OBJECT, "CAST(NULL AS ARRAY<STRING>)"),
)

_DOCUMENT_SCHEMA = schemas.struct(
    resource_id=STRING,
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
    links=ArrayType(STRING),
    run_no=INT,
)


class CrawlStore:
    """Storage for fetched documents, one table per endpoint. This is the crawl's only state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = {
            endpoint: StoredTable(spark, f"{folder}/{endpoint}", _DOCUMENT_SCHEMA)
            for endpoint, _, _ in _CRAWL_STEPS
        }

    def crawl(
        self,
        playlist_ids: DataFrame,
        source: ReplySource,
        run_no: int | None = None,
        keys_per_commit: int | None = None,
    ) -> None:
        """Fetch and store the missing documents for the playlists, tagged with `run_no`.

        Stored documents are never refetched, but their links are followed. Failed keys are not
        stored, so the next run retries them. Commits are atomic; for a slow live source,
        `keys_per_commit` limits the work lost if the crawl is interrupted.
        """
        if run_no is None:
            run_no = (self.documents().agg(F.max("run_no")).first()[0] or 0) + 1
        ids, lookup_counts = playlist_ids, {}
        for endpoint, schema, links_expr in _CRAWL_STEPS:
            table = self._tables[endpoint]
            required_ids, lookup_counts[endpoint] = _check_stored_ids(ids, table)
            missing_ids = required_ids.filter("run_no IS NULL").select("resource_id")
            derived_cols = {
                "body": F.col("body"),
                "links": F.array_distinct(F.expr(links_expr)),
            }
            for chunk in (
                iter_chunks(missing_ids, keys_per_commit)
                if lookup_counts[endpoint]
                else ()
            ):
                results = look_up(
                    source,
                    endpoint,
                    chunk,
                    schema,
                    derived_cols,
                    lookup_counts[endpoint],
                )
                table.append(
                    results.filter(is_valid_reply()).withColumn("run_no", F.lit(run_no))
                )
            ids = table.read(matching=required_ids.select("resource_id")).select(
                F.explode("links")
            )
        log_metrics("crawl", {"run_no": run_no, "keys_looked_up": lookup_counts})

    def documents(self) -> DataFrame:
        """Return all stored documents, which can back `ArchivedReplies` to build a catalog."""
        endpoint_dfs = [
            table.read().select(F.lit(endpoint).alias("endpoint"), "*")
            for endpoint, table in self._tables.items()
        ]
        return reduce(DataFrame.union, endpoint_dfs).drop("links")


def _check_stored_ids(ids: DataFrame, table: StoredTable) -> tuple[DataFrame, int]:
    """Return the distinct non-empty ids with their stored `run_no`, and the count of missing ids."""
    unique_ids = ids.toDF("resource_id").filter("resource_id <> ''").distinct()
    required_ids, metric_values = materialize_measured(
        unique_ids.join(
            table.read().select("resource_id", "run_no"), "resource_id", "left"
        ),
        missing=F.expr("count_if(run_no IS NULL)"),
    )
    return required_ids, metric_values["missing"]
