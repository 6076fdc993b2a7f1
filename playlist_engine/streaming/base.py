"""Shared classes for writing streams to stored tables.

Late data must never be dropped, which rules out a watermark. Without one, Spark would retain all
streaming state on the executors indefinitely, so state is persisted in tables instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlist_engine.schemas import BIGINT, TIMESTAMP, struct
from playlist_engine.session import materialize_measured
from playlist_engine.sources.replies import deduplicate_replies
from playlist_engine.sources.store import StoredTable


class StreamingTable(ABC):
    """A stored result that is updated incrementally, one micro-batch at a time.

    The checkpoint is stored in the same folder as the tables. On restart, Spark replays the last
    batch with the same batch id. Writes are idempotent: a table skips any version it already has.
    """

    def __init__(self, folder: str):
        self._progress_folder = f"{folder}/progress"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch, using `batch_id` as the table version."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the streaming query, with a one-minute trigger by default."""
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", self._progress_folder)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


class SeenReplies:
    """Deduplication state that records each batch's replies to detect arbitrarily late duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = struct(response_id=BIGINT, fetched_at=TIMESTAMP, version=BIGINT)
        self._seen = StoredTable(spark, f"{folder}/seen", schema)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the deduplicated replies not seen in any earlier batch.

        Replaying a batch returns the same rows. Duplicates share the original's `fetched_at`, so
        the state lookup is limited to the batch's time range.
        """
        replies, time_range = materialize_measured(
            deduplicate_replies(batch),
            start=F.min(F.unix_micros("fetched_at")),
            end=F.max(F.unix_micros("fetched_at")),
        )
        start, end = (
            F.timestamp_micros(F.lit(time_range[bound] or 0))
            for bound in ("start", "end")
        )
        state_filter = (F.col("version") < batch_id) & F.col("fetched_at").between(
            start, end
        )
        new_replies = replies.join(
            self._seen.read().filter(state_filter), "response_id", "left_anti"
        )
        self._seen.append(
            new_replies.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id
        )
        return new_replies
