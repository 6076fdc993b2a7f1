"""Materialized tables of IDs and metrics whose row counts drive partitioning and join strategy."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from playlist_engine.operators.joins import broadcast_or_skew_join
from playlist_engine.session import materialize_and_count, choose_task_count

ROWS_PER_TASK = 1_000_000


class CountedDataFrame(NamedTuple):
    """A narrow DataFrame (`rows`) with its row `count`, coalesced to suit that size."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> CountedDataFrame:
        """Materialize `df` once to a reliable checkpoint and count its rows."""
        return cls.of_stored(*materialize_and_count(df))

    @classmethod
    def of_stored(cls, df: DataFrame, row_count: int) -> CountedDataFrame:
        """Wrap a materialized DataFrame, coalescing it according to its row count.

        A shuffle sized for the full input leaves derived tables with many tiny partitions.
        """
        return cls(
            df.coalesce(choose_task_count(df.sparkSession, row_count, ROWS_PER_TASK)),
            row_count,
        )

    def joined_to(self, left: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join `left` to this DataFrame, which is broadcast if it is small enough."""
        return broadcast_or_skew_join(left, self.rows, self.count, on, how)
