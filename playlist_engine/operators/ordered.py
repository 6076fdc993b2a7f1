"""Running aggregates (prefix scans) over ordered groups of any size.

A regular window sends a whole group to one task. Here the rows are range-partitioned by key and
sort order, which splits a large group into consecutive slices. Each slice is scanned independently,
and the carry-over from earlier slices is joined in from a table with at most one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName, as_column
from playlist_engine.session import materialize_measured

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows that support repeated scans. Create with `OrderedGroups.of`.

    `edges` holds the first and the last group of each slice. No other group can span slices.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int
    edges: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition by `keys` and ascending `order`, which must be unique within a group."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        # The range bounds are sampled; the checkpoint makes all scans see the same slices.
        sliced, metrics = materialize_measured(partitioned, slices=F.max(_SLICE) + 1)
        slice_key = F.struct(_SLICE, *keys)
        bounds = sliced.groupBy(_SLICE).agg(
            F.array(F.min(slice_key), F.max(slice_key)).alias("_ends")
        )
        boundary_keys = bounds.select(F.explode("_ends").alias("_edge"))
        return cls(sliced, keys, order, metrics["slices"] or 0, boundary_keys)

    @property
    def rows(self) -> DataFrame:
        """The input rows with any columns added by scans."""
        return self.sliced.drop(_SLICE)

    def sum_before(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""

        def add(local_sum: Column, carry: Column) -> Column:
            return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))

        return self._scan(name, F.sum(value), F.sum(value), F.sum("_total"), add)

    def position(self, name: str) -> OrderedGroups:
        """Add each row's zero-based position in its group."""
        return self.sum_before(name, F.lit(1))

    def previous(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the last non-null `value` among the group's preceding rows."""
        order_if_not_null = F.when(as_column(value).isNotNull(), F.struct(*self.order))
        return self._scan(
            name,
            F.last(value, ignorenulls=True),
            F.max_by(value, order_if_not_null),
            F.last("_total", ignorenulls=True),
            F.coalesce,
        )

    def run_number(self, name: str, is_run_start: Column) -> OrderedGroups:
        """Add the running count of rows where `is_run_start` is true, including the current row."""
        start_flag = F.when(is_run_start, 1).otherwise(0)
        counted = self.sum_before(name, start_flag).sliced
        return replace(self, sliced=counted.withColumn(name, F.col(name) + start_flag))

    def _scan(
        self,
        name: str,
        row_agg: Column,
        slice_agg: Column,
        carry_agg: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Aggregate preceding rows within a slice and `combine` the result with the carry-over."""
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        scanned = self.sliced.withColumn(
            name, row_agg.over(slice_window.rowsBetween(*_PRECEDING_ROWS))
        )
        carry = F.lit(None)
        if self.slices > 1:
            carries = F.broadcast(self._carries(slice_agg, carry_agg))
            scanned = scanned.join(carries, self._part == F.col("_part"), "left")
            carry = F.col("_carried")
        scanned = scanned.withColumn(name, combine(F.col(name), carry))
        return replace(self, sliced=scanned.drop("_part", "_carried"))

    def _carries(self, slice_agg: Column, carry_agg: Column) -> DataFrame:
        """Compute the carry-over from earlier slices.

        There is at most one row per slice, since only its first group can have started earlier.
        """
        carry_window = (
            Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(*_PRECEDING_ROWS)
        )
        return (
            self.sliced.join(
                F.broadcast(self.edges), self._part == F.col("_edge"), "left_semi"
            )
            .groupBy(_SLICE, *self.keys)
            .agg(slice_agg.alias("_total"))
            .select(
                self._part.alias("_part"),
                carry_agg.over(carry_window).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )

    @property
    def _part(self) -> Column:
        """The composite key that identifies one group within one slice."""
        return F.struct(_SLICE, *self.keys)


def as_of_join(
    probes: DataFrame,
    readings: DataFrame,
    join_key: str,
    probe_order: tuple[str, str],
    reading_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Join each probe to its key's latest reading at or before its time, as the struct `reading`.

    Each order is a timestamp column and a unique bigint tiebreaker column. With `forward`, the
    match is the first reading at or after the probe. Null keys never match. Both sides are unioned
    into one timeline, so the cost is a sort rather than a product of probes and readings.
    """

    def to_timeline(df: DataFrame, order: tuple[str, str], side: str) -> DataFrame:
        timestamp = F.unix_micros(order[0])
        tiebreaker = F.col(order[1])
        if forward:
            timestamp = F.bitwise_not(timestamp)
            tiebreaker = F.bitwise_not(tiebreaker)
        return df.select(
            join_key,
            timestamp.alias("_instant"),
            F.lit(side == "_probe").alias("_is_probe"),
            tiebreaker.alias("_tie"),
            F.struct(*[name for name in df.columns if name != join_key]).alias(side),
        )

    timeline = to_timeline(probes, probe_order, "_probe").unionByName(
        to_timeline(
            readings.filter(F.col(join_key).isNotNull()), reading_order, "_reading"
        ),
        allowMissingColumns=True,
    )
    ordered = OrderedGroups.of(timeline, [join_key], ["_instant", "_is_probe", "_tie"])
    matched = ordered.previous("reading", "_reading").rows
    return matched.filter("_is_probe").select(join_key, "_probe.*", "reading")
