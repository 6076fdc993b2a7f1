"""Join helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 200_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregation on the same
    key, such as "latest document per id". Adding the key's hash to the join keys gives the join
    its own shuffles. A side that turns out to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    projection = ["*", f"xxhash64({', '.join(join_keys)}) AS _route"]
    joined = rows.selectExpr(projection).join(
        other.selectExpr(projection), ["_route", *join_keys], how
    )
    return joined.drop("_route")


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count bound `max_rows` is small enough."""
    return F.broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def broadcast_or_skew_join(
    rows: DataFrame, other: DataFrame, max_rows: float, on: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the narrow table `other` has few rows, otherwise a `skew_join`.

    Broadcasting inside a `skew_join` would also work, but with two join keys Spark cannot use its
    compact hash table for a single integer key, and reserves tens of MB per broadcast on each
    executor.
    """
    if max_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(other), on, how)
    return skew_join(rows, other, on, how)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop rows that cannot match `keys`, if that is possible without shuffling `rows`.

    Up to `MAX_BROADCAST_KEYS` keys are broadcast as 8-byte hashes; above that, nothing is filtered.
    Either way the result may contain false positives, so an exact join must follow.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    key_hash = F.xxhash64(*keys.columns)
    hashes = F.broadcast(keys.select(key_hash.alias("_wanted")))
    return rows.join(hashes, key_hash == F.col("_wanted"), "left_semi")


def add_group_id_and_size(
    members: DataFrame, member_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add `group_id` (the group's minimum `member_col`) and `group_size` to each row."""
    group_stats = members.groupBy(*keys).agg(
        F.min(member_col).alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, group_stats, keys)
