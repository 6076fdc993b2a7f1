"""Deterministic, bounded-size sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, *keys: Column | str
) -> DataFrame:
    """Return up to `max_rows` rows, selected and sorted by key hash, regardless of partitioning.

    The input is first downsampled to a small multiple of `max_rows`. Otherwise every task would
    send `max_rows` rows to the final limit.
    """
    key_hash = F.xxhash64(*keys)
    return (
        df.filter(F.pmod(key_hash, max(1, row_count // (2 * max_rows))) == 0)
        .orderBy(key_hash)
        .limit(max_rows)
    )
