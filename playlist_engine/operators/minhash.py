"""Set hashes computed as aggregates, so that no set is ever collected into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_keys(item_col: str, band_sizes: Sequence[int]) -> Column:
    """Aggregate a group's items into an array of MinHash LSH keys, one per band.

    Two sets with Jaccard similarity J share the key of a band of r rows with probability J ** r.
    """

    def hash_band(band: int, size: int) -> str:
        min_hashes = [
            f"min(xxhash64(xxhash64({item_col}), {band << 8 | row}))"
            for row in range(size)
        ]
        return f"xxhash64({', '.join([str(band), *min_hashes])})"

    return F.expr(
        f"array({', '.join(hash_band(band, size) for band, size in enumerate(band_sizes))})"
    )


def set_fingerprint(item_col: str) -> Column:
    """Aggregate a set of distinct items into an order-independent 128-bit fingerprint."""
    return F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), item_col)) for seed in (1, 2)])
