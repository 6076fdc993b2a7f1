"""Tests for memory usage when counting one block of co-occurrences."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playlist_engine.operators.pair_counting import count_cooccurrences
from tests.support import collect_rows


@pytest.mark.parametrize("is_split", [False, True])
def test_counts_hot_item_pairs_in_bounded_memory(is_split):
    """Item 0 co-occurs with 1,000 of 100,000 other items in each of 6,000 baskets."""
    rng = np.random.default_rng(0)
    codes = 1 + np.arange(1000) * 100 + rng.integers(100, size=(6000, 1000))
    weights = rng.integers(1, 3, size=6000)
    hot_item = {"code": 0, "home": 0, "home_weight": 1, "is_split": is_split}
    baskets = pa.array(list(codes))
    block = pa.table(
        {
            "weight": weights,
            "subjects": [[hot_item]] * 6000,
            "codes": baskets,
            "homes": baskets,
        }
    )
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(
            list(count_cooccurrences(block.to_batches(2500), 3, 2))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * codes.size

    counts = np.bincount(codes.ravel(), np.repeat(weights, 1000))
    top_items = enumerate(np.argsort(-counts, kind="stable")[:3], start=1)
    expected = [(0, code) for code in np.flatnonzero(counts)] if is_split else top_items
    assert sorted(collect_rows(result)) == sorted(
        (0, n, counts[n], 0, rank) for rank, n in expected
    )
