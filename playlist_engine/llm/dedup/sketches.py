"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

Each shingle is represented by a 64-bit hash of its words. For two texts of a million words each,
the probability of any shingle hash collision is about one in ten million.
"""

from __future__ import annotations

from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from playlist_engine.llm.batches import (
    WordBatch,
    map_text_batches,
    parent_indices,
    splitmix64,
)

MAX_SKETCH_SIZE = 192
FALSE_NEGATIVE_RATE = 1e-5

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


class LshBanding(NamedTuple):
    """LSH parameters. Sets are candidates if their sketches match on all `rows` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float) -> LshBanding:
        """Return the most selective banding that meets `FALSE_NEGATIVE_RATE` at the threshold."""
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")
        options = [
            cls(
                ceil(
                    log(FALSE_NEGATIVE_RATE)
                    / log(max(1 - threshold**rows, FALSE_NEGATIVE_RATE))
                ),
                rows,
            )
            for rows in range(1, 9)
            if threshold**rows > 1 / MAX_SKETCH_SIZE or rows == 1
        ]
        feasible = [option for option in options if option.size <= MAX_SKETCH_SIZE]
        return feasible[-1] if feasible else options[0]

    @property
    def size(self) -> int:
        return self.bands * self.rows


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return the distinct shingles of ASCII-lowercased text. Too short a text forms one shingle."""
    return map_text_batches(
        text, partial(_compute_shingle_lists, shingle_words), "array<long>"
    )


def sketch_summary(text: Column, shingle_words: int, banding: LshBanding) -> Column:
    """Return a struct of `n_shingles`, the set's 128-bit `fingerprint` and its LSH `buckets`."""
    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return map_text_batches(
        text, partial(_compute_sketch_summaries, shingle_words, banding), schema
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that short texts fill a window and no shingle spans two texts.
    end_offsets = np.cumsum(words.counts + width)
    padded = np.zeros(int(words.counts.sum()) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.ids)) + width * parent_indices(words.counts)] = (
        word_hashes[words.ids]
    )
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        window_hashes += padded[offset : offset - width] * multiplier

    shingle_sets = []
    for start, count in zip(
        (end_offsets - words.counts - width).tolist(), words.counts.tolist()
    ):
        hashes = np.sort(
            window_hashes[start : start + min(count, max(count - width + 1, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def compute_fast_sketches(shingle_sets: list[np.ndarray], size: int) -> np.ndarray:
    """Sketch each set into `size` bins, whose match probability equals the Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the first round that fills it. A set is done once all its bins are filled, which takes one round
    for large sets. From round `size` on, each round assigns all elements to one fixed bin, so
    no bin of a non-empty set stays empty.
    """
    sketches = np.full((len(shingle_sets), size), _EMPTY_BIN, np.uint64)
    elements = np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
    set_ids = parent_indices(
        np.array([len(shingles) for shingles in shingle_sets], np.int64)
    )
    for step in range(2 * size):
        if not len(elements):
            break
        hashes = splitmix64(elements, seed=step)
        hashed_bins = (hashes >> np.uint64(_VALUE_BITS)).astype(np.int64) * size >> (
            64 - _VALUE_BITS
        )
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(step << _VALUE_BITS)
        bins = hashed_bins if step < size else step - size
        np.minimum.at(sketches.reshape(-1), set_ids * size + bins, values)
        active_ids = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_empty_bins = np.zeros(len(shingle_sets), bool)
        has_empty_bins[active_ids] = (sketches[active_ids] == _EMPTY_BIN).any(axis=1)
        is_active = has_empty_bins[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def _compute_sketch_summaries(
    shingle_words: int, banding: LshBanding, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sketches = compute_fast_sketches(shingle_sets, banding.size).reshape(
        len(shingle_sets), banding.rows, banding.bands
    )
    buckets = np.arange(banding.bands, dtype=np.uint64)
    for row in range(banding.rows):
        buckets = splitmix64(buckets) + sketches[:, row]
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "buckets": _to_list_array(list(buckets)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    return _to_list_array(compute_shingle_sets(texts, shingle_words))


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
