"""Bloom filter cascades (Larisch et al., 2017) for exact membership within a known universe.

The first level encodes the members. The second encodes the first level's false positives in the
universe, the third encodes the members that pass the second, and so on until a level has no false
positives. Size grows linearly with the member count and only logarithmically with the universe.

Keys are 16-byte fingerprints in a column named `fingerprint`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import get_bytes_and_offsets, splitmix64
from playlist_engine.session import materialize_and_count, register_library_by_value

# Each hash function halves a level's false positive rate and costs 1.44 bits per key.
FEWEST_HASHES, MOST_HASHES = 6, 40


def fingerprint(key: Column) -> Column:
    return F.unhex(F.md5(key))


@dataclass(frozen=True)
class _BloomFilterLayout:
    """Size and hashing parameters of a single Bloom filter."""

    words: int
    hashes: int
    seed: int

    def place(self, keys: np.ndarray, hash_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given hash function."""
        hash_values = splitmix64(
            splitmix64(keys[:, 0], self.seed * MOST_HASHES + hash_index) ^ keys[:, 1]
        )
        word_indices = (hash_values >> np.uint64(6)).astype(np.int64) % self.words
        return word_indices, (np.uint64(1) << (hash_values & np.uint64(63))).view(
            np.int64
        )

    def set_bits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a partial filter for one partition and yield its non-zero words."""
        bits = np.zeros(self.words, np.int64)
        for batch in batches:
            for hash_index in range(self.hashes):
                np.bitwise_or.at(
                    bits, *self.place(_as_keys(batch["fingerprint"]), hash_index)
                )
        yield pa.record_batch({"word": np.flatnonzero(bits), "bits": bits[bits != 0]})


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. A key is a member if it passes an odd number of consecutive levels."""

    levels: Sequence[tuple[_BloomFilterLayout, Broadcast]]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade in two scans of `universe`, shuffling only its distinct first-level hits."""
        register_library_by_value()
        level_keys, key_count = materialize_and_count(
            members.select("fingerprint").distinct()
        )
        probe_keys = universe.select("fingerprint")
        probe_count = universe.count() if key_count else 0
        levels = []
        while key_count:
            levels.append(
                _build_level(level_keys, key_count, probe_count, seed=len(levels))
            )
            hits = probe_keys.filter(
                cls(levels[-1:]).contains(F.array("fingerprint"))[0]
            )
            false_positives = (
                hits.distinct().subtract(level_keys) if len(levels) == 1 else hits
            )
            probe_keys, probe_count = level_keys, key_count
            level_keys, key_count = materialize_and_count(false_positives)
        return cls(levels)

    def contains(self, fingerprints: Column) -> Column:
        """Return a membership flag for each fingerprint in an array. All must be in the universe."""

        def probe(arrays: pa.Array) -> pa.Array:
            offsets = np.append(0, np.cumsum(arrays.value_lengths().fill_null(0)))
            return pa.ListArray.from_arrays(
                offsets, self._depths(arrays.flatten()) % 2 == 1
            )

        return F.arrow_udf(probe, "array<boolean>")(fingerprints)

    def _depths(self, fingerprints: pa.Array) -> np.ndarray:
        keys = _as_keys(fingerprints)
        depths = np.zeros(len(fingerprints), np.int64)
        active_indices = np.arange(len(keys))
        for layout, bits in self.levels:
            for hash_index in range(layout.hashes):
                word_indices, bit_masks = layout.place(keys[active_indices], hash_index)
                active_indices = active_indices[
                    bits.value[word_indices] & bit_masks != 0
                ]
            depths[active_indices] += 1
        return depths


def _as_keys(fingerprints: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(fingerprints)[0].view("<u8").reshape(-1, 2)


def _build_level(
    keys: DataFrame, key_count: int, probe_count: int, seed: int
) -> tuple[_BloomFilterLayout, Broadcast]:
    """Build a filter targeting at most `key_count` false positives among `probe_count` keys."""
    num_hashes = min(
        max(ceil(log2(max(probe_count, 1) / key_count)), FEWEST_HASHES), MOST_HASHES
    )
    layout = _BloomFilterLayout(
        ceil(key_count * num_hashes / log(2) / 64), num_hashes, seed
    )
    partial_filters = keys.mapInArrow(layout.set_bits, "word long, bits long")
    merged = (
        partial_filters.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bits = np.zeros(layout.words, np.int64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return layout, keys.sparkSession.sparkContext.broadcast(bits)
