"""Vectorized processing of Arrow text batches, sliced to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playlist_engine.session import register_library_by_value

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WordBatch(NamedTuple):
    """Flattened words from a batch of texts, dictionary-encoded as `ids` into a `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize on ASCII whitespace. `counts` holds the word count of each text."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column, treating nulls as empty strings.

    Each task gets its own copy of `func`, so a callable object may keep a cache. Spark holds
    several off-heap copies of each batch, so this sets the session's Arrow batch size to
    `BATCH_BYTES` unless it is already configured.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(chunk) for chunk in _iter_slices(texts.fill_null(""))]
        )
        pa.default_memory_pool().release_unused()
        return result

    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    register_library_by_value()
    return F.arrow_udf(process_batch, return_type)(F.make_valid_utf8(text))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a different pseudorandom uint64 bijection for each seed."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts whose start offsets fall in the same `SLICE_BYTES` range."""
    _, offsets = get_bytes_and_offsets(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield texts[start:end]
