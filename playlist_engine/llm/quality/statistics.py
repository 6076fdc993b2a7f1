"""Compute the exact counts used by the quality rules, in a single pass over each full text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import (
    WordBatch,
    map_text_batches,
    parent_indices,
    get_bytes_and_offsets,
)
from playlist_engine.llm.expressions import add_struct_fields

SYMBOLS = "#*$%&|<>"

# These statistics count bytes. Each UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": [
        b for b in range(256) if b >> 6 != 2 and chr(b) not in string.whitespace
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_punctuation": list(string.punctuation.encode()),
    "n_digits": list(string.digits.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
}

STATISTIC_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_odd_words",
)
STATISTICS_DDL = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)

_ORDINARY_WORD_PATTERN = r"^\pP?[\pL\pM]+(\pP[\pL\pM]+)*\pP{0,2}$"


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add `STATISTIC_COLUMNS` for `text`, splitting words on ASCII whitespace. Null yields zeros.

    `word_chars` counts the code points in words, and `n_symbols` counts those in `SYMBOLS`.
    `n_punctuation`, `n_digits` and `n_capitals` count ASCII only. `n_lines` counts non-blank lines,
    and `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words in any
    trigram that occurs more than once. `n_odd_words` counts words that do not consist of letters
    with ordinary punctuation.
    """
    return add_struct_fields(
        documents, map_text_batches(F.col("text"), text_statistics, STATISTICS_DDL)
    )


def text_statistics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch.of(texts)
    text_indices = parent_indices(words.counts)
    is_irregular = ~pc.match_substring_regex(
        words.vocabulary, _ORDINARY_WORD_PATTERN
    ).to_numpy(False)
    is_repeated = _repeated_ngram_mask(words, text_indices)
    columns = {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=len(texts)),
        "n_odd_words": np.bincount(
            text_indices[is_irregular[words.ids]], minlength=len(texts)
        ),
        **_count_bytes_and_lines(texts),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in STATISTIC_COLUMNS], STATISTIC_COLUMNS
    )


def _count_bytes_and_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    line_counts, distinct_line_counts = np.zeros((2, len(texts)), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        histograms[row] = np.bincount(data[start:end], minlength=256)
        nonblank_lines = [
            line for line in data[start:end].tobytes().split(b"\n") if line.strip()
        ]
        line_counts[row], distinct_line_counts[row] = len(nonblank_lines), len(
            set(nonblank_lines)
        )
    counts = {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }
    return {
        **counts,
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
    }


def _repeated_ngram_mask(
    words: WordBatch, text_indices: np.ndarray, ngram_size: int = 3
) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text.

    Duplicates are found by a collision-free integer key, built from the text index and word ids.
    """
    starts = np.flatnonzero(
        text_indices[: 1 - ngram_size] == text_indices[ngram_size - 1 :]
    )
    ngram_keys = text_indices[starts]
    base = len(words.vocabulary)
    for offset in range(ngram_size):
        if (int(ngram_keys.max(initial=0)) + 1) * base >= 2**63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * base + words.ids[starts + offset]
    sorted_keys = np.sort(ngram_keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeated_starts = starts[pc.is_in(ngram_keys, duplicate_keys).to_numpy(False)]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        mask[repeated_starts + offset] = True
    return mask
