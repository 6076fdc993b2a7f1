"""Pseudonymize text row by row, deriving each pseudonym only from the value and the key.

Equal values get the same pseudonym across documents and runs, with no lookup table and therefore
no shuffle. The key is serialized with the tasks but never appears in a query plan, column or log.

The only required column is `text`. Null or empty text is left unchanged and yields no matches.
Texts are scanned in full, regardless of length.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import map_text_batches
from playlist_engine.llm.expressions import add_struct_fields, bind, make_struct
from playlist_engine.llm.pii.feistel import KeyedPermutation
from playlist_engine.llm.pii.formats import FORMATS

# Avoid matching in the middle of a word, a longer number or a dotted number.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_AFTER = r"(?!\.?[0-9])"
_PATTERNS_BY_KIND = {
    kind: re.compile(f"(?:{f.pattern}){_AFTER}") for kind, f in FORMATS.items()
}
_COMBINED_PATTERN = re.compile(
    f"{_BEFORE}(?:{'|'.join(f.pattern for f in FORMATS.values())}){_AFTER}"
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("pii", pa.list_(_SPAN_TYPE))])
_RESULT_DDL = "text string, pii array<struct<kind: string, start: int, end: int>>"


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` and add `pii`, with the `kind`, `start` and `end` of each pseudonym.

    `kind` is a key of `FORMATS`. Numbers that fail checksum or range validation are unchanged.
    """
    return _permute_values(documents, KeyedPermutation(key))


def restore_originals(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize`. Dates that had no leading zeros may be restored zero-padded."""
    return _permute_values(documents, KeyedPermutation(key, step=-1))


def replace_pii(
    text: str, permutation: KeyedPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with every valid PII value permuted, and the spans of the replacements."""
    parts = []
    spans = []
    last_end = 0
    search_start = 0
    offset_shift = 0
    while candidate := _COMBINED_PATTERN.search(text, search_start):
        start = candidate.start()
        search_start = start + 1
        for kind, pattern in _PATTERNS_BY_KIND.items():
            match = pattern.match(text, start)
            if match and (replacement := FORMATS[kind].convert(match[0], permutation)):
                parts += [text[last_end:start], replacement]
                spans.append(
                    (
                        kind,
                        start + offset_shift,
                        start + offset_shift + len(replacement),
                    )
                )
                offset_shift += len(replacement) - len(match[0])
                last_end = search_start = match.end()
                break
    return "".join([*parts, text[last_end:]]), spans


def _permute_values(documents: DataFrame, permutation: KeyedPermutation) -> DataFrame:
    if not permutation.key:
        raise ValueError("The pseudonym key must not be empty")

    def replace_pii_batch(texts: pa.Array) -> pa.Array:
        """Replace PII in a batch, returning null for unchanged texts to avoid sending them back."""
        results = [(None, [])] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, "[0-9@]").to_numpy(False)
        ):
            text, spans = replace_pii(texts[row].as_py(), permutation)
            if spans:
                results[row] = (text, spans)
        return pa.array(results, _RESULT_TYPE)

    output_struct = bind(
        map_text_batches(F.col("text"), replace_pii_batch, _RESULT_DDL),
        lambda result: make_struct(
            text=F.coalesce(result["text"], F.col("text")), pii=result["pii"]
        ),
    )
    return add_struct_fields(documents, output_struct)
