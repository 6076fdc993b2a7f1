"""Encode text as little-endian uint32 token ids, the format that training loaders memory-map."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from playlist_engine.llm.batches import map_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# Pre-tokenization pattern for byte-level BPE. The atomic group is only an optimization.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# A very long whitespace run causes a stack overflow in tiktoken's pre-tokenizer.
_LONG_WHITESPACE_PATTERN = r"[\s\v\x85\pZ]{100}"


def token_ids(text: Column, tokenizer_file: str | None = None) -> Column:
    """Tokenize text with a `tokenizers` file, adding no special tokens. Null text yields no ids.

    The file is read on the driver and serialized with the tasks. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return map_text_batches(text, Encoder(path.read_text("utf-8")), "binary")


class Encoder:
    """Batch encoder that produces the same ids as `tokenizers`.

    Plain byte-level BPE runs five times faster on tiktoken with the same vocabulary. Other
    tokenizers, and texts with an added token or a long whitespace run, fall back to `tokenizers`.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._definition = definition
        self._ranks = (
            _byte_ranks(config["model"], added_tokens)
            if _is_plain_byte_bpe(config)
            else {}
        )
        self._exceptions = "|".join(
            [_LONG_WHITESPACE_PATTERN, *map(re.escape, added_tokens)]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(texts, self._exceptions).to_pylist()
        encoded = map(self._encode, texts.to_pylist(), needs_fallback)
        return pa.array(
            [np.asarray(ids, "<u4").tobytes() for ids in encoded], pa.binary()
        )

    def _encode(self, text: str, needs_fallback: bool) -> np.ndarray | list[int]:
        if needs_fallback or not self._ranks:
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._fast_tokenizer.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_tokenizer(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with no extra processing and ids that increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_ranks(model: dict, added_tokens: list[str]) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank, excluding added tokens.

    The vocabulary stores visible bytes as is, and the nth non-visible byte as code point 256 + n.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_by_code_point = dict(enumerate(escaped_bytes, 256))
    return {
        token.translate(byte_by_code_point).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
