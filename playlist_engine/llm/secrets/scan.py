"""Detect secrets with regex patterns and randomness tests, row by row and without a shuffle.

Only the `text` column is required. Null or empty text has no secrets and is left unchanged. Text
is scanned in full regardless of length.
"""

from __future__ import annotations

import codecs
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    add_struct_fields,
    bind,
    find_all,
    complement_spans,
    merge_spans,
    make_struct,
    text_or_empty,
)
from playlist_engine.llm.secrets.randomness import (
    benjamini_hochberg_cutoff,
    human_made_p_value,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0123456789abcdef]{24,}"

# The randomness tests have almost no statistical power below 20 characters.
_MIN_TOKEN_LENGTH = 20
_DIGIT_OR_MIXED_CASE_PATTERN = "[0-9]|[a-z][A-Z]"


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `secrets` array of structs with `kind`, `start`, `end` and `value_start` fields.

    Offsets are zero-based and measured in code points. The kinds are a value assigned to a name
    like "password" (`assign`; the span starts at the name), a cloud access key (`access`), a long
    hexadecimal string (`hex`), and a token flagged by the randomness tests (`random`). For `random`,
    the false discovery rate is controlled across each document's tokens, including path segments,
    and overlapping tokens are merged into one span. Spans of different kinds may overlap. Spans are
    sorted by `start`, with ties broken in `SECRET_KINDS` order.
    """
    text = text_or_empty()
    spans = F.concat(
        _find_assignments(text),
        _matches_to_spans("access", find_all(text, F.lit(_ACCESS_KEY_PATTERN))),
        _matches_to_spans("hex", find_all(text, F.lit(_HEX_KEY_PATTERN))),
        _matches_to_spans("random", _find_random_tokens(text, false_discovery_rate)),
    )
    sortable_spans = F.transform(
        spans,
        lambda span: make_struct(
            start=span["start"],
            rank=F.array_position(F.lit(list(SECRET_KINDS)), span["kind"]),
            span=span,
        ),
    )
    return add_struct_fields(
        documents, make_struct(secrets=F.sort_array(sortable_spans)["span"])
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Run `find_secrets` and replace each merged span of secret values in `text` with `placeholder`."""
    value_spans = F.transform(
        "secrets", lambda span: make_struct(start=span["value_start"], end=span["end"])
    )
    retained_spans = bind(
        merge_spans(value_spans),
        lambda merged: complement_spans(merged, F.length("text")),
    )
    redacted_text = F.array_join(
        _extract_substrings(F.col("text"), retained_spans), placeholder
    )
    return find_secrets(documents, false_discovery_rate).withColumn(
        "text", F.when(F.size("secrets") > 0, redacted_text).otherwise(F.col("text"))
    )


def _match_to_span(kind: str, match: Column, value_start: Column) -> Column:
    return make_struct(
        kind=F.lit(kind),
        start=match["start"],
        end=match["end"],
        value_start=value_start,
    )


def _matches_to_spans(kind: str, matches: Column) -> Column:
    return F.transform(
        matches, lambda match: _match_to_span(kind, match, match["start"])
    )


def _find_assignments(text: Column) -> Column:
    def to_span(match: Column) -> Column:
        value = F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)
        return _match_to_span("assign", match, match["end"] - F.length(value))

    spans = F.transform(find_all(text, F.lit(_ASSIGNMENT_PATTERN)), to_span)
    return F.filter(
        spans, lambda s: s["end"] - s["value_start"] >= _MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_candidate_runs(text: Column, extra_chars: str) -> Column:
    """Find maximal runs of letters, digits and `extra_chars` that qualify for randomness testing."""
    char_class = f"[{ascii_letters}{digits}{extra_chars}]"
    runs = find_all(
        text, F.lit(f"(?<!{char_class}){char_class}{{{_MIN_TOKEN_LENGTH},}}")
    )
    return F.filter(runs, lambda run: run["value"].rlike(_DIGIT_OR_MIXED_CASE_PATTERN))


def _extract_candidate_tokens(run: Column) -> Column:
    """Extract the tokens in a run that could be secret keys, without duplicate spans.

    Punctuation may separate a key from a path or be part of the key, so the run is split three ways:
    on all punctuation, on characters not in base64, and on characters not in base64url.
    """

    def find_tokens_with(chars: str) -> Column:
        return F.filter(
            _find_candidate_runs(run["value"], chars),
            lambda t: t["value"].rlike(f"[{chars}]"),
        )

    def add_run_offset(token: Column) -> Column:
        start = run["start"] + token["start"]
        end = run["start"] + token["end"]
        return make_struct(start=start, end=end, value=token["value"])

    return F.transform(
        F.concat(
            _find_candidate_runs(run["value"], ""),
            find_tokens_with("+/"),
            find_tokens_with("_-"),
        ),
        add_run_offset,
    )


def _find_random_tokens(text: Column, false_discovery_rate: float) -> Column:
    tokens = F.flatten(
        F.transform(_find_candidate_runs(text, "+/_-"), _extract_candidate_tokens)
    )
    scored_tokens = F.transform(
        tokens,
        lambda t: make_struct(
            start=t["start"], end=t["end"], p=human_made_p_value(t["value"])
        ),
    )

    def filter_significant(tokens: Column) -> Column:
        cutoff = benjamini_hochberg_cutoff(tokens["p"], false_discovery_rate)
        return bind(
            cutoff,
            lambda max_p_value: F.filter(tokens, lambda t: t["p"] <= max_p_value),
        )

    return merge_spans(bind(scored_tokens, filter_significant))


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span via UTF-32, since indexing UTF-8 by code point requires a linear scan."""
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(byte_order_mark, span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )
