"""Detect licenses by applying signature rules to each row, without a shuffle.

A keyword prefilter costs one hash lookup per word, and only rules with a matching keyword run
against the text. The only required column is `text`. Null or empty text yields no words and no
matches. Texts are scanned in full, regardless of length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    add_struct_fields,
    bind,
    struct_array_literal,
    find_all,
    group_overlapping_spans,
    tokenize_words,
    make_struct,
    text_or_empty,
)
from playlist_engine.llm.licenses.rules import KEY_PHRASES, Rule, load_default_rules

_RULE_FIELDS = (
    "label: string, confidence: double, keywords: array<string>, pattern: string"
)


def find_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Add the `n_words`, `licenses` and `key_phrases` columns.

    The last two are arrays of matches sorted by position, with fields `start`, `end` (zero-based
    word offsets, end exclusive), `rule` (the rule index), `label` and `confidence`. `licenses`
    excludes any match that overlaps one of higher confidence or is contained in one of equal
    confidence. If both span and confidence are equal, the earlier rule takes precedence.
    `key_phrases` contains every occurrence of `KEY_PHRASES`.
    """
    all_rules = [*KEY_PHRASES, *(load_default_rules() if rules is None else rules)]

    def scan_words(words: Column) -> Column:
        return bind(
            _apply_rules(words, all_rules),
            lambda matches: make_struct(
                n_words=F.size(words).cast("long"),
                licenses=F.flatten(
                    F.transform(
                        group_overlapping_spans(matches), _drop_suppressed_matches
                    )
                ),
                key_phrases=F.sort_array(
                    F.filter(matches, lambda m: m["rule"] < len(KEY_PHRASES))
                ),
            ),
        )

    return add_struct_fields(
        documents, bind(tokenize_words(text_or_empty()), scan_words)
    )


def _apply_rules(words: Column, rules: Sequence[Rule]) -> Column:
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_array = struct_array_literal(rules, _RULE_FIELDS)
    padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def apply_candidate_rules(found_keywords: Column) -> Column:
        def match_rules(text: Column) -> Column:
            return F.transform(
                rule_array,
                lambda rule, rule_index: F.when(
                    F.arrays_overlap(rule["keywords"], found_keywords),
                    _match_rule(text, rule, rule_index),
                ).otherwise(F.array()),
            )

        return F.when(
            F.size(found_keywords) > 0, F.flatten(bind(padded_text, match_rules))
        ).otherwise(F.array())

    return bind(
        F.array_intersect(words, F.split(F.lit(" ".join(keywords)), " ")),
        apply_candidate_rules,
    )


def _match_rule(padded_text: Column, rule: Column, rule_index: Column) -> Column:
    """Find a rule's matches. Words include their leading space, so space counts give offsets."""
    whole_word_pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
    return F.transform(
        find_all(padded_text, whole_word_pattern, _count_spaces),
        lambda match: make_struct(
            start=match["start"],
            end=match["end"],
            rule=rule_index,
            label=rule["label"],
            confidence=rule["confidence"],
        ),
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _drop_suppressed_matches(rivals: Column) -> Column:
    return F.filter(
        rivals, lambda match: ~F.exists(rivals, lambda other: _suppresses(other, match))
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    return F.when(
        other["confidence"] == match["confidence"],
        contains & (is_longer | (other["rule"] < match["rule"])),
    ).otherwise(overlaps & (other["confidence"] > match["confidence"]))
