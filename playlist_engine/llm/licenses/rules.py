"""Load and parse the license signature rules in `signatures.txt`."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple

# Confidence score per evidence type, also used as the priority when detections overlap.
CONFIDENCE = {"wording": 0.95, "version": 0.9, "name": 0.7, "notice": 0.6, "hint": 0.3}

_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(version |ver |v ?)?",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(s|atives|ative works)",
    "<sa>": "share ?alike",
    "<fsf>": "( as published by the free software foundation)?( either)?",
    "<later>": "( of the licen[sc]e)? or( at your option)?( any)? later",
}


class Rule(NamedTuple):
    """A regex over whole lowercased words, applied only to texts containing one of its keywords."""

    label: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


# Phrases that are always reported, even when they occur inside a more specific license statement.
KEY_PHRASES = (
    Rule("cc-by", CONFIDENCE["name"], ("cc",), "cc by"),
    Rule("gpl", CONFIDENCE["name"], ("license",), "general public license"),
    Rule("reserved", CONFIDENCE["notice"], ("reserved",), "all rights reserved"),
)


def load_default_rules() -> list[Rule]:
    return parse_rules(
        (resources.files(__package__) / "signatures.txt").read_text("utf-8")
    )


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse `label keyword,keyword regex` lines grouped under `[evidence type]` section headers."""
    rules, confidence = [], CONFIDENCE["hint"]
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            confidence = CONFIDENCE[line.strip("[]")]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, confidence, tuple(keywords.split(",")), pattern))
    return rules
