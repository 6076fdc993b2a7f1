"""Binary features for each block, based on its ancestors, text and position in the page."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np

from playlist_engine.llm.extraction.blocks import Block, Element, Page

# An element's role is inferred from its tag or keywords in its class, id or role attribute. Earlier
# roles take precedence, so "comment-content" is classified as a comment.
ROLE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses disqus discussion",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot adbox "
    "sponsor sponsored promo promoted promotion banner",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog alertdialog "
    "paywall disclaimer",
    "form": "newsletter subscribe signup login search form",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc "
    "toolbar topbar skip",
    "sidebar": "sidebar side aside widget widgets rail complementary related recommended popular "
    "trending teaser",
    "footer": "footer foot contentinfo copyright legal colophon",
    "meta": "share sharing social tags byline meta author",
    "header": "header head masthead logo brand",
    "content": "article content main post entry story body text prose",
}
ROLE_TAGS = {
    "dialog": "notice",
    **dict.fromkeys(
        ("form", "button", "select", "label", "fieldset", "search"), "form"
    ),
    **dict.fromkeys(("nav", "menu"), "menu"),
    "aside": "sidebar",
    "footer": "footer",
    "header": "header",
    **dict.fromkeys(("article", "main"), "content"),
}

_ROLES = ("hidden", *ROLE_WORDS, "lead")
_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ANCESTOR_TAGS = ("article", "main", "section", "ul", "ol", "table")
_LEAF_TAGS = ("p", "h1", "h2", "h3", "h4", "li", "td", "div", "pre")
_CONTAINER_TAGS = {*"html body div section td center".split(), *ROLE_TAGS}
_CORE_WEIGHTS = {"under furniture": 0.01, "under content": 5}
_LENGTH_BINS = (12, 30, 60, 120, 300)
_LINK_DENSITY_BINS = (0.0, 0.3, 0.7)

FEATURES = (
    "always",
    *[f"{scope} {role}" for scope in ("under", "nearest") for role in _ROLES],
    *[f"under <{tag}>" for tag in _ANCESTOR_TAGS],
    *[f"is <{tag}>" for tag in _LEAF_TAGS],
    *[f"length {bin_index}" for bin_index in range(len(_LENGTH_BINS) + 1)],
    *[f"links {bin_index}" for bin_index in range(len(_LINK_DENSITY_BINS) + 1)],
    *[
        f"{position} core"
        for position in ("before", "in", "deep in", "after", "beside")
    ],
    "under furniture",
    "outside content",
    "stray",
    "stray small print",
    "ends sentence",
    "small print",
    "in title",
)

_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_NEAR_CORE_MASK = (
    _FEATURE_BITS["in core"]
    | _FEATURE_BITS["deep in core"]
    | _FEATURE_BITS["beside core"]
    | _FEATURE_BITS["under <article>"]
)
_ROW_BYTES = len(FEATURES) // 8 + 1

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_STATE_CLASS_PATTERN = re.compile(
    r"""(?<![\w-])(?:has|with|no|is|tag|category)[-_][\w-]+"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""display: ?none|aria-hidden=["']?true|[\s"']hidden(?![\w-])""", re.I
)
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|privacy policy|rights reserved|terms of|subscribe|sign up|log in|advertis|sponsored"
    "|read more|share (?:on|this)"
)


def extract_block_features(page: Page) -> np.ndarray:
    """Return a binary matrix with one row per block and one column per entry in `FEATURES`."""
    element_bits = _element_features(page)
    core_bits = _core_features(page, element_bits)
    has_content = any(
        element_bits[b.element] & _FEATURE_BITS["nearest content"] for b in page.blocks
    )
    rows = []
    for block in page.blocks:
        bits = (
            element_bits[block.element]
            | core_bits[block.element]
            | _text_features(block, page.title)
        )
        leaf_tag = page.elements[page.elements[block.element].innermost_block].tag
        is_layout_cell = leaf_tag == "td" and not bits & (
            _NEAR_CORE_MASK | _FEATURE_BITS["under content"]
        )
        bits |= _FEATURE_BITS.get(
            "is <div>" if is_layout_cell else f"is <{leaf_tag}>", 0
        )
        if has_content and not bits & _FEATURE_BITS["under content"]:
            bits |= _FEATURE_BITS["outside content"]
        if not bits & _NEAR_CORE_MASK:
            bits |= _FEATURE_BITS[
                "stray small print" if bits & _FEATURE_BITS["small print"] else "stray"
            ]
        rows.append(bits.to_bytes(_ROW_BYTES, "little"))
    packed = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, _ROW_BYTES)
    return np.unpackbits(packed, axis=1, count=len(FEATURES), bitorder="little")


def _infer_role(element: Element) -> str | None:
    roles = {ROLE_TAGS.get(element.tag)}
    if element.attributes:
        names = _STATE_CLASS_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes))
        )
        roles.update(
            _ROLE_BY_WORD.get(word.lower())
            for word in _NAME_WORD_PATTERN.findall(names)
        )
        if _HIDDEN_PATTERN.search(element.attributes):
            return "hidden"
    return min(roles - {None}, key=_ROLES.index, default=None)


def _element_features(page: Page) -> list[int]:
    """Return a feature bitmask per element, including features inherited from its ancestors."""
    wrappers = _find_page_wrappers(page)
    inherited_bits = [_FEATURE_BITS["always"]]
    nearest_role_bits = [0]
    for index, element in enumerate(page.elements[1:], 1):
        bits = inherited_bits[element.parent] | _FEATURE_BITS.get(
            f"under <{element.tag}>", 0
        )
        role = (
            _infer_role(element)
            if element.attributes or element.tag in ROLE_TAGS
            else None
        )
        if role == "header" and bits & _FEATURE_BITS["under content"]:
            role = "lead"
        elif element.tag in ("html", "body") or (
            index in wrappers and role != "content"
        ):
            role = None
        if role:
            bits |= _FEATURE_BITS[f"under {role}"] | _FEATURE_BITS[
                "under furniture"
            ] * (role not in _ROLES[-2:])
        inherited_bits.append(bits)
        nearest_role_bits.append(
            _FEATURE_BITS[f"nearest {role}"]
            if role
            else nearest_role_bits[element.parent]
        )
    return [
        bits | role_bit for bits, role_bit in zip(inherited_bits, nearest_role_bits)
    ]


def _find_page_wrappers(page: Page) -> set[int]:
    """Find elements containing an `h1` and most of the non-link text, regardless of class or id."""
    text_lengths = [0.0] * len(page.elements)
    has_h1 = [element.tag == "h1" for element in page.elements]
    for block in page.blocks:
        text_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for index in range(len(text_lengths) - 1, 0, -1):
        parent = page.elements[index].parent
        text_lengths[parent] += text_lengths[index]
        has_h1[parent] |= has_h1[index]
    return {
        i
        for i, length in enumerate(text_lengths)
        if has_h1[i] and length > 0.6 * text_lengths[0]
    }


def _core_features(page: Page, element_bits: list[int]) -> list[int]:
    """Encode element positions relative to the core: the container with the most non-link text."""
    containers = [0]
    for index, element in enumerate(page.elements[1:], 1):
        containers.append(
            index if element.tag in _CONTAINER_TAGS else containers[element.parent]
        )
    container_scores = Counter({0: 0})
    for block in page.blocks:
        bits = element_bits[block.element]
        weight = next(
            (w for name, w in _CORE_WEIGHTS.items() if bits & _FEATURE_BITS[name]), 1
        )
        container_scores[containers[block.element]] += (
            weight * len(block.text) * (1 - block.link_share)
        )
    core = max(container_scores, key=container_scores.get)
    parent_container = containers[page.elements[core].parent]

    core_subtree, position_bits = {core}, []
    for index, (element, container) in enumerate(zip(page.elements, containers)):
        if element.parent in core_subtree:
            core_subtree.add(index)
        if index in core_subtree:
            position_bits.append(
                _FEATURE_BITS["in core" if container == core else "deep in core"]
            )
        else:
            side_bit = _FEATURE_BITS["before core" if index < core else "after core"]
            position_bits.append(
                side_bit
                | _FEATURE_BITS["beside core"] * (container == parent_container)
            )
    return position_bits


def _text_features(block: Block, title: str) -> int:
    text = block.text
    is_short = len(text) <= _LENGTH_BINS[-1]
    return (
        _FEATURE_BITS["length 0"] << bisect_left(_LENGTH_BINS, len(text))
        | _FEATURE_BITS["links 0"] << bisect_left(_LINK_DENSITY_BINS, block.link_share)
        | _FEATURE_BITS["ends sentence"] * (text[-1] in '.!?…"”。！？')
        | _FEATURE_BITS["small print"]
        * bool(is_short and _BOILERPLATE_PATTERN.search(text.lower()))
        | _FEATURE_BITS["in title"]
        * (is_short and 2 * len(text) >= len(title) and text in title)
    )
