"""Row-level text column expressions that run in the JVM."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All non-alphanumeric ASCII characters, for use inside a regex character class. Java uses a lookup
# table for individually listed characters, which is several times faster than testing a few ranges.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

_SCAN_BLOCK_SIZE = 256


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so results do not depend on the locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tokenize_words(text: Column) -> Column:
    """Split ASCII-lowercased text into runs of ASCII letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def make_struct(**fields: Column) -> Column:
    """Build a struct from named columns. Field order determines its sort order."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def struct_array_literal(rows: Iterable[NamedTuple], fields_ddl: str) -> Column:
    """Encode a small static table as an array literal of structs with the given DDL fields."""
    rows_json = json.dumps([row._asdict() for row in rows])
    return F.from_json(F.lit(rows_json), f"array<struct<{fields_ddl}>>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would recompute it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing input columns with the same names.

    The struct is evaluated once per row: unlike a projection, a generator is never inlined into
    downstream filters and projections.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        "`{}`".format(c.replace("`", "``"))
        for c in df.columns
        if c.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative ints.

    Appending to an array copies it, so long arrays are scanned in blocks with a carry.
    """

    def scan(items: Column, carry: Column) -> Column:
        return F.aggregate(
            items,
            F.array(carry),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        carries = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.slice(scan(block, carry), 2, F.size(block)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return F.flatten(bind(bind(values, split_into_blocks), scan_blocks))


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Find the leftmost non-overlapping regex matches, as structs of `start`, `end` and `value`.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of matches
    and gaps, as measured by `length_fn`. The pattern must not match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = F.zip_with(
            matches,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: make_struct(
                start=end - length_fn(value), end=end, value=value
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), add_offsets)


def group_overlapping_spans(spans: Column) -> Column:
    """Sort and group transitively overlapping spans. Structs need `start` first and an `end`."""

    def group_sorted_spans(sorted_spans: Column) -> Column:
        span_count = F.size(sorted_spans)

        def find_boundaries(running_max_end: Column) -> Column:
            return F.filter(
                F.sequence(F.lit(0), span_count),
                lambda i: F.coalesce(
                    F.get(sorted_spans, i)["start"] >= F.get(running_max_end, i - 1),
                    F.lit(True),
                ),
            )

        def split_at_boundaries(bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, span_count),
                lambda end, i: F.slice(sorted_spans, bounds[i] + 1, end - bounds[i]),
            )

        groups = bind(
            bind(prefix_scan(sorted_spans["end"], F.greatest), find_boundaries),
            split_at_boundaries,
        )
        return F.when(span_count > 0, groups).otherwise(F.array())

    return bind(F.sort_array(spans), group_sorted_spans)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans with `start` and `end` fields into sorted, disjoint intervals."""
    return F.transform(
        group_overlapping_spans(spans),
        lambda group: make_struct(
            start=group[0]["start"], end=F.array_max(group["end"])
        ),
    )


def complement_spans(disjoint_spans: Column, length: Column) -> Column:
    """Return the intervals of `0..length` before, between and after sorted, disjoint spans."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), disjoint_spans["end"]),
        F.concat(disjoint_spans["start"], F.array(length)),
        lambda start, end: make_struct(start=start, end=end),
    )
