"""Render each dialogue once per participant, with that one as the assistant. Built-ins only.

Turns need `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored. Rows that
are equal in all four are one turn. Turns are ordered by `turn`, nulls first, and ties by a hash of
their content. A null role is the speaker "unknown", a null text is empty, and the rows with a null
`conv_id` form one conversation. No text is shortened.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    add_struct_fields,
    bind,
    make_struct,
    prefix_scan,
    text_or_empty,
)
from playlist_engine.operators.joins import broadcast_if_small, skew_join
from playlist_engine.operators.ordered import OrderedGroups
from playlist_engine.session import materialize_and_count

SYSTEM = "system"
MAX_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, a heading, a line break, the text, `end` and a line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    own_heading: str = "assistant"
    other_heading: str = "user name=%s"


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """One row per `conv_id`, `part` and `perspective`, with `n_turns`, `text` and `mask`.

    Every speaker but "system" gets a perspective, in which the others are named users. The mask
    lists the `start` and `end`, in code points, of what a model should learn to write: that
    speaker's texts with their end markers. A marker inside a text is broken up by a space.

    A conversation of more than `max_turns` continues in further parts, numbered from 0, so that no
    task holds a huge one whole. Every part has all the conversation's perspectives, with an empty
    mask where one is silent, so the parts of each join into the whole dialogue. A conversation
    with system turns only has one perspective, which is null.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        make_struct(turn=F.col("turn"), tie=F.xxhash64(speaker, text_or_empty())).alias(
            "place"
        ),
        speaker.alias("speaker"),
        _sanitize_special_tokens(text_or_empty(), template).alias("text"),
    )
    views = _explode_perspectives(messages, max_turns)
    return add_struct_fields(
        views, _render_turns(F.col("turns"), F.col("perspective"), template)
    ).select("conversation.conv_id", "part", "perspective", "n_turns", "text", "mask")


def _explode_perspectives(messages: DataFrame, max_turns: int) -> DataFrame:
    """The `turns` of each part, once for each `perspective` of its conversation."""
    sizes = messages.groupBy("conversation").count()
    overlong, count = materialize_and_count(sizes.filter(F.col("count") > max_turns))
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    if not count:
        parts = _collect_turns(messages.withColumn("part", F.lit(0).cast("long")))
        return parts.withColumn("perspective", F.explode_outer(participants))

    to_split = messages.join(
        broadcast_if_small(overlong, count), "conversation", "left_semi"
    )
    speakers, count = materialize_and_count(
        to_split.filter(F.col("speaker") != SYSTEM)
        .select("conversation", "speaker")
        .distinct()
    )
    parts = _collect_turns(_assign_parts(messages, to_split, max_turns))
    paired = skew_join(
        parts, broadcast_if_small(speakers, count), "conversation", "left"
    )
    perspectives = F.when(F.col("speaker").isNull(), participants).otherwise(
        F.array("speaker")
    )
    return paired.withColumn("perspective", F.explode_outer(perspectives))


def _assign_parts(
    messages: DataFrame, to_split: DataFrame, max_turns: int
) -> DataFrame:
    """Add `part`. Only the keys of the messages in `to_split` are numbered, across tasks."""
    keys = ["conversation", "place"]
    places = to_split.select(keys).distinct()
    numbered = OrderedGroups.of(places, keys[:1], keys[1:]).position("position").rows
    later, count = materialize_and_count(
        numbered.selectExpr(*keys, f"position div {max_turns} AS part").filter(
            "part > 0"
        )
    )
    return skew_join(messages, broadcast_if_small(later, count), keys, "left").fillna(
        {"part": 0}
    )


def _collect_turns(messages: DataFrame) -> DataFrame:
    turns = F.sort_array(F.collect_set(F.struct("place", "speaker", "text")))
    return messages.groupBy("conversation", "part").agg(turns.alias("turns"))


def _sanitize_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_turns(turns: Column, perspective: Column, template: ChatTemplate) -> Column:
    def segment(turn: Column) -> Column:
        is_own = turn["speaker"].eqNullSafe(perspective)
        name = F.regexp_replace(
            _sanitize_special_tokens(turn["speaker"], template), r"\s+", "_"
        )
        heading = (
            F.when(is_own, template.own_heading)
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(F.format_string(template.other_heading, name))
        )
        body = F.concat(turn["text"], F.lit(template.end))
        return make_struct(
            text=F.concat(
                F.lit(template.start), heading, F.lit("\n"), body, F.lit("\n")
            ),
            trained=F.when(is_own, F.length(body)),
        )

    def joined(segments: Column) -> Column:
        ends = prefix_scan(F.transform(segments["text"], F.length), operator.add)
        spans = F.zip_with(
            segments,
            ends,
            lambda s, end: make_struct(start=end - 1 - s["trained"], end=end - 1),
        )
        return make_struct(
            n_turns=F.size(segments),
            text=F.array_join(segments["text"], ""),
            mask=F.filter(spans, lambda span: span["start"].isNotNull()),
        )

    return bind(F.transform(turns, segment), joined)
