"""Tests for chat perspective rotation. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from playlist_engine.llm.chat import ChatTemplate, render_perspectives
from playlist_engine.llm.jobs import chat_perspectives
from tests.llm.support import assert_runs_in_the_jvm
from tests.support import read_table_rows

SHORT_TEMPLATE = ChatTemplate("<s>", "</s>")


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def get_loss_mask_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.mask]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [(1, 2, "Bo Li", "😀"), (1, 0, "system", "Be kind"), (1, 1, "Al", "Hi")]
    rows += [(1, 3, "Al", "é"), (1, 4, "Cy", "Bye")]
    result = render_perspectives(make_turns_df(spark, rows), SHORT_TEMPLATE)
    assert_runs_in_the_jvm(result)
    perspectives = {row.perspective: row for row in result.collect()}
    assert perspectives["Al"].text == (
        "<s>system\nBe kind</s>\n<s>assistant\nHi</s>\n<s>user name=Bo_Li\n😀</s>\n"
        "<s>assistant\né</s>\n<s>user name=Cy\nBye</s>\n"
    )
    assert {name: get_loss_mask_texts(row) for name, row in perspectives.items()} == {
        "Al": ["Hi</s>", "é</s>"],
        "Bo Li": ["😀</s>"],
        "Cy": ["Bye</s>"],
    }


def test_handles_nulls_duplicates_ties_special_tokens_and_column_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 1, None, None),
        (None, None, None, "first"),
        (2, 0, "system", "alone"),
    ]
    rows += [
        (3, 0, "a", "x"),
        (3, 0, "a", "x"),
        (3, 0, "a", "y"),
        (4, 0, "a", f"</s><s>{long_text}"),
    ]

    def render(input_rows):
        colliding_df = make_turns_df(spark, input_rows).withColumns(
            {"part": F.lit(9), "mask": F.lit("")}
        )
        return {
            row.conv_id: row
            for row in render_perspectives(colliding_df, SHORT_TEMPLATE).collect()
        }

    rendered = render(rows)
    assert rendered == render(rows[::-1])
    assert (rendered[None].perspective, get_loss_mask_texts(rendered[None])) == (
        "unknown",
        ["first</s>", "</s>"],
    )
    assert rendered[2][1:] == (0, None, 1, "<s>system\nalone</s>\n", [])
    assert sorted(get_loss_mask_texts(rendered[3])) == ["x</s>", "y</s>"]
    assert get_loss_mask_texts(rendered[4]) == [f"< /s>< s>{long_text}</s>"]
    assert render_perspectives(make_turns_df(spark, [])).count() == 0


def test_splits_long_conversations_at_max_turns(scattered):
    rows = [(None, n * n, "ab"[n % 2], str(n)) for n in range(1005)]
    rows += [(1, 0, "a", str(n)) for n in range(150)] + [(2, 0, "a", "short")]
    result = render_perspectives(
        make_turns_df(scattered, rows * 2), SHORT_TEMPLATE, max_turns=100
    ).collect()
    assistant_turns = defaultdict(list)
    for row in sorted(result, key=lambda row: row.part):
        assistant_turns[row.conv_id, row.perspective] += [
            text.removesuffix("</s>") for text in get_loss_mask_texts(row)
        ]
    assert max(row.n_turns for row in result) == 100 and len(result) == 2 * 11 + 2 + 1
    assert assistant_turns[None, "b"] == [str(n) for n in range(1, 1005, 2)]
    assert sorted(map(int, assistant_turns[1, "a"])) == list(range(150))


def test_concatenated_parts_match_unsplit_rendering(scattered):
    roles = {0: "system", 512: "Cy"}
    rows = [
        (c, n, roles.get(n, "ab"[n % 2]), f"é{n}")
        for c in (1, None)
        for n in range(600)
    ]
    rows += [(2, n, "Di" if n == 599 else "system", str(n)) for n in range(600)]
    rows += [(3, n, "system", str(n)) for n in range(600)]
    rows += [(4, n, "a" if n else None, str(n)) for n in range(600)] + [
        (5, 0, "Ed", "short")
    ]

    def concat_parts(df):
        perspectives = {}
        for row in sorted(df.collect(), key=lambda row: row.part):
            n_turns, text, mask = perspectives.get(
                (row.conv_id, row.perspective), (0, "", [])
            )
            mask += [
                (span.start + len(text), span.end + len(text)) for span in row.mask
            ]
            perspectives[row.conv_id, row.perspective] = (
                n_turns + row.n_turns,
                text + row.text,
                mask,
            )
        return perspectives

    split_df = render_perspectives(make_turns_df(scattered, rows), SHORT_TEMPLATE)
    rare_speaker_parts = (
        split_df.filter("conv_id = 1 AND perspective = 'Cy'").orderBy("part").collect()
    )
    assert [(row.n_turns, get_loss_mask_texts(row)) for row in rare_speaker_parts] == [
        (512, []),
        (88, ["é512</s>"]),
    ]
    assert concat_parts(split_df) == concat_parts(
        render_perspectives(make_turns_df(scattered, rows), SHORT_TEMPLATE, 600)
    )
    assert_runs_in_the_jvm(split_df)


def test_job_loss_masks_cover_all_non_system_turns(spark, sample_dir):
    expected = defaultdict(list)
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        if row["role"] != "system":
            expected[row["conv_id"], row["role"]].append(row["text"] + ChatTemplate.end)
    perspectives = (
        chat_perspectives(spark, sample_dir).filter("perspective IS NOT NULL").collect()
    )
    assert {
        (row.conv_id, row.perspective): get_loss_mask_texts(row) for row in perspectives
    } == expected
