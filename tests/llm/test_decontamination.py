"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from playlist_engine.llm import decontamination
from playlist_engine.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from playlist_engine.llm.jobs import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    assert_runs_in_the_jvm,
    documents,
    collect_sorted,
    split_normalized_words,
    random_text,
)
from tests.support import assert_rows, collect_multiset, get_final_plan

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_overlap(text, items) -> tuple:
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 2000])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(rng.choice("aAéÉ") + rng.choice(" _.\n") for _ in range(n_words))

    items = [
        (2, generate_text(14)),
        (10, generate_text(10)),
        (9, generate_text(5)),
        (9, generate_text(4)),
        (None, generate_text(5)),
    ]
    items += [
        (3, None),
        (4, "..."),
        (5, NUMBER_WORDS),
        (100, NUMBER_WORDS),
        (6, "😀\u00a0A\u2028B"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(1, 300)) for _ in range(60))]
    texts += [
        *(text for _, text in items),
        f"{NUMBER_WORDS} {random_text(rng, 8)} " * 1000,
    ]
    result = mark_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert_runs_in_the_jvm(result)
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (doc_id, *brute_force_overlap(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_counts_do_not_shuffle_text_when_matches_exceed_broadcast_limit(
    scattered, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 1000)
    docs_df = documents(scattered, [NUMBER_WORDS] * 20)
    result = mark_contamination(
        docs_df, make_benchmark_df(scattered, [(1, NUMBER_WORDS)])
    )
    counts_df = result.select("n_words", "n_hit")
    assert_rows(counts_df, [(12, 12)] * 20)
    post_shuffle_plan, exchange, _ = get_final_plan(counts_df).partition(
        "Exchange hashpartitioning"
    )
    assert exchange and "text#" not in post_shuffle_plan


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    texts = [f"(Start: {NUMBER_WORDS.upper()}!) Mid; a-b end.", "a b", "b, a", None]
    benchmark_df = make_benchmark_df(spark, [(1, NUMBER_WORDS), (2, "a b")])
    result = remove_contaminated_spans(documents(spark, texts), benchmark_df)
    assert [row.text for row in collect_sorted(result)] == [
        "(Start: Mid; end.",
        "",
        "b, a",
        None,
    ]


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    docs_df = documents(
        spark, ["a b", "a b", "c", "a b", "c", "c"], [1, 1, 1, None, None, None]
    )
    colliding_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("spans", "text_hash", "found_in")}
    )
    benchmark_df = make_benchmark_df(spark, [(1, "a b")])
    clean_df = drop_contaminated(colliding_df, benchmark_df)
    assert clean_df.columns == colliding_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        {(1, "c"): 1, (None, "c"): 2}
    )
    marked_rows = collect_multiset(
        mark_contamination(colliding_df, benchmark_df), "text_hash", "spans"
    )
    assert marked_rows == Counter({("x", ((0, 2),)): 3, ("x", ()): 3})


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(documents(spark, ["a"]), make_benchmark_df(spark, [])).count()
        == 1
    )
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_job_matches_sql(benchmark_overlap, spark, sample_dir)
