"""Synthetic text, reference implementations of word splitting, and shared test helpers."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb

from playlist_engine.equivalent_sql import get_equivalent_sql
from tests.support import assert_rows, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É İ ß K 😀 a b",
    "\x00\x1f\x7f",
    "﻿a\x0bb\x0cc",
]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_the_jvm(df) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))


def assert_job_matches_sql(job, spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(get_equivalent_sql(job)).to_arrow_table()
    result = job(spark, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
