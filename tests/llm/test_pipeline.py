"""Corpus pipeline tests with injected bad records. The documents and password are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlist_engine.llm.tables import TEXT_TABLES
from tests.llm.support import EDGE_CASE_TEXTS, random_text

RANDOM = Random(13)
CLEAN_TEXTS = [random_text(RANDOM, 120) for _ in range(30)]
QUESTION = random_text(RANDOM, 15)
INJECTED_TEXTS = {
    100: "too short",
    101: random_text(RANDOM, 100).replace(" ", " | "),
    102: random_text(RANDOM, 100).replace(" ", "### "),
    103: CLEAN_TEXTS[0],
    104: f"{CLEAN_TEXTS[1]} and more",
    105: f"{random_text(RANDOM, 100)} {QUESTION}",
    106: f"{random_text(RANDOM, 100)} password=correcthorse",
}


def table(spark, name: str, rows):
    return spark.createDataFrame(
        rows, ", ".join(map(" ".join, TEXT_TABLES[name].items()))
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {**dict(enumerate(CLEAN_TEXTS)), **INJECTED_TEXTS}
    tables = {
        "documents": [
            (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
        ],
        "labels": [(101, 0, 0), *((doc_id, 1, 0) for doc_id in range(20))],
        "benchmark": [(1, QUESTION)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(
    spark, corpus_dir, tmp_path, reported
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    remaining_ids = {"quality_rules": {103, 104, 105, 106}, "near_dedup": {105, 106}}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = {
            row.doc_id: row
            for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        }
        assert rows.keys() & INJECTED_TEXTS.keys() == remaining_ids.get(name, {106})
        assert all(
            rows[n] == (n, text, "en", None, len(text))
            for n, text in enumerate(CLEAN_TEXTS)
        )
    assert rows[106].text.endswith("password=[SECRET]") and rows[106].n_chars == len(
        rows[106].text
    )
    assert {chunk.doc_id for chunk in packed_df.collect()} == rows.keys()
    assert reported("corpus stage secret_scan") == {"rows": 31}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 3),
        ("near_dedup", 9),
        ("decontamination", 10),
        ("secret_scan", 10),
        ("packing", 10),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, kept):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 200)
    ]
    rows += [(0, CLEAN_TEXTS[0], "en", "a", 1)] * 2 + [
        (None, CLEAN_TEXTS[1], "en", "a", 1)
    ]
    input_df = table(spark, "documents", rows).withColumns(
        {"kept": F.lit(0), "secrets": F.lit(0)}
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, input_df, corpus_dir)
    assert len(result.collect()) == kept
    assert name == "packing" or result.columns == list(TEXT_TABLES["documents"])
    assert stage(spark, input_df.limit(0), corpus_dir).collect() == []
