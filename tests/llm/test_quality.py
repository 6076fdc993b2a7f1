"""Test text statistics against a Python reference and the isolation forest on held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playlist_engine.llm.jobs import quality_verdicts
from playlist_engine.llm.quality.isolation_forest import IsolationForest
from playlist_engine.llm.quality.statistics import text_statistics
from playlist_engine.llm.quality.verdicts import (
    FEATURES,
    QualityModel,
    fit_quality_model,
    classify_quality,
)
from playlist_engine.llm.tables import read_text_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows, read_table_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def by_counting(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols, dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, dup_lines, repeats, base_failed


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_reference_implementation(spark):
    rng = Random(9)
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "a\r\na\na\n \n \n",
        random_text(rng, 400_000),
    ]
    texts += [
        " ".join(distinct_words[:n] + ["x"] * k)
        for n, k in ((49, 0), (50, 0), (25, 25), (25, 26))
    ]
    texts += ["".join(rng.choices("aAé#|\x85  \n\n\t", k=n)) for n in range(300)]
    docs_df = documents(spark, texts).withColumns(
        {"kept": F.lit(1), "n_words": F.lit("x")}
    )
    classified_df = classify_quality(docs_df, QualityModel()).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = list(map(by_counting, texts))
    assert_rows(
        classified_df,
        [(doc_id, *stats, not stats[-1]) for doc_id, stats in enumerate(expected)],
    )


def test_trigram_counts_are_exact_when_keys_exceed_64_bits():
    text = " ".join(map(str, [*range(2_200_000), 5, 6, 7]))
    assert text_statistics(pa.array([text])).field("n_repeat_words").to_pylist() == [6]


def test_isolation_forest_detects_outliers_on_constant_feature():
    points = np.random.default_rng(1).normal(0, 0.05, (1000, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(points, margin=0.25)
    center_score, inlier_score, outlier_score = forest.score(
        np.array([[0, 0, 0], [0, 0, 0.01], [0, 0, 0.5]])
    )
    assert center_score < inlier_score < forest.score(points).max() < outlier_score


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_text_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), sample_size=100
    )
    classified_df = classify_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        classified_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[0, False] >= 5 and confusion_matrix[1, True] >= 100
    assert confusion_matrix[0, True] + confusion_matrix[1, False] <= 1


def test_handles_edge_case_labels_and_empty_tables(spark):
    rng = Random(10)
    docs_df = documents(
        spark, [*(random_text(rng, 80) for _ in range(4)), None], [0, 1, 1, None, 2]
    )
    labels_df = labels(spark, [(0, 1), (0, 1), (None, 0), (1, None), (2, 0)])
    positive_only_model = fit_quality_model(docs_df, labels_df)
    assert classify_quality(docs_df, positive_only_model).filter("kept").count() == 4
    assert classify_quality(documents(spark, []), positive_only_model).count() == 0
    assert fit_quality_model(docs_df, labels(spark, [(0, 0), (0, 1)])) == QualityModel()
    assert fit_quality_model(docs_df, labels(spark, [])) == QualityModel()
    assert (
        fit_quality_model(documents(spark, []), labels(spark, [(0, 1)]))
        == QualityModel()
    )


def test_job_computes_statistics_for_every_document(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    result = quality_verdicts(spark, sample_dir).select("doc_id", *METRIC_COLUMNS)
    assert_rows(result, [(row["doc_id"], *by_counting(row["text"])) for row in rows])


def test_classification_uses_one_python_worker_per_task(spark):
    forest = IsolationForest.fit(np.zeros((4, len(FEATURES))), margin=0.25)
    classified_df = classify_quality(
        documents(spark, EDGE_CASE_TEXTS), QualityModel(forest, threshold=0.6)
    )
    assert get_executed_plan(classified_df.filter("kept")).count("ArrowEvalPython") == 1
