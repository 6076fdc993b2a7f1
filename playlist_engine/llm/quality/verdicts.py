"""Fit an anomaly detection model on good documents and use it to reject outliers.

Classification requires only `text`. Null or empty text has no words and fails the fixed rules.
Texts are read in full, regardless of length. Fitting also requires `doc_id`, and ignores labels
with a null `doc_id` or `quality`. If an id has several labels, the lowest is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import map_text_batches
from playlist_engine.llm.expressions import add_struct_fields, make_struct
from playlist_engine.llm.quality.isolation_forest import IsolationForest
from playlist_engine.llm.quality.statistics import (
    STATISTIC_COLUMNS,
    STATISTICS_DDL,
    add_statistics,
    text_statistics,
)
from playlist_engine.llm.sampling import bounded_sample
from playlist_engine.operators.joins import prefilter_by_keys, broadcast_or_skew_join
from playlist_engine.reporting import log_metrics
from playlist_engine.session import (
    materialize_and_count,
    materialize_measured,
    register_library_by_value,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_SIZE = 8192

# Each feature is a ratio of counts, scaled to roughly 0 to 1: (numerator, denominator, scale).
FEATURES = (
    ("word_chars", "n_words", 0.1),
    ("n_symbols", "n_words", 1),
    ("n_odd_words", "n_words", 1),
    ("n_repeat_words", "n_words", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_punctuation", "word_chars", 1),
    ("n_digits", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
)
THRESHOLD_MARGIN = 0.25

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its rejection threshold. With no forest, only fixed rules apply."""

    forest: IsolationForest | None = None
    threshold: float = float("inf")


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit a model on the labelled documents that pass the fixed rules; `quality` above 0 is good.

    The forest is trained on at most `sample_size` good documents. The threshold minimizes
    misclassifications over all labelled examples. If none are good, the model has no forest.
    """
    binary_labels, label_count = materialize_and_count(
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    texts = prefilter_by_keys(
        documents.select("doc_id", "text"), binary_labels.select("doc_id"), label_count
    )
    valid_df = add_statistics(texts).filter(~_fails_fixed_rules())
    statistics_df = valid_df.select(
        "doc_id", F.struct(*STATISTIC_COLUMNS).alias("counts")
    )
    examples, metrics = materialize_measured(
        broadcast_or_skew_join(statistics_df, binary_labels, label_count, "doc_id"),
        good=F.count_if("is_good"),
    )
    good_examples = examples.filter("is_good")
    sample = bounded_sample(
        good_examples, metrics["good"] or 0, sample_size, "doc_id", "counts"
    ).toArrow()
    if not sample.num_rows:
        return QualityModel()
    forest = IsolationForest.fit(
        _build_feature_matrix(sample["counts"].combine_chunks()), THRESHOLD_MARGIN
    )
    return QualityModel(forest, _calibrate_threshold(examples, forest))


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the text statistics, `anomaly_score`, `base_failed` (fails the fixed rules) and `kept`.

    Statistics and scores are computed in a single UDF so each task needs only one Python worker.
    """
    result_schema = f"{STATISTICS_DDL}, anomaly_score double"
    statistics_and_score = map_text_batches(
        F.col("text"),
        partial(_compute_statistics_and_scores, model.forest),
        result_schema,
    )
    fails_rules = _fails_fixed_rules()
    is_inlier = F.col("anomaly_score") < model.threshold
    quality_flags = make_struct(base_failed=fails_rules, kept=~fails_rules & is_inlier)
    return add_struct_fields(
        add_struct_fields(documents, statistics_and_score), quality_flags
    )


def _fails_fixed_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _build_feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    """Return a matrix with one row per document and one column per entry in `FEATURES`."""
    counts = {name: statistics.field(name).to_numpy() for name in STATISTIC_COLUMNS}
    return np.column_stack(
        [
            scale * counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, scale in FEATURES
        ]
    )


def _compute_anomaly_scores(
    forest: IsolationForest | None, statistics: pa.StructArray
) -> pa.Array:
    return pa.array(
        forest.score(_build_feature_matrix(statistics))
        if forest
        else np.zeros(len(statistics))
    )


def _compute_statistics_and_scores(
    forest: IsolationForest | None, texts: pa.Array
) -> pa.StructArray:
    statistics = text_statistics(texts)
    return pa.StructArray.from_arrays(
        [*statistics.flatten(), _compute_anomaly_scores(forest, statistics)],
        [*STATISTIC_COLUMNS, "anomaly_score"],
    )


def _calibrate_threshold(examples: DataFrame, forest: IsolationForest) -> float:
    """Pick the lowest-error threshold from a histogram of labelled scores; ties use the median."""

    def score_batch(statistics: pa.Array) -> pa.Array:
        return _compute_anomaly_scores(forest, statistics)

    register_library_by_value()
    score_bin = F.floor(
        F.arrow_udf(score_batch, "double")("counts") * _SCORE_BINS
    ).alias("step")
    histogram = np.zeros((2, _SCORE_BINS + 2), np.int64)
    for row in (
        examples.select("is_good", score_bin)
        .groupBy("is_good", "step")
        .count()
        .collect()
    ):
        histogram[int(row.is_good), row.step + 1] = row["count"]
    bad_kept, good_kept = histogram.cumsum(axis=1)
    good_rejected = good_kept[-1] - good_kept
    errors = bad_kept + good_rejected
    best_bins = np.flatnonzero(errors == errors.min())
    threshold_bin = int(best_bins[len(best_bins) // 2])
    log_metrics(
        "quality model",
        {
            "threshold": threshold_bin / _SCORE_BINS,
            "labelled": int(histogram.sum()),
            "good_rejected": int(good_rejected[threshold_bin]),
            "bad_kept": int(bad_kept[threshold_bin]),
        },
    )
    return threshold_bin / _SCORE_BINS
