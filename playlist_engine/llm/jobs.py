"""Jobs that run each operator on the text tables in a data directory and return per-row reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.llm.chat import render_perspectives
from playlist_engine.llm.decontamination import mark_contamination
from playlist_engine.llm.dedup.classes import cluster_near_duplicates
from playlist_engine.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from playlist_engine.llm.licenses.scan import find_licenses
from playlist_engine.llm.packing.sequences import pack_documents
from playlist_engine.llm.pii.pseudonyms import pseudonymize
from playlist_engine.llm.quality.verdicts import fit_quality_model, classify_quality
from playlist_engine.llm.secrets.scan import PATTERN_KINDS, find_secrets
from playlist_engine.llm.tables import read_text_table
from playlist_engine.llm.urls.verdicts import apply_url_rules
from playlist_engine.reporting import logger

KEY_ENV_VAR = "PSEUDONYM_KEY"
DEMO_KEY = "a public key for trial runs"

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and items that each document shares with the benchmark."""
    documents_df = read_text_table(spark, data_dir, "documents")
    return mark_contamination(
        documents_df, read_text_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_text_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, train_extractor(label_by_markup(pages_df))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one per cluster to keep."""
    return cluster_near_duplicates(
        read_text_table(spark, data_dir, "documents"), threshold
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the quality filter."""
    documents_df = read_text_table(spark, data_dir, "documents")
    model = fit_quality_model(documents_df, read_text_table(spark, data_dir, "labels"))
    return classify_quality(documents_df, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", *[s[name] for name in fields])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with its loss mask."""
    return render_perspectives(read_text_table(spark, data_dir, "conversations"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document using the key in the PSEUDONYM_KEY environment variable."""
    key = os.environ.get(KEY_ENV_VAR)
    if not key:
        logger.warning(
            "%s is not set: anyone can reverse these pseudonyms", KEY_ENV_VAR
        )
    documents_df = read_text_table(spark, data_dir, "documents", "doc_id", "text")
    pseudonymized_df = pseudonymize(documents_df, (key or DEMO_KEY).encode())
    return pseudonymized_df.select(
        "doc_id", "text", _count(F.col("pii")).alias("n_pii"), "pii"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses and key phrases in each document, with the highest license confidence."""
    phrases = F.col("key_phrases")
    licenses = F.col("licenses")

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return find_licenses(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(phrases).alias("n_base"),
        F.array_min(phrases["start"]).cast("long").alias("first_word"),
        F.array_max(phrases["start"]).cast("long").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.concat(phrases, licenses)).alias("labels"),
        F.coalesce(F.array_max(licenses["confidence"]), F.lit(0.0)).alias("score"),
        format_labels(licenses).alias("resolved_labels"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and report each chunk's position and checksum."""
    return pack_documents(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages matching no rule are allowed."""
    rules_df = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    verdicts_df = apply_url_rules(
        read_text_table(spark, data_dir, "pages", "page_id", "url"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def _count(array_col: Column) -> Column:
    return F.size(array_col).cast("long")


TEXT_JOBS = (
    benchmark_overlap,
    page_texts,
    near_duplicates,
    quality_verdicts,
    secret_findings,
    chat_perspectives,
    pseudonymized_documents,
    license_findings,
    packed_pieces,
    url_verdicts,
)
