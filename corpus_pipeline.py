"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last return the `documents` table schema and drop any extra columns. Empty input produces empty
output, nulls in columns other than `text` are preserved, and there is no limit on text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlist_engine.llm.decontamination import drop_contaminated
from playlist_engine.llm.dedup.classes import drop_near_duplicates
from playlist_engine.llm.packing.sequences import pack_documents
from playlist_engine.llm.quality.verdicts import fit_quality_model, classify_quality
from playlist_engine.llm.secrets.scan import redact_secrets
from playlist_engine.llm.tables import TEXT_TABLES, read_text_table
from playlist_engine.reporting import log_metrics
from playlist_engine.session import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = fit_quality_model(docs, read_text_table(spark, sf_dir, "labels"))
    return _select_document_columns(
        classify_quality(_select_document_columns(docs), model).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(_select_document_columns(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_text_table(spark, sf_dir, "benchmark")
    )


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Other rows are unchanged."""
    redacted = redact_secrets(_select_document_columns(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(redacted.withColumn("n_chars", n_chars))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per sequence segment. Null text yields only the end token."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage is written as Parquet under its name in `output_dir`, which must not contain a
    previous run. Defaults to a new directory inside `spark.checkpoint.dir`.
    """
    run_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        observation = Observation()
        result.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{run_dir}/{name}"
        )
        log_metrics(f"corpus stage {name}", observation.get)
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the columns of the `documents` table, filling missing columns with nulls."""
    return docs.select(
        *[
            (
                F.col(name)
                if name in docs.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in TEXT_TABLES["documents"].items()
        ]
    )
