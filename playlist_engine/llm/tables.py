"""Text table schemas. Each table is a `NAME.parquet` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a text table, defaulting to all columns in its declared schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(
        *(columns or TEXT_TABLES[name])
    )
