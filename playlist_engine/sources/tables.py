"""Read the input tables, each stored as a `NAME.parquet` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName, as_column
from playlist_engine.operators.groups import get_latest_records
from playlist_engine.schemas import TABLES
from playlist_engine.sources.files import is_file

FILES_PER_BATCH = 10_000

# By default, a file stream silently skips a new file whose timestamp is over a week old.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(TABLES[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    path = f"{data_dir}/{name}.parquet"
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if is_file(spark, path) else path
    )


def get_latest_tracks(
    track_docs: DataFrame, *fields: str, **derived_columns: ColumnOrName
) -> DataFrame:
    """Return the selected columns of the latest stored document for each `track_id`."""
    return _get_latest_documents(track_docs, "track_id", fields, derived_columns)


def get_latest_albums(
    album_docs: DataFrame, *fields: str, **derived_columns: ColumnOrName
) -> DataFrame:
    """Return the selected columns of the latest stored document for each `album_id`."""
    return _get_latest_documents(album_docs, "album_id", fields, derived_columns)


def _get_latest_documents(
    docs: DataFrame,
    key: str,
    fields: tuple[str, ...],
    derived_columns: dict[str, ColumnOrName],
) -> DataFrame:
    versions = docs.filter(F.col("id").isNotNull()).select(
        F.col("id").alias(key),
        *fields,
        *[as_column(column).alias(name) for name, column in derived_columns.items()],
        F.struct("fetched_at", "doc_id").alias("_version"),
    )
    return get_latest_records(versions, [key], ["_version"]).drop("_version")
