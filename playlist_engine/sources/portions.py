"""Split a DataFrame into bounded chunks for steps that commit incrementally."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.session import materialize_and_count, new_scratch_path
from playlist_engine.sources.files import list_names, remove_own_folder


def iter_chunks(df: DataFrame, chunk_size: int | None) -> Iterator[DataFrame]:
    """Yield `df` in chunks of about `chunk_size` rows, or as one chunk if `chunk_size` is None.

    Consume each chunk before requesting the next. The rows are written once to a scratch folder,
    partitioned by chunk, so each chunk scans only its own partition.
    """
    if chunk_size is None:
        yield df
        return
    df, row_count = materialize_and_count(df)
    if row_count <= chunk_size:
        yield df
        return
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "portions")
    chunked = df.withColumn(
        "portion", F.pmod(F.xxhash64(*df.columns), ceil(row_count / chunk_size))
    )
    chunked.repartition("portion").write.partitionBy("portion").parquet(scratch_path)
    for name in sorted(list_names(spark, scratch_path)):
        if name.startswith("portion="):
            yield spark.read.schema(df.schema).parquet(f"{scratch_path}/{name}")
    remove_own_folder(spark, scratch_path)
