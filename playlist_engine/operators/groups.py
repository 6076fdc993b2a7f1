"""Select rows per group without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Partial aggregation means each input task shuffles only one row per key. All columns of that
    row are shuffled, so select the required columns first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first k rows per key by `order_by`, with a 1-based row number in `place`.

    Spark plans this as a partial WindowGroupLimit before the shuffle, so each input task shuffles
    only its local top k rows per key. This applies for k up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")
