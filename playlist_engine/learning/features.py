"""Feature engineering and train/test split helpers shared by the models."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName, as_column


def is_held_out(row_id: ColumnOrName, modulus: int) -> Column:
    """Flag ids divisible by `modulus` as held out, giving a deterministic train/test split."""
    return as_column(row_id) % modulus == 0


def feature_vector(*features: ColumnOrName, missing: float = 0.0) -> Column:
    """Assemble columns into an MLlib vector named `features`, replacing nulls with `missing`."""
    imputed = [
        F.coalesce(as_column(col).cast("double"), F.lit(missing)) for col in features
    ]
    return array_to_vector(F.array(*imputed)).alias("features")


def log_scale(count: ColumnOrName) -> Column:
    """Return log(1 + count) to dampen outliers. Null and negative counts are treated as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
