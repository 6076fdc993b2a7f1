"""Spark session defaults and fault-tolerant materialization of intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from math import ceil

from pyspark import SparkConf, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlist_engine.reporting import logger
from playlist_engine.sources.files import remove_own_folder_on_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Below this fraction of the maximum task size, a task is not worth the scheduling overhead.
MIN_TASK_FRACTION = 1 / 16

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also accept any other session."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def register_library_by_value() -> None:
    """Pickle this library's task functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, total_size: float, max_task_size: float
) -> int:
    """Choose a task count that caps task size and uses idle cores unless the workload is tiny."""
    min_tasks = total_size / max_task_size
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(min_tasks / MIN_TASK_FRACTION)
    )
    return max(1, ceil(min_tasks), parallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores. Larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playlist-engine-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if given, otherwise a new scratch path in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = new_scratch_path(spark, prefix)
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and evaluate the given aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them in the same pass."""
    materialized, metrics = materialize_measured(rows, rows=F.count("*"))
    return materialized, metrics["rows"]


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet files in the shared folder, deleted on application exit.

    This costs more than a checkpoint, but later reads get column pruning and accurate size
    statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    rows.write.parquet(folder)
    remove_own_folder_on_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)
