"""Shared fixtures."""

from __future__ import annotations

import logging
import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from playlist_engine.session import build_session
from playlist_engine.sources.store import StoredTable
from playlist_engine.sources.tables import read_table
from tests.odd_catalog import generate_edge_case_tables
from tests.support import settings, write_tables

FAST_START_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)

# Simulate a cluster with many small partitions and no automatic broadcast joins. The non-UTC
# session time zone exposes code that relies on the default.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "playlist-engine-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_START_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "4",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir_of(tmp_path_factory):
    """Return a factory that builds a data directory from rows by table name; other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def table_of(spark, data_dir_of):
    """Return a factory that builds an input table from the given rows."""
    return lambda name, rows: read_table(spark, data_dir_of(**{name: rows}), name)


@pytest.fixture
def reported(caplog):
    """Return a function that looks up the latest metrics logged for a subject."""
    caplog.set_level(logging.INFO, logger="playlist_engine")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", None) == subject
    ][-1]


@pytest.fixture
def stopping_at_write(monkeypatch):
    """Return a context manager that simulates a killed job by failing the nth write to any StoredTable."""

    @contextmanager
    def fail_on_nth_write(n: int):
        write_counter = count(1)
        original_write = StoredTable._write

        def write_or_fail(*args):
            if next(write_counter) == n:
                raise InterruptedError("stopped for the test")
            original_write(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(StoredTable, "_write", write_or_fail)
            yield

    return fail_on_nth_write
