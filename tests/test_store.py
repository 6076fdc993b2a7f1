"""Tests for atomic, idempotent writes to stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playlist_engine.schemas import BIGINT, STRING, struct
from playlist_engine.sources import store
from playlist_engine.sources.store import (
    KeyedTable,
    StoredTable,
    write_split,
    write_table,
)
from tests.support import assert_rows

ROW = struct(key=STRING, value=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), ROW).coalesce(1)


def parse_commit_ranges(folders: list[str]) -> list[tuple[int, int]]:
    name_parts = [Path(folder).name.split("-") for folder in folders]
    return [(int(first), int(last)) for first, last, _ in name_parts]


def test_replace_supersedes_previous_output_and_preserves_unrelated_files(
    spark, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = StoredTable(spark, str(tmp_path), ROW)
    assert table.read().schema == ROW and table.read().isEmpty()
    table.append(rows(("a", 1)))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(rows(("b", 2)))
    assert_rows(table.read(), [("b", 2)])
    assert_rows(previous_df, [("a", 1)])
    assert table.superseded_folders() == previous_folders
    assert (tmp_path / "notes.txt").exists()


def test_write_without_success_marker_is_ignored(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ROW)
    table.append(rows(("a", 1)), version=0)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    rows(("half", 2)).write.options(**no_marker_options).parquet(
        f"{tmp_path}/00000001-00000001-{'0' * 12}"
    )
    assert_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(rows(("b", 2)), version=1)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_partitioned_tables_preserve_nulls_and_column_order(spark, tmp_path):
    values = [(None, ""), (1999, None), (1999, " a\n")]
    df = spark.createDataFrame(values, "year INT, text STRING")
    stored_df = write_table(df, str(tmp_path), partition_by=["year"])
    assert stored_df.dtypes == df.dtypes
    assert_rows(stored_df, values)
    assert len(list(tmp_path.glob("*/year=*"))) == 2


def test_write_split_rejects_rows_where_predicate_is_null(rows, tmp_path):
    df = rows(("a", 1), ("b", 0), ("c", None))
    valid_df, rejected_df = write_split(df, F.col("value") > 0, str(tmp_path))
    assert_rows(valid_df, [("a", 1)])
    assert_rows(rejected_df, [("b", 0), ("c", None)])


def test_compaction_preserves_upserts_and_deletes(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), ROW, ["key"])
    expected = {"a": 0, "b": 0, "c": 0, None: 0}
    table.replace(rows(*expected.items()))
    for value, (upsert_key, delete_key) in enumerate(
        ["da", "ad", "ex", "bc", "fb", "ce"], start=1
    ):
        table.merge(rows((upsert_key, value)), deletes=rows((delete_key, None)))
        expected[upsert_key] = value
        expected.pop(delete_key, None)
        assert_rows(table.read(), list(expected.items()))
    assert parse_commit_ranges(table.changes.folders()) == [(0, 3), (4, 5), (6, 6)]
    assert_rows(table.read(matching=rows(("b", 0), ("c", 0)).select("key")), [("c", 6)])


def test_long_running_writer_deletes_only_its_own_compacted_folders(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMMITS_PER_COMPACTION", 2)
    StoredTable(spark, str(tmp_path), ROW).append(rows(("a", 0)))
    table = StoredTable(spark, str(tmp_path), ROW)
    for value in range(1, 6):
        previous_df = table.read()
        table.append(rows(("a", value)))
    assert_rows(previous_df, [("a", value) for value in range(5)])
    assert_rows(table.read(), [("a", value) for value in range(6)])
    assert sorted(parse_commit_ranges(table.superseded_folders())) == [
        (0, 0),
        (4, 4),
        (5, 5),
    ]
    with pytest.raises(ValueError, match="no history"):
        table.written_after(0)


def test_compaction_preserves_history(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_COMPACTION", 2)
    table = StoredTable(spark, str(tmp_path), ROW, keeps_history=True)
    for value in range(4):
        table.append(rows(("a", value)))
    assert_rows(table.written_after(0), [("a", 1), ("a", 2), ("a", 3)])
