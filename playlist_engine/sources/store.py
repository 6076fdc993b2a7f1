"""Versioned Parquet tables with atomic writes that are safe to retry after an interruption.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode can
leave partial output behind. Here every write goes to a new folder, `FIRST-LAST-TOKEN`, named
for the range of table versions it covers, and is committed only once Spark writes `_SUCCESS`.
Files are never modified in place, and files from earlier runs are never deleted. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlist_engine.operators.groups import get_latest_records
from playlist_engine.operators.joins import skew_join
from playlist_engine.schemas import BIGINT, BOOLEAN, merge_schemas, struct
from playlist_engine.sources.files import is_file, list_names, remove_own_folder, rename

COMMITS_PER_COMPACTION = 16
NUM_BUCKETS = 16

# Spark, Hive and Arrow all skip a folder whose name starts with an underscore.
RETIRED_PREFIX = "_retired-"

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]{12}")


class _Commit(NamedTuple):
    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic overwrites and appends.

    `combine` merges rows that share a key across appends, for example by summing counts. It must
    be associative, and each append must already be combined. With `bucket_by`, rows are
    partitioned by a hash of that column, so lookups on it scan only the matching buckets. The
    number of `buckets` must stay the same for the lifetime of the table.

    Appends are compacted periodically. Unless `keeps_history` is set, each compaction deletes the
    already superseded folders written by this instance. This limits storage growth in long-running
    jobs while giving readers until the compaction after next to finish.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None
    buckets: int = NUM_BUCKETS
    keeps_history: bool = False
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        commits = self._live_commits()
        return commits[-1].last if commits else -1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `matching`."""
        return self._read(self._live_commits(), matching)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows appended after `version`, even if they have since been compacted."""
        if not self.keeps_history:
            raise ValueError(f"The table at {self.path} keeps no history")
        later_appends = [c for c in self._all_commits() if version < c.first == c.last]
        return self._read(list(filter(self._is_complete, later_appends)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, 0, self.version() + 1)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to the table. No-op if `version` is already committed."""
        current_version = self.version()
        if version is None or version > current_version:
            self._write(
                rows,
                current_version + 1,
                current_version + 1 if version is None else version,
            )
            self._compact()

    def folders(self) -> list[str]:
        """Return the plain Parquet folders in the current snapshot, oldest first."""
        return [commit.folder for commit in self._live_commits()]

    def superseded_folders(self) -> list[str]:
        """Return the overwritten, compacted and incomplete folders, which no new reader needs."""
        live_commits = self._live_commits()
        current_version = live_commits[-1].last if live_commits else -1
        return [
            c.folder
            for c in self._all_commits()
            if c.last <= current_version and c not in live_commits
        ]

    def retire_superseded(self) -> None:
        """Delete or hide superseded folders. This invalidates previously read DataFrames.

        Folders written by this instance are deleted. Folders from earlier runs are renamed with
        `RETIRED_PREFIX` so that plain Parquet readers skip them.
        """
        for folder in self.superseded_folders():
            if folder in self._own_folders:
                remove_own_folder(self.spark, folder)
            else:
                rename(
                    self.spark,
                    folder,
                    f"{self.path}/{RETIRED_PREFIX}{folder.rpartition('/')[2]}",
                )

    def _compact(self) -> None:
        """Compact commits in tiers of equal version span, rewriting each row only log(n) times."""
        commits = self._run_to_compact()
        if commits and not self.keeps_history:
            for folder in self._own_folders.intersection(self.superseded_folders()):
                remove_own_folder(self.spark, folder)
                self._own_folders.remove(folder)
        while commits:
            self._write(self._read(commits), commits[0].first, commits[-1].last)
            commits = self._run_to_compact()

    def _run_to_compact(self) -> list[_Commit]:
        commits = self._live_commits()[-COMMITS_PER_COMPACTION:]
        spans = [commit.last - commit.first for commit in commits]
        return (
            commits
            if len(commits) == COMMITS_PER_COMPACTION and spans[0] <= spans[-1]
            else []
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            return self.spark.range(0).select(*columns).limit(0)
        schema = (
            merge_schemas(self.schema, struct(_bucket=BIGINT))
            if self.bucket_by
            else self.schema
        )
        reader = self.spark.read.schema(schema)
        folders = [c.folder for c in commits]
        if self.partition_by or self.bucket_by:
            return reduce(DataFrame.unionByName, map(reader.parquet, folders))
        return reader.parquet(*folders)

    def _read(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(commits)
        if matching is not None and commits:
            if self.bucket_by in matching.columns:
                bucket_ids = matching.agg(F.collect_set(self._bucket())).first()[0]
                rows = rows.filter(F.col("_bucket").isin(bucket_ids))
            rows = skew_join(rows, matching, matching.columns, "left_semi")
        if self.combine and len(commits) > 1:
            rows = self.combine(rows)
        return rows.select(*self.schema.names)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), self.buckets)

    def _write(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        rows = rows.select(*self.schema.names)
        partition_columns = list(self.partition_by)
        if self.bucket_by:
            rows = rows.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            partition_columns.append("_bucket")
        commit_path = f"{self.path}/{first_version:08d}-{last_version:08d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_columns).parquet(commit_path)
        self._own_folders.add(commit_path)

    def _live_commits(self) -> list[_Commit]:
        """Return the completed commits that together cover each version once, oldest first."""
        live_commits: list[_Commit] = []
        for commit in sorted(
            self._all_commits(), key=lambda c: (-c.last, c.first, c.folder)
        ):
            is_superseded = bool(live_commits) and commit.last >= live_commits[-1].first
            if not is_superseded and self._is_complete(commit):
                live_commits.append(commit)
        return live_commits[::-1]

    def _is_complete(self, commit: _Commit) -> bool:
        return is_file(self.spark, f"{commit.folder}/_SUCCESS")

    def _all_commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)
        )
        return [
            _Commit(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        ]


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows. Reads and compaction keep the latest change per key.
    `layout` forwards bucketing options to `StoredTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **layout,
    ):
        self.keys = list(keys)
        self.changes = StoredTable(
            spark,
            path,
            merge_schemas(schema, struct(_version=BIGINT, _deleted=BOOLEAN)),
            combine=lambda rows: get_latest_records(rows, keys, ["_version"]),
            **layout,
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.changes.version() >= 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `matching`."""
        return (
            self.changes.read(matching)
            .filter(~F.col("_deleted"))
            .drop("_version", "_deleted")
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self.changes.replace(self._stamped(rows, deleted=False))

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply `upserts` and `deletes` atomically. A key must not appear in both."""
        changes = self._stamped(upserts, deleted=False)
        if deletes is not None:
            tombstones = self._stamped(deletes.select(*self.keys), deleted=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.changes.append(changes, version)

    def _stamped(self, rows: DataFrame, deleted: bool) -> DataFrame:
        version = F.lit(self.changes.version() + 1).cast("bigint")
        return rows.withColumns({"_version": version, "_deleted": F.lit(deleted)})


class ValidationSplit(NamedTuple):
    """The valid and rejected rows from a validation check."""

    kept: DataFrame
    rejected: DataFrame


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows`, retire superseded folders, and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    table.retire_superseded()
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table last written to `path` by `write_table` or `write_split`."""
    folders = StoredTable(spark, path, StructType()).folders()
    if len(folders) != 1:
        raise ValueError(f"{path} does not hold a table that was written in one piece")
    return spark.read.parquet(folders[0])


def write_split(rows: DataFrame, is_valid: Column, path: str) -> ValidationSplit:
    """Overwrite the `table=kept` and `table=rejected` partitions and read both back.

    Both are written in a single pass over `rows` and committed atomically.
    """
    partition_value = F.when(is_valid, "kept").otherwise("rejected")
    stored = write_table(rows.withColumn("table", partition_value), path, ["table"])
    return ValidationSplit(
        *(
            stored.filter(F.col("table") == name).drop("table")
            for name in ValidationSplit._fields
        )
    )
