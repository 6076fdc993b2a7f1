"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playlist_engine.equivalent_sql import get_equivalent_sql
from playlist_engine.schemas import TABLES

MONDAY = datetime(2026, 1, 5, tzinfo=timezone.utc)

# Lower the thresholds so that AQE handles a few thousand rows as it would handle billions.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

_row_ids = count(1)


def timestamp_at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def track(track_id, album=None, artists=(), **fields) -> dict:
    """Build a track document. An album or artist passed as a string is treated as its ID."""
    credits = [
        {"id": a, "name": a.title()} if isinstance(a, str) else a for a in artists
    ]
    album = {"id": album} if isinstance(album, str) else album
    return {"id": track_id, "album": album, "artists": credits, **fields}


def album(album_id, track_ids=(), artists=(), **fields) -> dict:
    tracks = {"items": [{"id": track_id} for track_id in track_ids]}
    return {
        "id": album_id,
        "tracks": tracks,
        "artists": [{"name": a} for a in artists],
        **fields,
    }


def playlist(*tracks) -> dict:
    return {"items": [{"item": item} for item in tracks]}


def document_row(document: dict, fetched_at=MONDAY, **fields) -> dict:
    """Build an `album_docs` or `track_docs` row."""
    return {"doc_id": next(_row_ids), "fetched_at": fetched_at, **document, **fields}


def entries(playlist_id, items, **fields) -> list[dict]:
    """Build `playlist_entries` rows. String items are treated as track IDs."""
    return [
        {
            "entry_id": next(_row_ids),
            "playlist_id": playlist_id,
            "entry_pos": position,
            "item": track(item) if isinstance(item, str) else item,
            **fields,
        }
        for position, item in enumerate(items)
    ]


def reply(
    endpoint, resource_id, body=None, status=200, fetched_at=MONDAY, **fields
) -> dict:
    """Build an `api_responses` row. The body is JSON-encoded unless it is a string or None."""
    return {
        "response_id": next(_row_ids),
        "endpoint": endpoint,
        "resource_id": resource_id,
        "fetched_at": fetched_at,
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def request(playlist_id, requested_at=MONDAY) -> dict:
    return {
        "request_id": next(_row_ids),
        "playlist_id": playlist_id,
        "requested_at": requested_at,
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each input table. The file is empty if no rows are given."""
    assert tables.keys() <= TABLES.keys()
    for name, schema in TABLES.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        # Stage outside the table, then rename, so a running stream never reads a partial file.
        pq.write_table(table, data_dir / "draft")
        (data_dir / "draft").rename(
            data_dir / f"{name}.parquet" / f"part-{next(_row_ids)}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as hashable tuples, preserving row order."""
    if not isinstance(result, pa.Table):
        result = result.toArrow()
    return [
        _to_hashable(row)
        for row in result.select(columns or result.column_names).to_pylist()
    ]


def collect_multiset(result, *columns: str) -> Counter:
    return Counter(collect_rows(result, *columns))


def assert_rows(result, expected: list[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = collect_multiset(result)
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert actual == expected, f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(job, result, data_dir: str) -> int:
    """Assert that the result matches the job's equivalent SQL and return the row count."""
    expected = run_sql(data_dir, get_equivalent_sql(job))
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
    return expected.num_rows


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan, including AQE optimizations."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
