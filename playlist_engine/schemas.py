"""Explicit schemas for the API documents and the input tables.

Avoiding schema inference keeps every job's columns independent of the data in a given batch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema.fields])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Prune a schema to the named fields, so the JSON parser skips building the other values."""
    return StructType([schema[name] for name in names])


def playlist_schema(track_schema: StructType) -> StructType:
    """Return the schema of a playlist response body, using `track_schema` for its tracks."""
    return struct(items=ArrayType(struct(item=track_schema)))


ANY_OBJECT = struct()

TRACK = struct(
    id=STRING,
    name=STRING,
    duration_ms=BIGINT,
    popularity=BIGINT,
    track_number=BIGINT,
    artists=ArrayType(struct(id=STRING, name=STRING)),
    album=struct(
        id=STRING,
        name=STRING,
        album_type=STRING,
        release_date=STRING,
        total_tracks=BIGINT,
    ),
)
TRACK_ATTRIBUTES = select_fields(
    TRACK, "id", "name", "duration_ms", "popularity", "track_number"
)
TRACK_ALBUM_ID = struct(album=struct(id=STRING))

ALBUM = struct(
    id=STRING,
    name=STRING,
    release_date=STRING,
    type=STRING,
    popularity=BIGINT,
    artists=ArrayType(struct(name=STRING)),
    tracks=struct(items=ArrayType(struct(id=STRING))),
)

_FETCH_METADATA = struct(doc_id=BIGINT, fetched_at=TIMESTAMP)

TABLES = {
    "playlist_requests": struct(
        request_id=BIGINT, playlist_id=STRING, requested_at=TIMESTAMP
    ),
    "api_responses": struct(
        response_id=BIGINT,
        endpoint=STRING,
        resource_id=STRING,
        fetched_at=TIMESTAMP,
        status=INT,
        retry_after=STRING,
        body=STRING,
    ),
    "track_batches": struct(batch_id=BIGINT, received_at=TIMESTAMP, payload=STRING),
    "playlist_entries": struct(
        entry_id=BIGINT,
        playlist_id=STRING,
        entry_pos=INT,
        added_at=TIMESTAMP,
        added_by=STRING,
        item=TRACK,
    ),
    "album_docs": merge_schemas(_FETCH_METADATA, ALBUM),
    "track_docs": merge_schemas(_FETCH_METADATA, TRACK),
}
