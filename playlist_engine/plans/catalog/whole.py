"""Store the documents looked up by the main job, preserving every field the service returned."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType

from playlist_engine.operators.json_values import mark_strings, quote_literal, parse_as
from playlist_engine.plans.catalog.build import (
    CatalogRun,
    load_archived_replies,
    read_requested_playlists,
)
from playlist_engine.plans.ingest.inference import disambiguate_field_names
from playlist_engine.schemas import ALBUM, BIGINT, BOOLEAN, DOUBLE, STRING, struct
from playlist_engine.session import resolve_output_folder
from playlist_engine.sources.lookup import ReplySource
from playlist_engine.sources.store import write_table

_REFERENCE_SCHEMA = struct(id=STRING)
_LISTED_FIELDS = struct(
    id=STRING,
    label=STRING,
    explicit=BOOLEAN,
    disc_number=BIGINT,
    gain_db=DOUBLE,
    available_markets=ArrayType(STRING),
)


class DocumentTable(NamedTuple):
    """Stored `rows` with a `doc` column, and its schema (`fields`) using the source field names."""

    rows: DataFrame
    fields: StructType

    def field(self, name: str, target_type: DataType) -> Column:
        """Return a field as `target_type`, even if stored as a string, or null if it is absent."""
        return F.expr(_extract_field("doc", self.fields, name, target_type))

    def filled_fields(self) -> Column:
        """Return the sorted names of each document's non-null fields."""
        name_pairs = zip(self.fields.names, disambiguate_field_names(self.fields).names)
        name_exprs = (
            f"nvl2(doc[{quote_literal(column)}], {quote_literal(name)}, NULL)"
            for name, column in name_pairs
        )
        return F.expr(
            f"array_compact(CAST(array({', '.join(name_exprs)}) AS ARRAY<STRING>))"
        )


def _extract_field(
    parent: str, source_schema: StructType, name: str, target_type: DataType
) -> str:
    if name not in source_schema.names:
        return f"CAST(NULL AS {target_type.simpleString()})"
    column = disambiguate_field_names(source_schema).names[
        source_schema.names.index(name)
    ]
    return _convert_type(
        f"{parent}[{quote_literal(column)}]", source_schema[name].dataType, target_type
    )


def _convert_type(value: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL to convert a stored value to `target_type`. Mixed-type fields hold JSON text."""
    if isinstance(target_type, AtomicType):
        scalar_sql = (
            value if isinstance(source_type, AtomicType) else f"to_json({value})"
        )
        return f"TRY_CAST({scalar_sql} AS {target_type.simpleString()})"
    if source_type == STRING:
        return parse_as(mark_strings(value), target_type)
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        element_sql = _convert_type(
            "each", source_type.elementType, target_type.elementType
        )
        return f"transform({value}, each -> {element_sql})"
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        field_exprs = (
            f"{quote_literal(field.name)}, {_extract_field(value, source_type, field.name, field.dataType)}"
            for field in target_type
        )
        return f"named_struct({', '.join(field_exprs)})"
    return f"CAST(NULL AS {target_type.simpleString()})"


def store_documents(
    playlist_ids: DataFrame, source: ReplySource, output_dir: str
) -> dict[str, DocumentTable]:
    """Overwrite the `playlists` (one row per entry), `albums`, `tracks` and `rejected` tables.

    Each endpoint's schema is inferred from all documents retrieved for that endpoint.
    """
    run, tables = CatalogRun(source, output_dir), {}

    def write_endpoint_table(endpoint: str, df: DataFrame) -> DocumentTable:
        schema = run.inferred[endpoint]
        stored = write_table(
            df if schema else df.drop("doc"), f"{output_dir}/{endpoint}"
        )
        tables[endpoint] = DocumentTable(stored, schema)
        return tables[endpoint]

    entries = run.playlist_entries(playlist_ids, None).toDF(
        "resource_id", "entry_pos", "doc"
    )
    playlists = write_endpoint_table("playlists", entries)
    album_ids = playlists.rows.select(playlists.field("album", _REFERENCE_SCHEMA)["id"])
    albums = write_endpoint_table("albums", run.documents("albums", album_ids, None))
    track_ids = albums.field("tracks", ALBUM["tracks"].dataType)["items"]["id"]
    tracks = write_endpoint_table(
        "tracks",
        run.documents("tracks", albums.rows.select(F.explode(track_ids)), None),
    )
    run.finish(tracks.rows)
    return tables


def store_whole_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store playlist tracks, albums and tracks with all fields, and summarize each document."""
    tables = store_documents(
        read_requested_playlists(spark, data_dir),
        load_archived_replies(spark, data_dir),
        resolve_output_folder(spark, output_dir, "whole-documents"),
    )
    summaries = [
        table.rows.select(
            F.lit(endpoint).alias("endpoint"),
            "resource_id",
            F.expr(
                "entry_pos" if endpoint == "playlists" else "int(NULL) AS entry_pos"
            ),
            table.filled_fields().alias("filled_fields"),
            *[
                table.field(field.name, field.dataType).alias(field.name)
                for field in _LISTED_FIELDS
            ],
            table.field("linked_from", _REFERENCE_SCHEMA)["id"].alias("linked_from_id"),
        )
        for endpoint, table in tables.items()
    ]
    return reduce(DataFrame.union, summaries)
