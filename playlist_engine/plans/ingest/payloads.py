"""Validate playlist payloads and explode JSON arrays into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playlist_engine.functions.status import SUCCESS_CONDITION
from playlist_engine.operators.guards import fail_if
from playlist_engine.operators.json_values import elements, mark_strings
from playlist_engine.operators.parsing import parse_json
from playlist_engine.plans.ingest.inference import (
    infer_schema,
    disambiguate_field_names,
)
from playlist_engine.schemas import ANY_OBJECT, TRACK, playlist_schema
from playlist_engine.session import materialize, resolve_output_folder
from playlist_engine.sources.replies import classify_replies, filter_by_endpoint
from playlist_engine.sources.store import ValidationSplit, write_table
from playlist_engine.sources.tables import read_table


def classify_playlist_payload() -> Column:
    """Return `ok` for a classified playlist reply with tracks, or the reason it has none.

    The body is reparsed only in the rare case that `items` is not an array.
    """
    return F.expr("""
        CASE
            WHEN outcome = 'malformed' THEN 'malformed'
            WHEN outcome <> 'kept' THEN 'missing'
            WHEN exists(doc.items, slot -> slot.item IS NOT NULL) THEN 'ok'
            WHEN array_size(doc.items) > 0 THEN 'no_records'
            WHEN array_size(doc.items) = 0 THEN 'empty'
            WHEN NOT array_contains(json_object_keys(body), 'items') THEN 'missing'
            WHEN from_json(body, 'items STRING').items IS NULL THEN 'null'
            ELSE 'not_array'
        END""")


def playlist_rejection_reason() -> Column:
    """Derive a playlist reply's rejection reason from `outcome` and `verdict`, or null if valid."""
    return F.expr("IF(outcome = 'kept', nullif(verdict, 'ok'), outcome)")


def validate_payloads(replies: DataFrame, strict: bool = False) -> DataFrame:
    """Return each successful playlist reply's validation result, with item and track counts.

    With `strict`, evaluating the result fails on an invalid payload and reports the reason.
    """
    successful_replies = filter_by_endpoint(replies, "playlists").filter(
        SUCCESS_CONDITION
    )
    results = classify_replies(successful_replies, playlist_schema(ANY_OBJECT)).select(
        "response_id",
        F.col("resource_id").alias("playlist_id"),
        classify_playlist_payload().alias("verdict"),
        F.array_size("doc.items").cast("bigint").alias("item_count"),
        F.array_size(F.array_compact("doc.items.item"))
        .cast("bigint")
        .alias("record_count"),
    )
    if strict:
        message = "Playlist %s cannot be loaded: %s"
        results = fail_if(
            results, F.col("verdict") != "ok", message, "playlist_id", "verdict"
        )
    return results.distinct()


def explode_json_arrays(
    payloads: DataFrame, column: str, element_schema: StructType | None = None
) -> ValidationSplit:
    """Explode the JSON arrays in `column`, returning the element rows and rejected payloads.

    Valid rows contain the other columns of `payloads`, `element_pos` and the element's fields.
    Non-object elements produce a row with null fields. Rejected payloads have a `reason`:
    `missing`, `null`, `malformed`, `not_array` or `empty`. If `element_schema` is omitted, it is
    inferred from all elements first.
    """
    if element_schema is None:
        arrays = parse_json(payloads, column, ArrayType(ANY_OBJECT)).filter(
            "json_kind = 'array'"
        )
        values = arrays.selectExpr(
            f"explode({elements(mark_strings(column))}) AS value"
        )
        element_schema = infer_schema(values)
    other_columns = [name for name in payloads.columns if name != column]
    reason = F.expr("""
        CASE
            WHEN json_kind = 'blank' THEN 'missing'
            WHEN json_kind IN ('null', 'malformed') THEN json_kind
            WHEN json_kind <> 'array' THEN 'not_array'
            WHEN array_size(doc) = 0 THEN 'empty'
        END""")
    raw_if_rejected = F.when(reason.isNotNull(), F.col(column)).alias(column)
    parsed = parse_json(payloads, column, ArrayType(element_schema))
    disambiguated_doc = F.col("doc").cast(
        ArrayType(disambiguate_field_names(element_schema))
    )
    classified = materialize(
        parsed.select(
            *other_columns, disambiguated_doc, raw_if_rejected, reason.alias("reason")
        )
    )
    exploded = classified.select(
        *other_columns, F.posexplode("doc").alias("element_pos", "element")
    )
    return ValidationSplit(
        kept=exploded.select(*other_columns, "element_pos", "element.*"),
        rejected=classified.filter("reason IS NOT NULL").drop("doc"),
    )


def check_playlist_payloads(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each playlist payload and report the reason for any that cannot be loaded."""
    return validate_payloads(read_table(spark, data_dir, "api_responses"), strict)


def json_array_to_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode track batches into typed rows and write invalid payloads to `rejected`."""
    batches = read_table(spark, data_dir, "track_batches").select("batch_id", "payload")
    tracks, rejected = explode_json_arrays(batches, "payload", TRACK)
    write_table(
        rejected,
        f"{resolve_output_folder(spark, output_dir, 'track-batches')}/rejected",
    )
    return tracks
