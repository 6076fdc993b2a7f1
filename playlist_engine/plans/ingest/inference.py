"""Infer the schema of JSON documents, including undeclared fields.

Inference covers every value of every document, without sampling. A mix of integers and fractional
numbers widens to `double`. Other type conflicts and all-null fields fall back to `string`, and any
nested content under such a field remains JSON text.

Exploding a document into one row per value is the expensive step. Most documents differ only in
their string and numeric values, so those are normalized first and each distinct shape is exploded
once.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from playlist_engine.functions.status import SUCCESS_CONDITION
from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.json_values import (
    elements,
    infer_json_type,
    mark_strings,
    get_object_field,
    get_object_fields,
    normalize_shape,
)
from playlist_engine.schemas import BIGINT, BOOLEAN, DOUBLE, STRING
from playlist_engine.session import materialize_measured, repartition_small_scan
from playlist_engine.sources.replies import (
    is_valid_reply,
    classify_replies,
    latest_per_resource,
    filter_by_endpoint,
    parse_valid_documents,
)
from playlist_engine.sources.tables import read_table

# Exceeding this limit suggests data values are used as keys, which should not become columns.
MAX_SCHEMA_FIELDS = 10_000

_LEVELS_PER_PASS = 5
_SCALAR_TYPES = {
    "string": STRING,
    "bigint": BIGINT,
    "double": DOUBLE,
    "boolean": BOOLEAN,
}

# Larger shapes usually contain arrays of objects. They rarely repeat, but their nested values do.
_SHORT_SHAPE_BYTES = 2_000

_COMMON_TYPE_SQL = """
    CASE
        WHEN min(kind) = max(kind) THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS kind"""


def extract_documents(replies: DataFrame) -> DataFrame:
    """Return `endpoint` and JSON `value` for each valid reply body, or each track of a playlist."""
    tracks_sql = f"transform({elements(get_object_field('value', 'items'))}, slot -> {get_object_field('slot', 'item')})"
    return replies.selectExpr(
        "endpoint", f"{mark_strings('body')} AS value"
    ).selectExpr(
        "endpoint",
        f"explode(IF(endpoint = 'playlists', {tracks_sql}, array(value))) AS value",
    )


def infer_fields(documents: DataFrame) -> DataFrame:
    """Infer the `field_type` of every `field_path` from rows of `endpoint` and JSON `value`."""
    field_path_sql = """aggregate(path, named_struct('text', string(NULL), 'depth', 0), (at, step) -> IF(
        step IS NULL,
        named_struct('text', at.text, 'depth', at.depth + 1),
        named_struct('text', concat_ws('.', at.text || repeat('[]', at.depth), step), 'depth', 0)
    ))"""
    field_type_sql = (
        "repeat('array<', max(depth)) || max_by(kind, depth) || repeat('>', max(depth))"
    )
    return (
        _infer_path_types(documents)
        .selectExpr(
            "endpoint",
            "kind",
            f"inline(array({field_path_sql})) AS (field_path, depth)",
        )
        .groupBy("endpoint", "field_path", "depth")
        .agg(F.expr(_COMMON_TYPE_SQL))
        .groupBy("endpoint", "field_path")
        .agg(F.expr(field_type_sql).alias("field_type"))
    )


def infer_schema(documents: DataFrame) -> StructType:
    """Infer a schema covering every field of the JSON objects in `value`, sorted by name.

    Objects that are always empty are typed as strings. Field names may differ only in case, so
    cast the parsed data to the schema returned by `disambiguate_field_names`.
    """
    path_types = _infer_path_types(
        documents.selectExpr("'' AS endpoint", "value")
    ).take(MAX_SCHEMA_FIELDS + 1)
    if len(path_types) > MAX_SCHEMA_FIELDS:
        raise ValueError(
            f"The documents have over {MAX_SCHEMA_FIELDS} fields; declare a schema"
        )
    children = defaultdict(dict)
    for row in path_types:
        children[tuple(row.path[:-1])][row.path[-1]] = row.kind

    def build_struct(path: tuple) -> StructType:
        fields = sorted(children[path].items())
        return StructType(
            [
                StructField(name, build_type((*path, name), kind))
                for name, kind in fields
            ]
        )

    def build_type(path: tuple, kind: str) -> DataType:
        if kind == "array":
            return ArrayType(build_type((*path, None), children[path][None]))
        return build_struct(path) if children[path] else _SCALAR_TYPES.get(kind, STRING)

    return build_struct(())


def disambiguate_field_names(schema: DataType) -> DataType:
    """Return a cast-compatible schema whose field names do not collide in Spark or Parquet.

    Among names that differ only in case, the last in byte order is unchanged (the lowercase one,
    if present). The others get underscores appended: `id` and `ID` become `id` and `ID_`.
    """
    if isinstance(schema, ArrayType):
        return ArrayType(disambiguate_field_names(schema.elementType))
    if not isinstance(schema, StructType):
        return schema
    reserved_names = {name.lower(): name for name in sorted(schema.names)}
    fields = []
    for field in schema:
        name = field.name
        while reserved_names.setdefault(name.lower(), field.name) != field.name:
            name += "_"
        fields.append(StructField(name, disambiguate_field_names(field.dataType)))
    return StructType(fields)


def _infer_path_types(documents: DataFrame) -> DataFrame:
    """Infer each path's common type (`kind`), shuffling only distinct paths, types and shapes."""
    nodes = documents.filter("startswith(value, '{')").selectExpr(
        "endpoint",
        "CAST(array() AS ARRAY<STRING>) AS path",
        "'struct' AS kind",
        f"{normalize_shape('value')} AS value",
    )
    pass_results, pending = [], True
    while pending:
        # The first pass only splits large shapes into smaller ones and deduplicates them.
        explode_sql = _explode_one_level(
            longer_than=0 if pass_results else _SHORT_SHAPE_BYTES
        )
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.selectExpr("endpoint", explode_sql)
        nodes = nodes.withColumn(
            "value", F.expr("IF(kind IN ('struct', 'array'), value, NULL)")
        )
        nodes, metrics = materialize_measured(
            nodes.distinct(), unopened=F.count("value")
        )
        pass_results.append(nodes.filter("size(path) > 0"))
        nodes = nodes.filter("value IS NOT NULL")
        pending = metrics["unopened"]

    key_columns = ["endpoint", "path"]
    path_types = (
        reduce(DataFrame.union, pass_results)
        .groupBy(key_columns)
        .agg(F.expr(_COMMON_TYPE_SQL))
    )
    ancestors = path_types.selectExpr(
        "endpoint",
        "path AS descendant",
        "explode(transform(path, (step, depth) -> slice(path, 1, depth))) AS path",
    )
    string_descendants = skew_join(
        ancestors, path_types.filter("kind = 'string'"), key_columns, "left_semi"
    )
    return path_types.join(
        string_descendants.selectExpr("endpoint", "descendant AS path"),
        key_columns,
        "left_anti",
    )


def _explode_one_level(longer_than: int) -> str:
    """Build SQL that emits a value's own row, plus child rows if it exceeds `longer_than` bytes.

    A `path` lists field names, with a null for each array level. An exploded row keeps its `kind`,
    but its `value` becomes null. A null is appended to each array so that empty arrays also
    produce an element path.
    """
    skip_condition = f"(value IS NULL OR octet_length(value) <= {longer_than})"
    return f"""
        inline(array_prepend(
            transform(
                CASE
                    WHEN {skip_condition} OR kind NOT IN ('struct', 'array') THEN array()
                    WHEN kind = 'struct' THEN {get_object_fields("value")}
                    ELSE transform(
                        array_append({elements("value")}, NULL),
                        element -> named_struct('name', string(NULL), 'value', element))
                END,
                child -> named_struct(
                    'path', array_append(path, child.name),
                    'kind', {infer_json_type("child.value")},
                    'value', child.value)),
            named_struct('path', path, 'kind', kind, 'value', IF({skip_condition}, value, NULL))))"""


def _extract_valid_documents(replies: DataFrame) -> DataFrame:
    return extract_documents(
        classify_replies(
            repartition_small_scan(replies.filter(SUCCESS_CONDITION))
        ).filter(is_valid_reply())
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each endpoint's field paths and types to detect schema drift and type conflicts."""
    return infer_fields(
        _extract_valid_documents(read_table(spark, data_dir, "api_responses"))
    )


def parse_documents(
    spark: SparkSession, data_dir: str, endpoint: str = "tracks"
) -> DataFrame:
    """Parse the latest document for each ID with all its fields, including undeclared ones."""
    replies = filter_by_endpoint(read_table(spark, data_dir, "api_responses"), endpoint)
    valid_replies = classify_replies(replies.filter(SUCCESS_CONDITION)).filter(
        is_valid_reply()
    )
    schema = infer_schema(valid_replies.selectExpr(f"{mark_strings('body')} AS value"))
    documents = parse_valid_documents(replies, schema)
    disambiguated = documents.withColumn(
        "doc", F.col("doc").cast(disambiguate_field_names(schema))
    )
    return latest_per_resource(
        disambiguated if schema.fields else disambiguated.drop("doc")
    )
