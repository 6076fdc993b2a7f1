"""Tests for schema inference from JSON shapes. All documents, valid or corrupt, are synthetic."""

from __future__ import annotations

import json

import pytest

from playlist_engine.operators.json_values import mark_strings, normalize_shape
from playlist_engine.plans.ingest import inference
from playlist_engine.session import materialize_measured
from tests.support import assert_rows, playlist, reply


@pytest.fixture
def left_to_open(monkeypatch) -> list[int]:
    """Record the number of values still to be expanded after each inference pass."""
    counts = []

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(df, **metric_exprs)
        counts.append(metrics["unopened"])
        return materialized_df, metrics

    monkeypatch.setattr(inference, "materialize_measured", materialize_spy)
    return counts


def test_normalize_shape_preserves_only_field_names_and_types(spark):
    shapes = {
        '{"a1": 12, "b" :"x", "c": [-1.5e3, true]}': '{"$a1": 0, "$b" :"$0", "$c": [-0.0e0, true]}',
        r'{"\":7,\\":"\":8,\\","9":["x", "y",1,"z"]}': r'{"$\":7,\\":"$0","$9":["$0",0,"$0"]}',
        f"[{10**18 - 1},{2**63},null]": f"[0,{2**63},null]",
        json.dumps(["\n" * 100_000] + ["x"] * 100_000): '["$0"]',
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in shapes], "text STRING")
    assert_rows(
        df.selectExpr("text", normalize_shape(mark_strings("text"))),
        list(shapes.items()),
    )


def test_documents_with_same_shape_are_expanded_once(spark, data_dir_of, left_to_open):
    documents = [
        {"id": f"t{n}", "ms": n, "markets": ["DE"] * (1 + n % 7)} for n in range(300)
    ]
    documents[150]["ms"] = 0.5
    data_dir = data_dir_of(
        api_responses=[reply("tracks", "t", doc) for doc in documents]
    )
    schema_df = inference.infer_document_schema(spark, data_dir).drop("endpoint")
    assert_rows(
        schema_df, [("id", "string"), ("ms", "double"), ("markets", "array<string>")]
    )
    assert left_to_open == [2, 0]


def test_large_documents_are_deduplicated_by_nested_shapes(
    spark, data_dir_of, left_to_open
):
    documents = [
        {"items": [{"explicit": m == n} for m in range(200)]} for n in range(100)
    ]
    data_dir = data_dir_of(
        api_responses=[reply("albums", "a", doc) for doc in documents]
    )
    schema_df = inference.infer_document_schema(spark, data_dir).drop("endpoint")
    assert_rows(
        schema_df, [("items", "array<struct>"), ("items[].explicit", "boolean")]
    )
    assert left_to_open == [2, 0]


def test_inference_handles_edge_case_field_names_numbers_and_responses(
    spark, data_dir_of
):
    fields = {
        "most": (2**63 - 1, "bigint"),
        "least": (-(2**63), "bigint"),
        "over": (2**63, "double"),
        "minus zero": ("-0", "bigint"),
        "endless": ("1E+999", "double"),
        "precise": ("1.00000000000000000000001", "double"),
        'n":1,': ('"12"', "string"),
        'n":2,\\': ('["a", "b", 3]', "array<string>"),
        "7": ("[1e999, 2, null]", "array<double>"),
        "$": ("false", "boolean"),
    }
    body = (
        "{"
        + ",\n".join(f"{json.dumps(name)} : {v}" for name, (v, _) in fields.items())
        + "}"
    )
    responses = [reply("tracks", None, body)] * 2
    responses += [
        reply("tracks", "t", text)
        for text in (None, "", "{}", '{"cut": 1', '{"n": 007}')
    ]
    responses += [
        reply("tracks", "t", {"n": 1}, None),
        reply("playlists", "p", playlist(None, {})),
    ]
    schema_df = inference.infer_document_schema(
        spark, data_dir_of(api_responses=responses)
    )
    assert_rows(
        schema_df, [("tracks", name, dtype) for name, (_, dtype) in fields.items()]
    )
