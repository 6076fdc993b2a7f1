"""Tests for JSON validation and type handling. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

from playlist_engine.operators.parsing import parse_json
from playlist_engine.schemas import (
    ANY_OBJECT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TRACK,
    select_fields,
    struct,
)
from tests.support import assert_rows, get_final_plan, track

TEXTS_BY_JSON_KIND = {
    "blank": [None, "", " \t\r\n"],
    "null": ["null", " null\n"],
    "scalar": ["17", '"ok"', "true"],
    "array": ["[]", '[{"id": "a"}]'],
    "empty_object": ["{}", "\n{ }"],
    "object": ['{"id": null}', '{"": 1}', ' {\n"unknown": {}}\r\n', '{"album": 7}'],
    "malformed": [
        '{"id": "a"',
        '{"id": "a"} x',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}}}',
        '{"id": "a"},"x":1',
        '{"id": "a",}',
        '{"id": "a"},"playlist-engine:end-of-text":null}} x',
        '{"album": {"id": "a",}}',
        "{'id': 'a'}",
        '{"x": NaN}',
        '{"x": 01}',
        '{"x": "a\tb"}',
        '{"x": "\\q"}',
        "1 2",
        "\f",
        "<html>",
    ],
}


def parse_texts(spark, texts, schema, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return parse_json(df, "text", schema).select("text", *columns)


def test_json_kind_is_independent_of_schema(spark):
    expected = [
        (text, kind) for kind, texts in TEXTS_BY_JSON_KIND.items() for text in texts
    ]
    for schema in (ANY_OBJECT, TRACK):
        assert_rows(
            parse_texts(spark, [text for text, _ in expected], schema, "json_kind"),
            expected,
        )


def test_validation_matches_stdlib_on_fuzzed_documents(spark):
    rng = Random(0)
    valid_json = json.dumps(
        track("t", "a", ["x", None], popularity=5, extra=[1.5, {"k": True}])
    )
    texts = set()
    while len(texts) < 3000:
        start = rng.randrange(len(valid_json) + 1)
        insertion = "".join(rng.choices('{}[],:"\\ 1e-n', k=rng.randrange(3)))
        texts.add(
            valid_json[:start] + insertion + valid_json[start + rng.randrange(3) :]
        )

    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    kinds_df = parse_texts(spark, texts, TRACK, "json_kind")
    validity_df = kinds_df.selectExpr("text", "json_kind <> 'malformed'")
    assert_rows(validity_df, [(text, is_valid(text)) for text in texts])


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    expected = [
        ('{"popularity": "12", "id": "a"}', "a", None, None),
        ('{"popularity": 12.0, "id": "a"}', "a", None, None),
        ('{"popularity": true, "id": "a"}', "a", None, None),
        ('{"popularity": {"id": "inner"}, "id": "a"}', "a", None, None),
        ('{"popularity": 9223372036854775808}', None, None, None),
        ('{"id": {"v": [1]}, "popularity": -3}', '{"v":[1]}', -3, None),
        ('{"ID": "a", "artists": {"id": "x"}}', None, None, None),
        (
            '{"id": 7, "artists": [1, {"id": "x"}, null]}',
            "7",
            None,
            [None, ("x", None), None],
        ),
        ('{"id": "\\u00e9\\ud83d\\ude00\\n"}', "é😀\n", None, None),
    ]
    schema = select_fields(TRACK, "id", "popularity", "artists")
    assert_rows(
        parse_texts(spark, [row[0] for row in expected], schema, "doc.*"), expected
    )


def test_duplicate_keys_are_tolerated_under_any_schema(spark):
    text = '{"id": "h", "x": 1, "x": 2, "popularity": "high"}'
    assert_rows(parse_texts(spark, [text], ANY_OBJECT, "json_kind"), [(text, "object")])
    assert_rows(
        parse_texts(spark, [text], TRACK, "json_kind", "doc.id"),
        [(text, "object", "h")],
    )


def test_string_field_is_unaffected_by_sibling_type_mismatch(spark):
    values = [
        '{"z": "$\\"$", "a": [1.0, 1e2, "\\\\"], "$": {}}',
        '"{\\"a\\": 1}"',
        '"$"',
        '""',
    ]
    values += [json.dumps(["😀\n" * 50_000]), "12345678901234567890123", "false", "-0"]
    texts = [
        f'{{"name": {v}, "popularity": {score}}}'
        for v in values
        for score in ("1", '"x"')
    ]
    names = [row.name for row in parse_texts(spark, texts, TRACK, "doc.name").collect()]
    assert names[::2] == names[1::2] and names[0].startswith('{"z":"$\\"$","a"')


def test_schema_supports_arbitrary_field_names_and_types(spark):
    schema = struct(**{"it's.odd\\": STRING, "ratio": DOUBLE, "flag": BOOLEAN})
    expected = [
        ('{"it\'s.odd\\\\": "a", "ratio": 1, "flag": "true"}', ("a", 1.0, None)),
        ('{"ratio": "high", "flag": false}', (None, None, False)),
    ]
    assert_rows(
        parse_texts(spark, [row[0] for row in expected], schema, "doc"), expected
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = parse_texts(spark, ["{}"], TRACK, "doc", "json_kind")
    filtered_df = parsed_df.filter("json_kind = 'object' AND doc.id > ''").select(
        "doc.*"
    )
    assert get_final_plan(filtered_df).count("from_json") == get_final_plan(
        parsed_df
    ).count("from_json")
