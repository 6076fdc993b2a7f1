"""Tests for quarantining invalid input and for schema inference. Corrupt payloads are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from playlist_engine.plans.catalog.build import lookup_tracks
from playlist_engine.plans.catalog.whole import store_whole_documents
from playlist_engine.plans.ingest.album_files import load_album_folder
from playlist_engine.plans.ingest.inference import (
    infer_document_schema,
    parse_documents,
)
from playlist_engine.plans.ingest.payloads import validate_payloads, explode_json_arrays
from playlist_engine.plans.ingest.responses import split_replies
from playlist_engine.plans.quality.validation import quarantine_tracks
from playlist_engine.schemas import BIGINT, struct
from playlist_engine.sources.store import read_stored_table
from tests.support import (
    album,
    assert_rows,
    playlist,
    reply,
    request,
    collect_rows,
    document_row,
    read_table_rows,
    track,
)


def test_rejected_responses_retain_reason_status_and_body(table_of, reported, tmp_path):
    valid = reply("albums", "a", {"x": None})
    truncated = reply("albums", "b", '{"x"')
    responses = table_of(
        "api_responses", [valid, valid, truncated, reply("tracks", None, "busy", 429)]
    )
    valid_df, rejected_df = split_replies(responses, str(tmp_path))
    assert_rows(valid_df.select("body"), [('{"x": null}',)])
    assert_rows(
        rejected_df.select("outcome", "status", "body"),
        [("malformed", 200, '{"x"'), ("rate_limited", 429, "busy")],
    )
    assert reported("replies") == {
        "albums": {"kept": 1, "total": 2},
        "tracks": {"kept": 0, "total": 1},
    }


def test_strict_payload_validation_raises_with_reason(table_of):
    base_rows = [
        reply("playlists", "p", playlist(track("t"))),
        reply("playlists", "lost", status=404),
    ]
    assert (
        validate_payloads(table_of("api_responses", base_rows), strict=True).count()
        == 1
    )
    responses = table_of(
        "api_responses", [*base_rows, reply("playlists", "q", {"items": 3})]
    )
    with pytest.raises(
        PySparkException, match="Playlist q cannot be loaded: not_array"
    ):
        validate_payloads(responses, strict=True).count()


@pytest.mark.parametrize("element", [struct(n=BIGINT), None])
def test_explodes_arrays_and_rejects_other_payloads_with_reason(spark, element):
    invalid = {
        None: "missing",
        " ": "missing",
        "null": "null",
        '[{"n": 1},': "malformed",
        '{"n": 1}': "not_array",
        "7": "not_array",
        "[ ]": "empty",
    }
    payloads = [*invalid, '[{"n": 1}, null, "x", {}, {"n": 1}]']
    df = spark.createDataFrame(
        [("b", text) for text in payloads], "batch STRING, text STRING"
    )
    valid_df, rejected_df = explode_json_arrays(df, "text", element)
    assert_rows(
        valid_df,
        [("b", position, n) for position, n in enumerate([1, None, None, None, 1])],
    )
    assert_rows(rejected_df, [("b", text, reason) for text, reason in invalid.items()])


def test_loads_album_files_and_quarantines_invalid_lines(spark, reported, tmp_path):
    valid = json.dumps(album("a", ["t", None], ["Ada"], name="É", popularity="high"))
    invalid = {
        valid[:-1]: "malformed",
        f"{valid} x": "malformed",
        f"[{valid}]": "empty",
        "{}": "empty",
    }
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "one.jsonl").write_text("\n".join([valid, *invalid]))
    (input_dir / "two.jsonl").write_text(f'{valid}\r\n{{"id": "no tracks"}}\r\n')
    valid_df, rejected_df = load_album_folder(
        spark, str(input_dir), str(tmp_path / "quarantine")
    )
    assert_rows(
        valid_df,
        [("a", "É", None, None, "Ada", track_id, None) for track_id in ["t", None] * 2],
    )
    assert_rows(rejected_df.select("line", "reason"), list(invalid.items()))
    assert rejected_df.first().file_path.endswith("one.jsonl")
    assert reported("album files") == {"lines_read": 7, "lines_kept": 3}


def test_invalid_track_is_quarantined_once_with_all_violated_rules(table_of, tmp_path):
    valid = track("t", "a", ["ada"], name="Song", duration_ms=1)
    documents = table_of(
        "track_docs", [document_row(valid), document_row(valid, id="", popularity=101)]
    )
    valid_df, rejected_df = quarantine_tracks(documents, str(tmp_path))
    assert_rows(valid_df.select("id"), [("t",)])
    assert_rows(
        rejected_df.select("name", "broken_rules"),
        [("Song", ["no_id", "bad_popularity"])],
    )


def brute_force_field_types(objects: list[dict], prefix: str = "") -> dict[str, str]:
    """Infer the type of each field path by recursively inspecting every value."""
    field_types = {}
    for name in {name for document in objects for name in document}:
        values, depth = [d[name] for d in objects if d.get(name) is not None], 0
        while values and all(isinstance(value, list) for value in values):
            values, depth = [
                v for value in values for v in value if v is not None
            ], depth + 1
        types = {
            float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
            for v in values
        }
        common_type = (
            float if types == {int, float} else types.pop() if len(types) == 1 else str
        )
        sql_types = {
            bool: "boolean",
            int: "bigint",
            float: "double",
            dict: "struct",
            str: "string",
        }
        field_types[prefix + name] = (
            "array<" * depth + sql_types[common_type] + ">" * depth
        )
        if common_type is dict:
            field_types |= brute_force_field_types(
                values, f"{prefix}{name}{'[]' * depth}."
            )
    return field_types


@pytest.fixture
def conflicts_dir(data_dir_of):
    documents = [
        {
            "n": 1,
            "big": 2**63,
            "mixed": {"below": 1},
            "none": None,
            "grid": [[], [{"x": 1}]],
        },
        {
            "n": 1.0,
            "N": True,
            "mixed": [{"below": 1}],
            "empty": [],
            "list": [{"below": 1}, 2],
        },
        {
            "deep": {"a": {"b": [{"c": {"d": [1, 2.5]}}]}},
            "hollow": {},
            "grid": [[{"y": "s"}]],
        },
        {
            "artists": [{"id": "x"}],
            "quoted": "12",
            "text": '{"below": 1}',
            "": {"$": None},
        },
        {"artists": [{"id": "x"}, {"ID": "y"}]},
    ]
    track_rows = [reply("tracks", "t", document) for document in documents]
    other_rows = [
        reply("albums", "a", '{"n": 1e2}'),
        reply("playlists", "p", playlist(1, {"n": 1})),
    ]
    return data_dir_of(api_responses=track_rows + other_rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "conflicts_dir"])
def test_inferred_schema_matches_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents = defaultdict(list)
    for row in read_table_rows(data_dir, "api_responses"):
        endpoint, body = row["endpoint"], (
            row["body"] if row["status"] in range(200, 300) else None
        )
        try:
            parsed = [json.loads(body)]
            if endpoint == "playlists":
                parsed = [
                    entry.get("item")
                    for entry in parsed[0]["items"]
                    if isinstance(entry, dict)
                ]
        except (ValueError, TypeError, KeyError):
            continue
        documents[endpoint] += [
            document for document in parsed if isinstance(document, dict)
        ]
    expected = [
        (endpoint, *field)
        for endpoint, objects in documents.items()
        for field in brute_force_field_types(objects).items()
    ]
    assert_rows(infer_document_schema(spark, data_dir), expected)


def test_documents_round_trip_with_inferred_schema(spark, data_dir_of):
    documents = {
        "a": {
            "id": "a",
            "markets": ["X", None],
            "loud ness": -1.5,
            "by": [{"explicit": True}],
        },
        "b": {"id": "", "nested": {"grid": [[1], []]}, "name": "😀\n"},
    }
    responses = [reply("tracks", key, document) for key, document in documents.items()]
    data_dir = data_dir_of(
        api_responses=[*responses, reply("tracks", "c", '{"cut": 1')]
    )
    parsed = parse_documents(spark, data_dir).selectExpr("resource_id", "to_json(doc)")
    assert {key: json.loads(text) for key, text in collect_rows(parsed)} == documents


@pytest.mark.parametrize("step", [1, -1])
def test_parses_integral_floats_and_field_names_differing_by_case(
    spark, data_dir_of, step
):
    bodies = {
        "a": '{"tempo": 120.0, "id": "a"}',
        "b": '{"tempo": 98.0, "ID": "b", "id_": 1}',
    }
    responses = [reply("tracks", key, body) for key, body in bodies.items()][::step]
    data_dir = data_dir_of(
        api_responses=responses, album_docs=[document_row(album("x", "ab"))]
    )
    arrays = spark.createDataFrame(
        [(f"[{row['body']}]",) for row in responses], "text STRING"
    )
    for result in (
        parse_documents(spark, data_dir).select("doc.*"),
        lookup_tracks(spark, data_dir, all_fields=True).drop("requested_id"),
        explode_json_arrays(arrays, "text").kept.drop("element_pos"),
    ):
        assert result.columns == ["ID__", "id", "id_", "tempo"]
        assert_rows(result, [(None, "a", None, 120.0), ("b", None, 1, 98.0)])


def test_store_whole_documents_preserves_mixed_and_empty_fields_and_resolves_references(
    spark, data_dir_of, tmp_path
):
    first = {
        "album": {"id": "a"},
        "disc_number": 2,
        "available_markets": ["X"],
        "hollow": {},
    }
    second = {
        "album": "a word",
        "disc_number": "two",
        "available_markets": 1,
        "Album": 1,
    }
    data_dir = data_dir_of(
        playlist_requests=[request("p")],
        api_responses=[
            reply("playlists", "p", playlist(first, None, second, {})),
            reply(
                "albums", "a", {"tracks": {"items": [7, {"id": "t"}]}, "label": None}
            ),
            reply("tracks", "t", {"gain_db": -3, "linked_from": {"id": "u"}}),
        ],
    )
    result = store_whole_documents(spark, data_dir, str(tmp_path))
    assert_rows(
        result.drop("endpoint", "id", "label", "explicit"),
        [
            ("p", 0, sorted(first), 2, None, ["X"], None),
            ("p", 2, sorted(second), None, None, None, None),
            ("p", 3, [], None, None, None, None),
            ("a", None, ["tracks"], None, None, None, None),
            ("t", None, ["gain_db", "linked_from"], None, -3.0, None, "u"),
        ],
    )
    albums = read_stored_table(spark, f"{tmp_path}/playlists").select("doc.album")
    assert_rows(albums, [('{"id":"a"}',), ("a word",), (None,)])
