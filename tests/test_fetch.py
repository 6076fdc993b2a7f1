"""Tests for live fetching with a fake HTTP transport and clock. No network is used.

All URLs, credentials and tokens are dummy values.
"""

from __future__ import annotations

import base64
import io
import json
import re
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from playlist_engine import cli
from playlist_engine.plans.catalog.build import build_catalog
from playlist_engine.plans.catalog.calls import crawl_catalog
from playlist_engine.sources.fetch import (
    RetryPolicy,
    build_request_target,
    fetch,
    open_reply_log,
)
from playlist_engine.sources.live import (
    AuthenticationError,
    Client,
    LiveService,
    Reply,
    ServiceSettings,
    send_over_http,
)
from playlist_engine.sources.lookup import FetchedReplies
from playlist_engine.sources.portions import iter_chunks
from playlist_engine.sources.recorded import RecordedService
from playlist_engine.sources.store import read_stored_table
from playlist_engine.sources.tables import read_table
from tests.small_catalog import DOCUMENTS, EXPECTED_FEATURES
from tests.support import (
    album,
    assert_rows,
    get_final_plan,
    playlist,
    reply,
    request,
    track,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVIRONMENT = {
    "CATALOG_BASE_URL": "https://catalog.invalid/v1/",
    "CATALOG_TOKEN_URL": "https://login.invalid/token",
    "CATALOG_CLIENT_ID": " made-up-id ",
    "CATALOG_CLIENT_SECRET": "made-up-secret",
}
SETTINGS = ServiceSettings.from_environment(ENVIRONMENT)
TOKEN_REPLY = Reply(200, None, '{"access_token": "made-up-token", "expires_in": 3600}')
OK = Reply(200, None, "{}")
TARGET = "albums/a"
KEY_COLUMNS = "endpoint STRING, resource_id STRING"


@dataclass
class ScriptedNetwork:
    """Fake transport that returns scripted responses in order. Only `sleep` advances its clock."""

    script: list[Reply]
    grant: Reply = TOKEN_REPLY
    now: float = 0
    requests: list = field(default_factory=list)

    def send(self, request):
        self.requests.append(request)
        return self.grant if request.data else self.script.pop(0)

    def sleep(self, seconds):
        self.now += seconds

    def client(self):
        service = LiveService(
            SETTINGS, send=self.send, clock=lambda: self.now, sleep=self.sleep
        )
        return Client(service)


@dataclass
class CatalogNetwork:
    """Fake API that serves the small catalog in Spark tasks and logs document requests to a file."""

    log: Path

    def send(self, request):
        if request.data:
            return TOKEN_REPLY
        with self.log.open("a") as log_file:
            log_file.write(f"{request.selector}\n")
        endpoint, resource_id = request.selector.split("/")[2:4]
        document = DOCUMENTS[endpoint].get(resource_id)
        return Reply(200, None, json.dumps(document)) if document else Reply(404)


@pytest.mark.parametrize(
    "script, waited",
    [
        ([OK], 0),
        ([Reply(429, "1"), OK], 1),
        ([Reply(429), Reply(429, "soon"), OK], 6),
        ([Reply(429, "5")] * 3, 10),
        ([Reply(429, "2"), Reply()], 2),
        ([Reply(401)], 0),
        ([Reply(503, "7")], 0),
    ],
)
def test_retries_with_backoff_only_when_rate_limited(script, waited):
    network = ScriptedNetwork([*script, OK])
    response, calls = network.client().fetch(TARGET, RetryPolicy())
    assert response == script[-1] and [call["status"] for call in calls] == [
        r.status for r in script
    ]
    assert network.now == sum(call["wait_seconds"] for call in calls) == waited


@pytest.mark.parametrize("seconds_left, logins", [(61, 1), (60, 2), (59, 2)])
def test_token_is_cached_until_one_minute_before_expiry(seconds_left, logins):
    network = ScriptedNetwork([OK, OK])
    client = network.client()
    client.call(TARGET)
    network.sleep(3600 - seconds_left)
    client.call(TARGET)
    token_request, api_request = network.requests[:2]
    assert [request.get_method() for request in network.requests].count(
        "POST"
    ) == logins
    assert token_request.data == b"grant_type=client_credentials"
    encoded_credentials = token_request.get_header("Authorization").removeprefix(
        "Basic "
    )
    assert base64.b64decode(encoded_credentials) == b"made-up-id:made-up-secret"
    assert api_request.get_header("Authorization") == "Bearer made-up-token"


@pytest.mark.parametrize(
    "grant",
    [
        Reply(),
        TOKEN_REPLY._replace(status=400),
        OK,
        Reply(200, None, "[1]"),
        Reply(200, None, "<"),
    ],
)
def test_authentication_failure_prevents_api_requests(grant):
    network = ScriptedNetwork([OK], grant)
    with pytest.raises(AuthenticationError) as exc_info:
        network.client().call(TARGET)
    assert len(network.requests) == 1 and "made-up" not in str(exc_info.value)


def test_authentication_failure_fails_job(spark, tmp_path):
    keys = spark.createDataFrame([("albums", "a")], KEY_COLUMNS)
    with pytest.raises(PySparkException, match="gave no token"):
        fetch(
            keys, LiveService(SETTINGS, send=lambda request: Reply(400)), str(tmp_path)
        )


@pytest.mark.parametrize("variable", ENVIRONMENT)
def test_settings_error_names_missing_or_blank_variable(variable):
    incomplete_env = {
        name: value for name, value in ENVIRONMENT.items() if name != variable
    }
    for environment in (incomplete_env, {**incomplete_env, variable: " "}):
        with pytest.raises(ValueError, match=variable):
            ServiceSettings.from_environment(environment)


def test_ids_and_query_parameters_are_url_encoded(spark):
    keys = spark.createDataFrame(
        [("/albums", "../a b+*~é%7E"), ("playlists", "p")], KEY_COLUMNS
    )
    encoded_path = "albums/..%2Fa%20b%2B%2A~%C3%A9%257E"
    assert keys.select(
        build_request_target({}), build_request_target({"market": "X&Y"})
    ).collect() == [
        (encoded_path, f"{encoded_path}?market=X%26Y"),
        ("playlists/p/items", "playlists/p/items?market=X%26Y"),
    ]
    network = ScriptedNetwork([OK])
    network.client().call(encoded_path)
    assert network.requests[-1].full_url == SETTINGS.base_url + encoded_path
    assert "made-up" not in repr(LiveService(SETTINGS))


@pytest.mark.parametrize(
    "error, expected",
    [
        (TimeoutError(), Reply()),
        (urllib.error.URLError("unreachable"), Reply()),
        (
            urllib.error.HTTPError(
                "", 429, "", {"Retry-After": "4"}, io.BytesIO(b"slow down")
            ),
            Reply(429, "4", "slow down"),
        ),
    ],
)
def test_http_errors_are_converted_to_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert send_over_http(urllib.request.Request(SETTINGS.base_url)) == expected


def test_live_run_fetches_each_key_once_across_repeated_actions(spark, tmp_path):
    network = CatalogNetwork(tmp_path / "calls.log")
    source = FetchedReplies(
        LiveService(SETTINGS, 3, send=network.send), str(tmp_path / "replies")
    )
    result = build_catalog(
        spark.createDataFrame(zip(["p1", "p1", "", None]), "id STRING"), source
    )
    for _ in range(2):
        assert_rows(result.rows, EXPECTED_FEATURES)
    calls = network.log.read_text().split()
    assert len(calls) == len(set(calls)) == 1 + 5 + 6
    stored_responses = open_reply_log(spark, source.folder).read().collect()
    assert len(stored_responses) == len(calls) and "made-up" not in str(
        stored_responses
    )


def test_interrupted_fetch_loses_at_most_one_batch(spark, stopping_at_write, tmp_path):
    network = CatalogNetwork(tmp_path / "calls.log")
    service = LiveService(SETTINGS, concurrency=2, keys_per_task=20, send=network.send)
    keys = spark.createDataFrame([("albums", f"a{n}") for n in range(120)], KEY_COLUMNS)
    with stopping_at_write(2):
        fetch(keys, service, f"{tmp_path}/replies")
    stored_count = open_reply_log(spark, f"{tmp_path}/replies").read().count()
    assert 20 < stored_count == len(network.log.read_text().split()) < 60
    assert fetch(keys, service, f"{tmp_path}/replies").count() == 120


def test_each_chunk_reads_only_its_own_files(spark):
    chunks = [
        (chunk.inputFiles(), chunk.collect())
        for chunk in iter_chunks(spark.range(100), 25)
    ]
    assert len({file for files, _ in chunks for file in files}) == len(chunks) == 4
    assert sorted(row.id for _, rows in chunks for row in rows) == list(range(100))


def test_crawl_applies_settings_to_every_endpoint(spark, data_dir_of):
    def make_responses(endpoint, key, document, retry_after_values):
        throttled = [
            reply(endpoint, key, status=429, retry_after=v) for v in retry_after_values
        ]
        return [*throttled, *throttled, reply(endpoint, key, document)]

    data_dir = data_dir_of(
        playlist_requests=[request("p"), request("lost")],
        api_responses=make_responses("playlists", "p", playlist(track("t", "a")), ["7"])
        + make_responses("albums", "a", album("a", ["t"]), ["1.5"])
        + make_responses("tracks", "t", track("t"), [None, "9"]),
    )
    calls = crawl_catalog(
        spark, data_dir, parameters="m=a b", max_calls=2, default_wait=5
    )
    assert_rows(
        calls.select("target", "attempt", "status", "wait_seconds"),
        [
            ("playlists/lost/items?m=a+b", 1, None, 0),
            ("playlists/p/items?m=a+b", 1, 429, 7),
            ("playlists/p/items?m=a+b", 2, 200, 0),
            ("albums/a?m=a+b", 1, 429, 5),
            ("albums/a?m=a+b", 2, 200, 0),
            ("tracks/t?m=a+b", 1, 429, 5),
            ("tracks/t?m=a+b", 2, 429, 0),
        ],
    )


def test_replay_shuffles_bodies_once_and_uses_no_python_udfs(scattered, odd_dir):
    responses = read_table(scattered, odd_dir, "api_responses")
    keys = responses.selectExpr("endpoint", "resource_id", "'' AS target").distinct()
    plan = get_final_plan(RecordedService(responses).answer(keys, RetryPolicy()))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["response_id"] * 2
    assert not re.search("Python|Arrow", plan)


def test_crawl_live_command_resumes_and_records_failure_reasons(
    spark, monkeypatch, tmp_path
):
    network = CatalogNetwork(tmp_path / "calls.log")
    monkeypatch.setattr(cli, "LiveService", partial(LiveService, send=network.send))
    for variable, value in ENVIRONMENT.items():
        monkeypatch.setenv(variable, value)
    (tmp_path / "ids.txt").write_text("p1\n")
    command = [
        "crawl_live",
        f"{tmp_path}/ids.txt",
        f"{tmp_path}/crawl",
        "--concurrency",
        "2",
    ]
    cli.main(command)
    network.log.write_text("")
    options = ["--parameters", "market=XA", "--max-calls", "1", "--default-wait", "0"]
    cli.main([*command, *options, "--result", f"{tmp_path}/features"])
    calls = network.log.read_text().split()
    assert calls == ["/v1/albums/al5?market=XA", "/v1/tracks/t3?market=XA"]
    assert_rows(spark.read.parquet(f"{tmp_path}/features"), EXPECTED_FEATURES)
    rejected_df = read_stored_table(spark, f"{tmp_path}/crawl/rejected")
    assert_rows(
        rejected_df.select("resource_id", "status"), [("al5", 404), ("t3", 404)]
    )
