"""Call the live web service from executors using an OAuth2 client-credentials token."""

from __future__ import annotations

import base64
import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, fields
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from playlist_engine.functions.status import TOO_MANY_REQUESTS
from playlist_engine.session import register_library_by_value
from playlist_engine.sources.fetch import FETCH_RESULT_SCHEMA, RetryPolicy

BODY_CHARACTERS_PER_BATCH = 16_000_000
TIMEOUT_SECONDS = 30

# Renew the access token this many seconds before it expires.
TOKEN_MARGIN_SECONDS = 60


class Reply(NamedTuple):
    """The response to one HTTP request. All fields are None after an I/O error."""

    status: int | None = None
    retry_after: str | None = None
    body: str | None = None


class AuthenticationError(RuntimeError):
    """Raised when an access token cannot be obtained, so no keys can be fetched."""


@dataclass(frozen=True)
class ServiceSettings:
    """Service URLs and credentials. Credentials never appear in query plans, rows or logs."""

    base_url: str
    token_url: str
    client_id: str = field(repr=False)
    client_secret: str = field(repr=False)

    def __post_init__(self) -> None:
        for setting in fields(self):
            _require_setting(setting.name, getattr(self, setting.name))

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> ServiceSettings:
        """Read each setting from its `CATALOG_<SETTING_NAME>` environment variable."""
        env_vars = [f"CATALOG_{setting.name.upper()}" for setting in fields(cls)]
        return cls(
            *[_require_setting(name, environment.get(name)) for name in env_vars]
        )


def _require_setting(name: str, value: str | None) -> str:
    if not (value and value.strip()):
        raise ValueError(f"The setting {name} is missing or blank")
    return value.strip()


def send_over_http(request: urllib.request.Request) -> Reply:
    """Send a request. Return the response for any HTTP status, or an empty `Reply` on I/O error."""
    try:
        try:
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return Reply(response.status, response.headers.get("Retry-After"), body)
    except (OSError, http.client.HTTPException):
        return Reply()


@dataclass(frozen=True)
class LiveService:
    """Calls the service from `concurrency` tasks, each with one request in flight.

    Tasks cannot share a rate limiter, so `concurrency` should fit the account's quota. Each task
    fetches about `keys_per_task` keys per commit, which bounds the requests repeated on task retry.
    `parameters` are query parameters added to every URL, for example a market.
    """

    settings: ServiceSettings
    concurrency: int = 8
    parameters: Mapping[str, str] = field(default_factory=dict)
    keys_per_task: int = 2_000
    send: Callable[[urllib.request.Request], Reply] = send_over_http
    clock: Callable[[], float] = time.monotonic
    sleep: Callable[[float], None] = time.sleep

    @property
    def keys_per_commit(self) -> int:
        return self.concurrency * self.keys_per_task

    def answer(self, keys: DataFrame, policy: RetryPolicy) -> DataFrame:
        register_library_by_value()
        partitioned = keys.repartition(self.concurrency, "target")
        return partitioned.mapInArrow(
            partial(_fetch_partition, self, policy), FETCH_RESULT_SCHEMA
        )


def _fetch_partition(
    service: LiveService, policy: RetryPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = Client(service)
    schema = to_arrow_schema(FETCH_RESULT_SCHEMA)
    rows, buffered_chars = [], 0
    for batch in batches:
        for row_number, key in enumerate(batch.to_pylist(), start=1):
            response, calls = client.fetch(key["target"], policy)
            now_micros = time.time_ns() // 1000
            rows.append(
                {**key, **response._asdict(), "fetched_at": now_micros, "calls": calls}
            )
            buffered_chars += len(response.body or "")
            if (
                row_number == batch.num_rows
                or buffered_chars >= BODY_CHARACTERS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_chars = [], 0


class Client:
    """A per-task HTTP client with its own access token."""

    def __init__(self, service: LiveService):
        self._service = service
        self._token = ""
        self._renew_at = float("-inf")

    def fetch(self, target: str, policy: RetryPolicy) -> tuple[Reply, list[dict]]:
        """Fetch with retries on 429. Return the final response and each call's status and wait."""
        calls = []
        while True:
            response = self.call(target)
            if (
                response.status != TOO_MANY_REQUESTS
                or len(calls) + 1 == policy.max_attempts
            ):
                return response, [
                    *calls,
                    {"status": response.status, "wait_seconds": 0},
                ]
            wait_seconds = policy.pause(response.retry_after)
            calls.append({"status": response.status, "wait_seconds": wait_seconds})
            self._service.sleep(wait_seconds)

    def call(self, target: str) -> Reply:
        if self._service.clock() >= self._renew_at:
            self._renew_token()
        url = f"{self._service.settings.base_url.rstrip('/')}/{target}"
        return self._send(urllib.request.Request(url), f"Bearer {self._token}")

    def _send(self, request: urllib.request.Request, authorization: str) -> Reply:
        # Use an unredirected header so credentials are not forwarded to a redirect target.
        request.add_unredirected_header("Authorization", authorization)
        return self._service.send(request)

    def _renew_token(self) -> None:
        settings = self._service.settings
        credentials = base64.b64encode(
            f"{settings.client_id}:{settings.client_secret}".encode()
        )
        request = urllib.request.Request(
            settings.token_url,
            data=b"grant_type=client_credentials",
            headers={"Content-Type": "application/x-www-form-urlencoded"},
        )
        response = self._send(request, f"Basic {credentials.decode()}")
        self._token, expires_in = _parse_token_response(response)
        self._renew_at = self._service.clock() + expires_in - TOKEN_MARGIN_SECONDS


def _parse_token_response(response: Reply) -> tuple[str, float]:
    """Return the token and its TTL in seconds. Errors omit the body, which may contain secrets."""
    try:
        payload = json.loads(response.body or "")
        token, expires_in = payload["access_token"], float(
            payload.get("expires_in") or 0
        )
    except (ValueError, KeyError, TypeError):
        token, expires_in = None, 0.0
    if response.status != 200 or not token:
        raise AuthenticationError(
            f"The token endpoint gave no token (status {response.status})"
        )
    return token, expires_in
