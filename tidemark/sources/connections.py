"""Provider connections that take a DataFrame of requests and return one row per attempt."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
)

from tidemark.errors import InputError
from tidemark.functions.payloads import is_json_object
from tidemark.operators.joins import salted_fan_out_join
from tidemark.sources.inputs import InputReader
from tidemark.sources.schemas import RESPONSE, to_ddl

OK = HTTPStatus.OK.value
CONCURRENCY = 4

# Sentinel ID for rows with no source response. It sorts lowest, so any response supersedes them.
NO_RESPONSE = -(2**63)

# Sends a GET request, given its URL, headers and timeout, and returns the status code and body.
Transport = Callable[[str, dict[str, str], float], tuple[int, str]]


@dataclass(frozen=True)
class Endpoint:
    """Configuration of an API endpoint: its response table, key columns and retry policy."""

    table: str
    key: tuple[str, ...]
    timeout_seconds: float
    max_attempts: int = 1
    pause_seconds: float = 0.0
    needs_api_key: bool = False


class Connection(Protocol):
    """Interface for executing provider requests."""

    def attempts(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Execute `requests`, which has the endpoint's key columns, `url` and `accept_header`.

        The result has the key columns, a 1-based `attempt` number and the response columns.
        An attempt with no row is treated as a timeout.
        """


@dataclass(frozen=True)
class ReplayConnection:
    """Replays recorded responses: a request's n-th attempt gets its n-th recorded response."""

    inputs: InputReader

    def attempts(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        key = list(endpoint.key)
        attempt_window = Window.partitionBy(*key).orderBy("response_id")
        return (
            self.inputs.read(endpoint.table)
            .dropDuplicates([*key, "response_id"])
            .withColumn("attempt", row_number().over(attempt_window))
            .filter(col("attempt") <= endpoint.max_attempts)
            .join(requests, key, "left_semi")
        )


def http_get(
    url: str, headers: dict[str, str], timeout_seconds: float
) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8-sig", "replace")


@dataclass(frozen=True)
class LiveProviders:
    """Downloads on the executors, with at most `concurrency` requests in flight per endpoint.

    A URL requested by several panels is downloaded once. The API key is added inside the task,
    so it never appears in columns, plans, logs or errors. It is redacted if a provider echoes it.
    """

    api_key: str = field(
        default_factory=lambda: os.environ.get("FRED_API_KEY", ""), repr=False
    )
    concurrency: int = CONCURRENCY
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        if endpoint.needs_api_key and not self.api_key:
            raise InputError("FRED needs an API key; set FRED_API_KEY")

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield from self._try_url(
                        request["url"], request["accept_header"], endpoint
                    )

        responses = (
            requests.select("url", "accept_header")
            .distinct()
            .repartition(self.concurrency, "url")
            .mapInArrow(
                download, to_ddl({"url": "string", "attempt": "int", **RESPONSE})
            )
        )
        return salted_fan_out_join(
            requests.select(*endpoint.key, "url"), responses, "url"
        ).drop("url")

    def _try_url(
        self, url: str, accept_header: str | None, endpoint: Endpoint
    ) -> Iterator[pa.RecordBatch]:
        for attempt in range(1, endpoint.max_attempts + 1):
            if attempt > 1:
                self.sleep(endpoint.pause_seconds)
            status, body = self._send(url, accept_header, endpoint)
            now_micros = time.time_ns() // 1000
            yield pa.record_batch(
                {
                    "url": [url],
                    "attempt": pa.array([attempt], pa.int32()),
                    "response_id": [now_micros + attempt],
                    "fetched_at": pa.array([now_micros], pa.timestamp("us")),
                    "http_status": pa.array([status], pa.int32()),
                    "payload": pa.array([body], pa.string()),
                }
            )
            if status == OK and _is_json_object(body):
                return

    def _send(
        self, url: str, accept_header: str | None, endpoint: Endpoint
    ) -> tuple[int | None, str | None]:
        if endpoint.needs_api_key:
            url = f"{url}&{urllib.parse.urlencode({'api_key': self.api_key})}"
        headers = {"Accept": accept_header} if accept_header else {}
        try:
            status, body = self.transport(url, headers, endpoint.timeout_seconds)
        except (OSError, ValueError, HTTPException):
            # The error message may contain the URL and API key, so record only a null status.
            return None, None
        return status, (
            body.replace(self.api_key, "***") if endpoint.needs_api_key else body
        )


def _is_json_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except (ValueError, RecursionError):
        return False


def add_fetch_outcomes(
    requests: DataFrame, attempts: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Add `attempts`, `succeeded` and the first successful response, if any, to each request."""
    key = list(endpoint.key)
    first_success = (
        attempts.filter((col("http_status") == OK) & is_json_object("payload"))
        .groupBy(*key)
        .agg(
            min_by(struct("attempt", "response_id", "payload"), "attempt").alias(
                "success"
            )
        )
    )
    return requests.join(first_success, key, "left").select(
        *requests.columns,
        coalesce("success.attempt", lit(endpoint.max_attempts)).alias("attempts"),
        isnotnull("success").alias("succeeded"),
        "success.response_id",
        "success.payload",
    )


def get_successful_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the HTTP 200 responses, deduplicated by endpoint key and `response_id`."""
    successful_df = responses.filter(col("http_status") == OK)
    return successful_df.dropDuplicates([*endpoint.key, "response_id"])
