"""Call the weather service from the executors, with retries.

A service is any callable that takes a request and an attempt number and returns a `Response`.
`HttpService` calls the live API, and `replay` returns logged responses without network access.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.joins import disable_broadcast
from skyledger.operators.ranking import top_n_per_group
from skyledger.schemas import (
    BOOLEAN,
    HTTP_OK,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    API_VARIABLE_COLUMNS,
    schema,
)
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_URL = "https://api.open-meteo.com/v1/forecast"
REQUEST_FIELDS = ("latitude", "longitude", "timezone", "past_days", "forecast_days")
_ATTEMPT_SCHEMA = schema(
    attempt=INT,
    fetched_at=TIMESTAMP,
    response_id=LONG,
    status=INT,
    body=TEXT,
    is_last_try=BOOLEAN,
)
_LOGGED_RESPONSES_COLUMN = "logged_replies"

Request = dict[str, Any]


@dataclass(frozen=True)
class Response:
    """The response to a single attempt. On a timeout, both status and body are None."""

    status: int | None = None
    body: str | None = None
    response_id: int | None = None


Service = Callable[[Request, int], Response]


@dataclass(frozen=True)
class CallPolicy:
    """The maximum attempts per request, the retry delay, and the number of concurrent calls per task."""

    tries: int = 4
    pause_seconds: float = 60.0
    threads: int = 4


REPLAY_POLICY = CallPolicy(pause_seconds=0.0, threads=1)


@dataclass(frozen=True)
class HttpService:
    """Client for the live service. Each attempt sends one GET request for the eight daily variables."""

    url: str = DEFAULT_URL
    timeout_seconds: float = 30.0
    opener: Callable[..., Any] = urlopen

    def __call__(self, request: Request, attempt: int) -> Response:
        query = urlencode(
            {name: request[name] for name in REQUEST_FIELDS}
            | {"daily": ",".join(API_VARIABLE_COLUMNS)}
        )
        try:
            with self._open(
                f"{self.url}{'&' if '?' in self.url else '?'}{query}"
            ) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except (OSError, HTTPException):
            return Response()

    def _open(self, url: str) -> Any:
        try:
            return self.opener(url, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def replay(request: Request, attempt: int) -> Response:
    """Return the response attached by `with_logged_responses`, without a body. Unlogged attempts replay as timeouts."""
    logged = {
        response["attempt"]: response
        for response in request[_LOGGED_RESPONSES_COLUMN] or ()
    }.get(attempt)
    return (
        Response(logged["status"], response_id=logged["response_id"])
        if logged
        else Response()
    )


def with_logged_responses(
    requests: DataFrame, response_log: DataFrame, policy: CallPolicy = REPLAY_POLICY
) -> DataFrame:
    """Attach to each request the first logged response per attempt, up to the policy's attempt limit."""
    within_limit = response_log.where(F.col("attempt").between(1, policy.tries))
    responses = (
        top_n_per_group(within_limit, ["run_id", "city", "attempt"], ["response_id"], 1)
        .groupBy("run_id", "city")
        .agg(
            F.collect_list(F.struct("attempt", "response_id", "status")).alias(
                _LOGGED_RESPONSES_COLUMN
            )
        )
    )
    return requests.join(disable_broadcast(responses), ["run_id", "city"], "left")


def with_logged_bodies(attempts: DataFrame, response_log: DataFrame) -> DataFrame:
    """Join logged response bodies onto replayed attempts, so the bodies never pass through Python workers."""
    join_keys = ["run_id", "city", "response_id"]
    bodies = top_n_per_group(response_log, join_keys, ["attempt"], 1).select(
        *join_keys, "body"
    )
    return (
        attempts.drop("body")
        .join(disable_broadcast(bodies), join_keys, "left")
        .select(*attempts.columns)
    )


def call_service(
    requests: DataFrame, service: Service, policy: CallPolicy
) -> DataFrame:
    """Send each request until it gets status 200 or reaches the attempt limit, returning one row per attempt.

    Every action on the result repeats the calls, so materialize it before use. The retry delay
    applies once per round for all failed requests in a batch.
    """
    output_schema = StructType(
        [*requests.drop(_LOGGED_RESPONSES_COLUMN).schema, *_ATTEMPT_SCHEMA]
    )
    return requests.mapInArrow(
        partial(_call_with_retries, service, policy, to_arrow_schema(output_schema)),
        output_schema,
    )


def get_final_attempts(attempts: DataFrame) -> DataFrame:
    """Reduce `call_service` output to one row per request: attempt count, final response and success flag."""
    return attempts.where("is_last_try").select(
        "run_id",
        "city",
        *REQUEST_FIELDS,
        F.col("attempt").alias("tries"),
        "response_id",
        "status",
        "body",
        F.col("status").eqNullSafe(HTTP_OK).alias("succeeded"),
    )


def _call_with_retries(
    service: Service,
    policy: CallPolicy,
    columns: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def send_request(attempt: int, request: Request) -> Request:
        started_at = datetime.now(UTC)
        response = service(request, attempt)
        is_final_attempt = response.status == HTTP_OK or attempt == policy.tries
        return (
            request
            | vars(response)
            | {
                "attempt": attempt,
                "fetched_at": started_at,
                "is_last_try": is_final_attempt,
            }
        )

    with ThreadPoolExecutor(policy.threads) as pool:
        for batch in batches:
            pending = batch.to_pylist()
            for attempt in range(1, policy.tries + 1):
                results = list(pool.map(partial(send_request, attempt), pending))
                yield pa.RecordBatch.from_pylist(results, columns)
                pending = [request for request in results if not request["is_last_try"]]
                if not pending:
                    break
                time.sleep(policy.pause_seconds)
