"""Tests for the city registry and weather code readers, the HTTP client, and response ingestion.

No test uses the network. All responses, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import io
import json
import time
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest
from skyledger.queries.ingest import check_responses, rejected_responses
from skyledger.schemas import (
    REGISTRY_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
    API_VARIABLE_COLUMNS,
)
from skyledger.sources.codes import read_codes
from skyledger.sources.registry import read_registry
from skyledger.sources.service import HttpService, Response
from tests.support import (
    make_payload,
    make_response,
    make_run_row,
    collect_sorted_values,
    write_inputs,
)

REQUEST = {
    "latitude": 1.5,
    "longitude": -2.0,
    "timezone": "Etc/GMT+1",
    "past_days": 90,
    "forecast_days": 7,
}


@pytest.mark.parametrize("folder", ["cities", "cities.jsonl"])
def test_registry_entry_ids_are_sequential_across_json_or_jsonl_files(
    spark, tmp_path, folder
):
    (tmp_path / folder).mkdir()
    for filename, cities in {"1.json": "BA", "2.json": "EDC"}.items():
        entries = [json.dumps({"city": city}) for city in cities]
        (tmp_path / folder / filename).write_text(
            "\n\n".join(entries) if "." in folder else f"[{','.join(entries)}]"
        )
    assert collect_sorted_values(
        read_registry(spark, str(tmp_path / folder)), "entry_id", "city"
    ) == list(enumerate("BAEDC", 1))


def test_read_registry_raises_on_truncated_json(spark, tmp_path):
    (tmp_path / "cities.json").write_text('[{"city": "A"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_registry(spark, str(tmp_path / "cities.json")).collect()


def test_read_codes_preserves_labels_verbatim(spark, tmp_path):
    text = 'weather_code,description,category\n1," a, ""b""\r\nc\\ ", −5 °C \n2,"",\n3,null,#\n'
    (tmp_path / "codes.csv").write_bytes(text.encode())
    codes_df = read_codes(spark, str(tmp_path / "codes.csv"))
    assert collect_sorted_values(codes_df, *codes_df.columns) == [
        (1, ' a, "b"\r\nc\\ ', " −5 °C "),
        (2, "", ""),
        (3, "null", "#"),
    ]


@pytest.mark.parametrize(
    "text", ["code,label,kind\n1,a,b\n", "weather_code,description,category\n1.5,a,b\n"]
)
def test_read_codes_raises_on_wrong_header_or_non_integer_code(spark, tmp_path, text):
    (tmp_path / "codes.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_codes(spark, str(tmp_path / "codes.csv")).collect()


def test_http_service_requests_all_variables_with_timeout():
    calls = []

    def fake_opener(url, timeout):
        calls.append((parse_qs(urlsplit(url).query), timeout))
        return addinfourl(io.BytesIO("°C".encode()), {}, url, 200)

    assert HttpService("https://weather.invalid/daily?plan=test", opener=fake_opener)(
        REQUEST, 1
    ) == Response(200, "°C")
    expected_query = {name: [str(value)] for name, value in REQUEST.items()} | {
        "daily": [",".join(API_VARIABLE_COLUMNS)],
        "plan": ["test"],
    }
    assert calls == [(expected_query, 30.0)]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            Response(429, "slow down"),
        ),
        (TimeoutError(), Response()),
        (URLError("unreachable"), Response()),
    ],
)
def test_http_service_converts_errors_to_responses(error, reply):
    def failing_opener(url, timeout):
        raise error

    assert (
        HttpService("https://weather.invalid", opener=failing_opener)(REQUEST, 1)
        == reply
    )


def test_response_body_must_be_exactly_one_json_object(spark, tmp_path):
    valid = json.dumps(make_payload([1], seal=[1]))
    malformed = [
        f'{valid},"x":1',
        f'0,"body":{valid}',
        f'{valid},"whole":true}} junk',
        f"{valid}]",
        f"[{valid}]",
        valid * 2,
    ]
    responses = [
        make_response(response_id, "r", str(response_id), body)
        for response_id, body in enumerate([f" {valid}\n", *malformed])
    ]
    verdicts_df = check_responses(
        spark, write_inputs(tmp_path, api_responses=responses)
    )
    assert collect_sorted_values(verdicts_df, "response_id", "verdict") == list(
        enumerate(["ok"] + ["malformed"] * len(malformed))
    )


def test_rejected_responses_include_only_fetched_runs(spark, tmp_path):
    responses = [make_response(1, "old", "A", ""), make_response(2, "new", "A", "")]
    runs = [make_run_row("old", 69, "loaded"), make_run_row("new", 70, "fetched")]
    input_dir = write_inputs(tmp_path, api_responses=responses, load_runs=runs)
    assert collect_sorted_values(rejected_responses(spark, input_dir), "run_id") == [
        "new"
    ]
