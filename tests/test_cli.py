"""End-to-end CLI tests, from city list to chart. Weather API responses are mocked."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.queries.catalog import discover_queries
from skyledger.sources import service
from tests.support import (
    make_date,
    make_payload,
    make_raw_row,
    make_record,
    make_response,
    make_run_row,
    collect_sorted_values,
    write_inputs,
)


@pytest.fixture
def call(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def cities(tmp_path):
    path = tmp_path / "cities.json"
    path.write_text(
        json.dumps([{"city": city, "latitude": 1.5, "longitude": 2} for city in "AB"])
    )
    return path


@pytest.fixture
def data(tmp_path):
    tables = {
        "weather_daily": [
            make_raw_row("A", 1),
            make_raw_row("A", 1),
            make_raw_row("B", 1, is_forecast=True),
        ],
        "weather_batches": [make_record("r", "A", 2)],
        "api_responses": [make_response(1, "f", "A", make_payload([3]))],
        "load_runs": [make_run_row("r", 70), make_run_row("f", 71, "fetched")],
    }
    return Path(write_inputs(tmp_path / "data", **tables))


def test_daily_run_from_empty_warehouse_to_chart(
    spark, warehouse, call, cities, tmp_path, monkeypatch
):
    mock_response = service.Response(200, json.dumps(make_payload([1, 2], 63.0)))
    monkeypatch.setattr(
        service, "HttpService", lambda url: lambda request, attempt: mock_response
    )
    assert call("fetch", "--cities", cities, "--at", "2026-05-03") == 0
    assert call("run", "--cities", cities, "--at", "2026-05-03T02:00") == 0
    assert (
        collect_sorted_values(warehouse.read("responses"), "run_id")
        == ["daily-2026-05-03"] * 2
    )
    assert (
        collect_sorted_values(warehouse.read("metrics"), "weather_description")
        == ["Moderate rain"] * 4
    )
    assert warehouse.read("history").count() == 4

    assert (
        call(
            "chart",
            "daily_mean",
            "--city",
            "B",
            "--start",
            make_date(2),
            "--output",
            tmp_path / "chart",
        )
        == 0
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "chart")), "date", "city", "value"
    ) == [(make_date(2), "B", 63.0)]


def test_strict_run_validates_city_list_before_fetching(warehouse, call, cities):
    cities.write_text('[{"city": "Alone", "latitude": 0, "longitude": 0}]')
    with pytest.raises(SystemExit, match="Nothing was fetched"):
        call("run", "--cities", cities, "--strict", "--url", "https://weather.invalid")
    assert not warehouse.responses.exists()


def test_migrates_table_with_duplicate_keys(warehouse, call, cities, data, capsys):
    runs_args = ("--runs", data / "load_runs.parquet")
    load_args = ("load", "--records", data / "weather_batches.parquet", *runs_args)
    call("import", "--raw", data / "weather_daily.parquet")
    assert (call(*load_args), call("repair"), call(*load_args)) == (1, 0, 0)
    assert call("refresh") == 1
    assert (
        call(
            "ingest",
            "--cities",
            cities,
            "--responses",
            data / "api_responses.parquet",
            *runs_args,
        )
        == 0
    )
    assert (
        call("update-metrics"),
        call("publish-names", "--namespace", "taken_over"),
    ) == (0, 0)
    assert collect_sorted_values(
        warehouse.spark.table("taken_over.weather_daily_metrics"), "city"
    ) == ["A", "A", "A", "B"]

    call("show", "test_results", "--rows", 22)
    assert "city_coverage" in capsys.readouterr().out
    call(
        "sql",
        "SELECT count(*) || ' days' FROM weather_staging JOIN weather_metrics USING (weather_key)",
    )
    assert "4 days" in capsys.readouterr().out
    call("unused-folders", "raw")
    assert len(capsys.readouterr().out.splitlines()) == 3


@pytest.mark.parametrize("mode", ["catch-up", "append", "replace"])
def test_non_default_load_modes(warehouse, call, data, mode):
    call(
        "load",
        "--records",
        data / "weather_batches.parquet",
        "--runs",
        data / "load_runs.parquet",
        "--mode",
        mode,
    )
    assert collect_sorted_values(warehouse.read("raw"), "date") == [make_date(2)]
    assert warehouse.history.exists() == (mode == "catch-up")


def test_stream_commands(warehouse, call, cities, data):
    source_args = ("--source", data / "api_*.parquet")
    with pytest.raises(SystemExit, match="--cities"):
        call("stream", "responses", *source_args)
    call("stream", "responses", *source_args, "--cities", cities)
    call("stream", "fetch-health", *source_args)
    assert collect_sorted_values(warehouse.read("raw"), "date") == [make_date(3)]
    assert collect_sorted_values(warehouse.read("fetch_health"), "ok") == [1]


def test_query_accepts_command_line_parameters(spark, awkward_dir, tmp_path):
    query_args = [
        "query",
        "missing_day_ranges",
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="run_date"):
        main([*query_args, "--set", "today", "2030-01-01"])
    main([*query_args, "--set", "run_date", "2030-01-01"])
    assert set(
        collect_sorted_values(
            spark.read.parquet(str(tmp_path / "out")), "refetchable_days"
        )
    ) == {0}


def test_unknown_table_exits_with_error_message(call):
    with pytest.raises(SystemExit, match="No table at"):
        call("show", "nothing")
