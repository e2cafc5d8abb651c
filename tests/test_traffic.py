"""Full-history jobs avoid row-level shuffles when ranking, joining and writing daily records."""

from __future__ import annotations

import re

import pytest
from skyledger.operators import blocks
from skyledger.plans.loading import summarize_batch_ranges
from skyledger.queries.catalog import discover_queries
from skyledger.schemas import BATCHES_SCHEMA
from tests.support import (
    make_date,
    create_df,
    make_timestamp,
    get_query_plan,
    make_raw_row,
    make_record,
    make_run_row,
    write_inputs,
)

ROW_SHUFFLE_PATTERNS = (
    r"Exchange .*\n.*WindowGroupLimit \[city#\d+, date#\d+\], \[loaded_at",
    r"hashpartitioning\(month#\d+, \d+\), REBALANCE",
    r"hashpartitioning\(weather_key#",
    r"Exchange .*\n.*Project .* struct\(weather_key",
)
QUERIES = (
    "quality_test_suite",
    "load_batches_atomically",
    "ingest_fetched_runs",
    "load_ledger",
    "heavy_rain_systems",
)
SERIES_QUERIES = (
    "stuck_temperature_runs",
    "wet_threshold_sensitivity",
)


@pytest.fixture(scope="module")
def many_cities_dir(tmp_path_factory):
    daily_rows = [
        make_raw_row(
            f"City {city}",
            day,
            temp_max_c=9.5,
            temp_min_c=city / 30,
            precipitation_mm=day * city % 13,
        )
        for city in range(120)
        for day in range(25, 37)
    ]
    revised_rows = [
        row | {"precipitation_mm": 0.1, "loaded_at": make_timestamp(40)}
        for row in daily_rows[::7]
    ]
    load_inputs = {
        "weather_batches": [make_record("r", "City 1", day) for day in (30, 38)],
        "load_runs": [make_run_row("r", 63)],
    }
    codes = [{"weather_code": 0, "description": "Clear sky", "category": "clear"}]
    return write_inputs(
        tmp_path_factory.mktemp("cities"),
        weather_daily=daily_rows + revised_rows,
        weather_codes=codes,
        **load_inputs,
    )


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_queries_shuffle_once_into_bounded_partitions(
    spark, many_cities_dir, written_plans, monkeypatch, name
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    result = discover_queries()[name](spark, many_cities_dir)
    plans = "".join([*written_plans, get_query_plan(result)])
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plans) == ["17"]
    assert "RangeFrame" not in re.sub(
        r"RangeFrame, unboundedpreceding\$\(\), currentrow", "", plans
    )


def test_batch_ranges_are_summarized_without_shuffling_by_date(spark):
    days_by_city = {
        "once": [1, 2, 70],
        "turned": [70, 2, 1],
        "twice": [1, 1, 2, 70, 70],
        "thrice": [1, 1, 1, 2, 70],
    }
    rows = [
        make_record("r", city, day)
        for city, days in days_by_city.items()
        for day in days
    ]
    ranges_df = summarize_batch_ranges(create_df(spark, BATCHES_SCHEMA, rows))
    assert not re.search(
        r"Exchange hashpartitioning\(.* date#", get_query_plan(ranges_df)
    )
    ranges_by_city = {row.city: row for row in ranges_df.collect()}
    assert [ranges_by_city[city].batch_rows for city in days_by_city] == [3, 3, 5, 5]
    assert [ranges_by_city[city].repeated_in_batch for city in days_by_city] == [
        0,
        0,
        2,
        1,
    ]
    assert {(row.first_date, row.last_date) for row in ranges_by_city.values()} == {
        (make_date(1), make_date(70))
    }
    assert ranges_by_city["once"].digest == ranges_by_city["turned"].digest
    assert len({row.digest for row in ranges_by_city.values()}) == 3
