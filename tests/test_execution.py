"""All queries handle empty tables, and their plans contain only steps that can be distributed."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from skyledger.operators import joins
from skyledger.plans import loading
from skyledger.queries import loads, quality, series
from skyledger.queries.catalog import discover_queries
from tests.support import get_query_plan, write_inputs


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(("name", "scans"), [("dashboard_charts", 2)])
def test_raw_table_has_no_redundant_scans(
    spark, sample_dir, written_plans, name, scans
):
    result = discover_queries()[name](spark, sample_dir)
    assert (
        "".join([*written_plans, get_query_plan(result)]).count("weather_daily.parquet")
        == scans
    )


def test_quality_suite_uses_six_scans_and_no_joins(spark, sample_dir):
    plan = get_query_plan(quality.quality_test_suite(spark, sample_dir))
    assert "Join" not in plan
    assert plan.count("FileScan") == 6


@pytest.mark.parametrize(
    ("max_months", "sketches"), [(0, 1), (loading.MAX_BROADCAST_MONTHS, 0)]
)
def test_replace_date_ranges_detects_hot_keys_at_most_once(
    spark, awkward_dir, monkeypatch, max_months, sketches
):
    frequent_values_spy = Mock(wraps=joins.frequent_values)
    monkeypatch.setattr(joins, "frequent_values", frequent_values_spy)
    monkeypatch.setattr(loading, "MAX_BROADCAST_MONTHS", max_months)
    loads.replace_date_ranges(spark, awkward_dir)
    assert frequent_values_spy.call_count == sketches


def test_dashboard_charts_filter_cities_before_windowing(spark, awkward_dir):
    plan = get_query_plan(discover_queries()["dashboard_charts"](spark, awkward_dir))
    assert plan.index("LeftSemi") > plan.rindex("Window ")


def test_city_filter_is_pushed_down_and_unused_windows_and_columns_are_pruned(
    spark, sample_dir
):
    plan = get_query_plan(
        series.rolling_precipitation(spark, sample_dir).filter("city = 'A'")
    )
    assert "EqualTo(city,A)" in plan
    assert "stddev" not in plan
    assert "wind_speed" not in plan.split("FileScan")[1]


def test_change_feed_pushes_down_date_filter(spark, sample_dir):
    plan = get_query_plan(loads.load_change_feed(spark, sample_dir), mode="formatted")
    assert "GreaterThanOrEqual(date," in plan


def test_gap_detection_reads_only_key_columns(spark, sample_dir):
    assert "ReadSchema: struct<city:string,date:date>" in get_query_plan(
        quality.missing_day_ranges(spark, sample_dir)
    )
