"""Tests for staging, daily metrics and the summary, with hand-calculated expected values."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from skyledger.functions.values import round2
from skyledger.plans.metrics import compute_calendar_metrics, compute_reported_metrics
from skyledger.plans.staging import get_latest_rows, stage
from skyledger.queries.inputs import read_staged_days
from skyledger.schemas import RAW_SCHEMA
from tests.support import (
    assert_same_rows,
    make_date,
    create_df,
    make_timestamp,
    make_raw_row,
    collect_sorted_values,
)


def compute_metrics(spark, rows, **settings):
    return compute_calendar_metrics(
        stage(create_df(spark, RAW_SCHEMA, rows)), **settings
    )


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_values(df, "date", column)]


@pytest.fixture
def ramp(spark):
    """Return metrics for 35 days warming by 1 C per day, with 2 mm every fifth day. The last three are forecasts."""

    def make_readings(day):
        temperatures = {
            "temp_mean_c": day,
            "temp_min_c": day - 5,
            "temp_max_c": day + 5,
        }
        return temperatures | {
            "precipitation_mm": 0 if day % 5 else 2,
            "is_forecast": day > 32,
        }

    return compute_metrics(
        spark, [make_raw_row("A", day, **make_readings(day)) for day in range(1, 36)]
    )


def test_rolling_metrics_are_null_until_series_spans_full_window(ramp):
    expected = {
        "temp_mean_ma_7d_c": [None, 4.0, 27.0, 28.0, 31.0],
        "temp_mean_ma_30d_c": [None, None, 15.5, 16.5, 19.5],
        "temp_baseline_30d_c": [None, None, None, 15.5, 18.5],
        "temp_anomaly_c": [None, None, None, 15.5, 15.5],
        "temp_anomaly_zscore": [None, None, None, 1.76, 1.76],
        "precip_rolling_7d_mm": [None, 2.0, 4.0, 4.0, 2.0],
        "precip_rolling_30d_mm": [None, None, 12.0, 12.0, 12.0],
        "wet_days_30d": [None, None, 6, 6, 6],
        "dry_spell_length_days": [1, 2, 0, 1, 4],
    }
    rows = ramp.orderBy("date").collect()
    assert {
        column: [rows[day - 1][column] for day in (6, 7, 30, 31, 34)]
        for column in expected
    } == expected


def test_dry_spell_skips_unknown_and_missing_days_without_resetting(spark):
    precip_by_day = {1: 0, 2: 0.9, 3: 1.0, 4: 0, 5: math.nan, 7: 0.2, 8: 5}
    metrics_df = compute_metrics(
        spark,
        [
            make_raw_row("A", day, precipitation_mm=mm)
            for day, mm in precip_by_day.items()
        ],
    )
    assert collect_values_by_date(metrics_df, "dry_spell_length_days") == [
        1,
        2,
        0,
        1,
        None,
        None,
        2,
        0,
    ]


def test_wet_day_threshold_is_configurable(spark):
    raw_df = create_df(
        spark,
        RAW_SCHEMA,
        [
            make_raw_row("A", 1, precipitation_mm=2.4),
            make_raw_row("A", 2, precipitation_mm=2.5),
        ],
    )
    assert collect_values_by_date(stage(raw_df, wet_day_mm=2.5), "is_wet_day") == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("values", "needed", "mean"), [(20, 20, 5.0), (19, 20, None), (19, 19, 5.0)]
)
def test_30_day_mean_requires_min_values(spark, values, needed, mean):
    rows = [
        make_raw_row("A", day, temp_mean_c=5 if day <= values else None)
        for day in range(1, 31)
    ]
    assert (
        collect_values_by_date(
            compute_metrics(spark, rows, min_values=needed), "temp_mean_ma_30d_c"
        )[-1]
        == mean
    )


def test_zero_variance_baseline_gives_anomaly_with_null_zscore(spark):
    metrics_df = compute_metrics(
        spark,
        [
            make_raw_row("A", day, temp_mean_c=10.1 if day <= 30 else 13.1)
            for day in range(1, 32)
        ],
    )
    assert collect_sorted_values(
        metrics_df, "date", "temp_anomaly_c", "temp_anomaly_zscore"
    )[-1] == (make_date(31), 3.0, None)


def test_extreme_value_causes_no_precision_loss_in_later_windows(spark):
    metrics_df = compute_metrics(
        spark,
        [
            make_raw_row("A", day, temp_mean_c=1e30 if day == 1 else 0.1)
            for day in range(1, 32)
        ],
    )
    assert collect_sorted_values(
        metrics_df, "date", "temp_mean_ma_7d_c", "temp_mean_ma_30d_c"
    )[-1] == (make_date(31), 0.1, 0.1)


def test_changed_city_coordinates_resolve_to_max_latitude_and_longitude(spark):
    rows = [
        make_raw_row("A", 1, longitude=Decimal(30)),
        make_raw_row("A", 3, latitude=Decimal(20), longitude=Decimal(25)),
    ]
    assert (
        collect_sorted_values(compute_metrics(spark, rows), "latitude", "longitude")
        == [(20, 30)] * 3
    )


def test_series_has_no_length_limit(spark):
    assert (
        compute_metrics(
            spark, [make_raw_row("A", -39_999), make_raw_row("A", 0)]
        ).count()
        == 40_000
    )


def test_deduplication_keeps_latest_row_including_nulls(spark):
    older_row = make_raw_row(
        "A", 1, temp_max_c=9, temp_min_c=1, loaded_at=make_timestamp(1)
    )
    rows = [
        older_row,
        older_row | {"loaded_at": None},
        make_raw_row("A", 1, temp_max_c=5, loaded_at=make_timestamp(2)),
    ]
    assert collect_sorted_values(
        get_latest_rows(create_df(spark, RAW_SCHEMA, rows)), "temp_max_c", "temp_min_c"
    ) == [(5.0, None)]


def test_metrics_match_with_and_without_gap_filling(spark, awkward_dir):
    staged_df = read_staged_days(spark, awkward_dir)
    assert_same_rows(
        compute_reported_metrics(staged_df),
        compute_calendar_metrics(staged_df).filter("NOT is_missing_day"),
    )


def test_round2_matches_decimal_arithmetic(spark):
    def round_with_decimal(value):
        quantized = Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        return float(quantized.quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0

    rng = Random(0)
    midpoints = [number / 1000 for number in range(-100_005, 100_000, 370)]
    values = [
        midpoint + noise
        for midpoint in midpoints
        for noise in (0, 1e-13, -1e-13, 4e-10, -4e-10, 6e-10, -6e-10)
    ]
    values += [
        -0.001,
        1.005,
        99_999.995,
        *[rng.uniform(-1e4, 1e4) for _ in range(2000)],
    ]
    rounded = (
        spark.createDataFrame([(value,) for value in values], "x double")
        .select(round2("x"))
        .collect()
    )
    assert [repr(row[0]) for row in rounded] == [
        repr(round_with_decimal(value)) for value in values
    ]


def test_large_values_round_half_away_from_zero_or_stay_unchanged(spark):
    expected = {
        12345678.125: 12345678.13,
        -12345678.125: -12345678.13,
        1e307: 1e307,
        -1.7e308: -1.7e308,
    }
    df = spark.createDataFrame([(value,) for value in expected], "x double")
    assert dict(df.select("x", round2("x")).collect()) == expected
