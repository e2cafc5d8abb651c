"""Test recurrences and model fits against pure Python and NumPy reference implementations."""

from __future__ import annotations

import math
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest

from skyledger.queries import climate
from tests.support import make_raw_row, collect_sorted_values, write_inputs


def round_half_up(value):
    return float(
        Decimal(value)
        .quantize(Decimal("1e-9"), ROUND_HALF_UP)
        .quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def create_expected_table(result_df, rows):
    return pa.Table.from_pylist(
        [dict(zip(result_df.columns, row, strict=True)) for row in rows]
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "97")
    yield
    spark.conf.unset(config_key)


def test_clipping_has_no_iteration_limit_and_keeps_boundary_values(spark, tmp_path):
    temps_by_city = {
        "ladder": [0.0] * 16 + [10.0**n for n in range(15)],
        "bound": [0.0] * 17 + [0.7, -0.7],
    }
    rows = [
        make_raw_row(city, day_number, temp_mean_c=temp)
        for city, temps in temps_by_city.items()
        for day_number, temp in enumerate(temps, 1)
    ]
    normals_df = climate.clipped_temperature_normals(
        spark, write_inputs(tmp_path, weather_daily=rows)
    )
    assert collect_sorted_values(normals_df, "city", "dropped_days", "rounds") == [
        ("bound", 0, 0),
        ("ladder", 15, 15),
    ]
