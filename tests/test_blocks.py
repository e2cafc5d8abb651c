"""Tests that shuffling rows as serialized blocks preserves the data and bounds task size."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import blocks
from skyledger.plans.staging import get_latest_rows_by_month, get_latest_rows
from skyledger.schemas import RAW_SCHEMA
from skyledger.session import using_settings
from tests.support import (
    assert_same_rows,
    create_df,
    make_timestamp,
    get_query_plan,
    make_raw_row,
)

EDGE_CASE_DOUBLES = [
    None,
    0.0,
    0.1,
    -12.34,
    1 / 3,
    326.99,
    327.68,
    1e300,
    5e-324,
    math.nan,
    math.inf,
    -math.inf,
]


@pytest.fixture
def odd_rows(monkeypatch) -> list[dict]:
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 500)
    choice = random.Random(0).choice
    cities = [None, "", "é", *map(str, range(30))]
    return [
        make_raw_row(
            choice(cities),
            choice(range(20, 50)),
            temp_max_c=choice(EDGE_CASE_DOUBLES),
            loaded_at=choice([None, make_timestamp(1)]),
        )
        for _ in range(2000)
    ] + [make_raw_row("0", 1, date=None)] * 2


def test_repartition_by_key_is_lossless_and_avoids_extra_shuffle(spark, odd_rows):
    raw_df = create_df(
        spark, RAW_SCHEMA, [*odd_rows, make_raw_row("0", 1, temp_max_c=-0.0)]
    )
    repartitioned_df = blocks.repartition_by_key(raw_df, "city")
    assert Counter(map(repr, repartitioned_df.collect())) == Counter(
        map(repr, raw_df.collect())
    )
    assert repartitioned_df.rdd.getNumPartitions() == 5
    assert (
        get_query_plan(
            repartitioned_df.select(F.max("date").over(Window.partitionBy("city")))
        ).count("Exchange")
        == 1
    )


def test_latest_rows_by_month_matches_latest_rows(spark, odd_rows):
    raw_df = create_df(spark, RAW_SCHEMA, odd_rows).repartition(3)
    assert_same_rows(get_latest_rows_by_month(raw_df), get_latest_rows(raw_df))


def test_restores_session_config_after_exception(spark):
    original_conf = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with pytest.raises(InterruptedError), using_settings(spark, settings):
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_small_block_round_trips_losslessly_at_about_two_bytes_per_reading():
    randrange = random.Random(0).randrange
    readings = {
        f"reading_{n}": [randrange(-2000, 4000) / 100 for _ in range(520)]
        for n in range(10)
    }
    batch = pa.record_batch(
        {
            "odd": [*EDGE_CASE_DOUBLES, -0.0] * 40,
            **readings,
            "unknown": pa.nulls(520, pa.float64()),
        }
    )
    block = blocks._serialize_block(batch)
    (deserialized,) = blocks._deserialize_blocks([pa.record_batch({"block": block})])
    assert deserialized.schema == batch.schema
    assert repr(deserialized.to_pydict()) == repr(batch.to_pydict())
    assert block.nbytes < 2.5 * 10 * 520
