"""Streaming results match batch results regardless of row order, micro-batch boundaries, duplicates or crashes."""

from __future__ import annotations

import shutil
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from skyledger.schemas import INT, LONG, RAW_SCHEMA, RESPONSES_SCHEMA, schema
from skyledger.sources import changes
from skyledger.sources.inputs import stream_files
from skyledger.streaming import records, responses, windows
from tests.support import (
    create_arrow_table,
    make_date,
    make_timestamp,
    make_raw_row,
    make_response,
    collect_sorted_values,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, warehouse, inbox):
    """Return a helper that writes rows to the inbox as one Parquet file and runs a streaming query to completion."""
    file_ids = count()

    def write_and_process(start_query, rows, input_schema=RAW_SCHEMA, **settings):
        pq.write_table(
            create_arrow_table(input_schema, rows), inbox / f"{next(file_ids)}.parquet"
        )
        start_query(
            stream_files(spark, str(inbox), input_schema), warehouse, **settings
        ).awaitTermination()

    return write_and_process


def test_appends_are_idempotent_and_compact_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(changes, "MAX_FOLDERS", 3)
    table = warehouse.table("log", spark.range(1).schema)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        changes.append_idempotent(table, spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert [len(folders) for folders in table.version().folders.values()] == [2]


def test_change_log_compaction_preserves_state_before_last_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_FOLDERS", 3)
    change_log = warehouse.change_log(
        "log", schema(id=LONG, value=INT), ["id"], partitioning=None
    )
    for batch_id in range(4):
        change_log.put(
            spark.range(1).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    assert collect_sorted_values(change_log.table.read(), "value") == [2, 3]
    assert (
        collect_sorted_values(change_log.read(before=3), "value"),
        collect_sorted_values(warehouse.read("log"), "value"),
    ) == ([2], [3])


def test_dates_outside_series_extend_calendar_and_backfill_rolling_metrics(
    warehouse, deliver
):
    table = windows.rolling_table(warehouse)
    deliver(windows.follow_rolling_metrics, [make_raw_row("A", 1, temp_mean_c=10)])
    assert collect_sorted_values(table.read(), "temp_mean_ma_7d_c") == [None]

    deliver(windows.follow_rolling_metrics, [make_raw_row("A", -59)])
    previous_version = table.table.version()
    deliver(windows.follow_rolling_metrics, [make_raw_row("A", 40)])
    assert table.table.version().changed_since(previous_version.folders) == {
        "2026-05",
        "2026-06",
    }
    assert collect_sorted_values(table.read(), "date") == [
        make_date(day) for day in range(-59, 41)
    ]
    assert collect_sorted_values(
        table.read().filter("temp_mean_ma_7d_c = 10"), "date"
    ) == [make_date(day) for day in range(1, 8)]


def test_alert_is_recomputed_when_its_day_or_oldest_baseline_day_changes(
    warehouse, deliver, stop_before_commit
):
    baseline_rows = [
        make_raw_row("A", day, temp_mean_c=day % 2) for day in range(5, 35)
    ]
    deliver(
        windows.follow_anomaly_alerts,
        [*baseline_rows, make_raw_row("A", 35, temp_mean_c=9)],
    )
    assert collect_sorted_values(warehouse.read("anomaly_alerts"), "date", "kind") == [
        (make_date(35), "warm")
    ]
    with stop_before_commit(3):
        deliver(
            windows.follow_anomaly_alerts,
            [make_raw_row("A", 35, temp_mean_c=10, loaded_at=make_timestamp(39))],
        )
    deliver(
        windows.follow_anomaly_alerts,
        [make_raw_row("A", 5, temp_mean_c=60, loaded_at=make_timestamp(40))],
    )
    assert warehouse.read("anomaly_alerts").isEmpty()
    expected_events = [(0, "raised", 8.5), (1, "updated", 9.5), (2, "withdrawn", 9.5)]
    assert (
        collect_sorted_values(
            warehouse.read("alert_events"), "batch_id", "event", "temp_anomaly_c"
        )
        == expected_events
    )


def test_late_responses_are_counted_once_in_their_event_time_window(warehouse, deliver):
    for batch in ([(1, 10)], [(2, 20)], [(1, 10), (3, 10)]):
        response_rows = [
            make_response(response_id, "r", "A", "", fetched_at=make_timestamp(day))
            for response_id, day in batch
        ]
        deliver(responses.follow_fetch_health, response_rows, RESPONSES_SCHEMA)
    assert collect_sorted_values(
        warehouse.read("fetch_health"), "window_start", "calls"
    ) == [(make_timestamp(10), 2), (make_timestamp(20), 1)]
