"""Helpers for building test inputs, running DuckDB SQL and comparing results."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.queries.statements import statement
from skyledger.schemas import API_VARIABLE_COLUMNS
from skyledger.sources.inputs import INPUT_SCHEMAS

# Matches joins without a join key, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"


def make_date(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 1 May 2026."""
    return date(2026, 4, 30) + timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 0) -> datetime:
    return datetime(2026, 4, 30, tzinfo=UTC) + timedelta(days=day_number, hours=hours)


def make_raw_row(city: str, day_number: int, **overrides) -> dict:
    coordinates = {"latitude": Decimal(10), "longitude": Decimal(20)}
    return {
        "city": city,
        "date": make_date(day_number),
        "is_forecast": False,
        **coordinates,
        **overrides,
    }


def make_record(run_id: str, city: str, day_number: int, **overrides) -> dict:
    return (
        make_raw_row(
            city,
            day_number,
            run_id=run_id,
            latitude=10.0,
            longitude=20.0,
            fetched_at=make_timestamp(70),
        )
        | overrides
    )


def make_run_row(
    run_id: str, day_number: int, stage: str = "transformed", **overrides
) -> dict:
    return {
        "run_id": run_id,
        "run_type": "manual",
        "started_at": make_timestamp(day_number),
        "stage": stage,
        **overrides,
    }


def make_payload(days: list[int], value: float | None = 1.0, **overrides) -> dict:
    daily_values = {variable: [value] * len(days) for variable in API_VARIABLE_COLUMNS}
    return {
        "daily": {
            "time": [make_date(day_number).isoformat() for day_number in days],
            **daily_values,
        },
        **overrides,
    }


def make_response(
    response_id: int, run_id: str, city: str, body: dict | str | None, **overrides
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"attempt": 1, "fetched_at": make_timestamp(70), "status": 200}
    return {
        "response_id": response_id,
        "run_id": run_id,
        "city": city,
        "body": body_text,
        **defaults,
        **overrides,
    }


def make_entry(
    entry_id: int,
    city: str | None,
    latitude: str | None = "10",
    longitude: str | None = "20",
    **overrides,
) -> dict:
    return {
        "entry_id": entry_id,
        "city": city,
        "latitude": latitude,
        "longitude": longitude,
        **overrides,
    }


def create_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`, optionally overriding or adding tables."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - table_overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in table_overrides.items():
            connection.from_arrow(table).create(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: str, name: str, **table_overrides: pa.Table) -> pa.Table:
    """Run one of the library's DuckDB statements by name and return the result."""
    return run_sql(data_dir, statement(name), **table_overrides)


def collect_sorted_values(df: DataFrame, *names: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several, with timestamps in UTC."""
    rows = [
        tuple(row.values())
        for row in df.select(*names).orderBy(*names).toArrow().to_pylist()
    ]
    return [values[0] for values in rows] if len(names) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    expected = expected.select(actual.column_names).cast(actual.schema)
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        is_equal = (
            np.isclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            if name in float_columns
            else actual_values == expected_values
        )
        actual_is_null = actual[name].is_null().to_numpy()
        expected_is_null = expected[name].is_null().to_numpy()
        mismatch_indices = np.flatnonzero(
            np.where(
                actual_is_null | expected_is_null,
                actual_is_null != expected_is_null,
                ~is_equal,
            )
        )
        first_mismatch = [
            table.take(mismatch_indices[:1]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatch_indices
        ), f"{name} differs in {len(mismatch_indices)} rows: {first_mismatch[0]} instead of {first_mismatch[1]}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def assert_scalable(*plans: str) -> None:
    for plan in plans:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan), plan


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }
