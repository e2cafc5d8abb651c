"""Exponential smoothing, a recurrence that cannot be expressed with window functions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from skyledger.operators.series import DailySeries
from skyledger.session import register_module_by_value

register_module_by_value(__name__)


def with_exponential_smoothing(
    df: DataFrame, series: DailySeries, measure: str, weight: float, name: str
) -> DataFrame:
    """Add an exponentially weighted moving average with smoothing factor `weight`, seeded with each series' first value.

    Nulls leave the average unchanged. Sorted rows are streamed in Arrow batches that can span many
    series, and only the last smoothed value is carried over to the next batch.
    """
    sorted_df = df.repartition(*series.keys).sortWithinPartitions(
        *series.keys, series.date
    )
    output_schema = StructType([*df.schema, StructField(name, DoubleType())])
    return sorted_df.mapInArrow(
        partial(_smooth_batches, list(series.keys), measure, weight, name),
        output_schema,
    )


def _smooth_batches(
    keys: list[str],
    measure: str,
    weight: float,
    name: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state_row = None
    for batch in batches:
        pdf = pd.concat(
            [state_row, batch.select([*keys, measure]).to_pandas()], ignore_index=True
        )
        by_series = pdf.groupby(keys, sort=False, dropna=False)[measure]
        smoothed = (
            by_series.ewm(alpha=weight, adjust=False, ignore_na=True).mean().to_numpy()
        )
        state_row = pdf.tail(1).assign(**{measure: smoothed[-1]})
        yield batch.append_column(
            name, pa.array(smoothed[-batch.num_rows :], from_pandas=True)
        )
