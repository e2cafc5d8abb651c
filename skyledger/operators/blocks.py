"""Shuffle operators that pack the rows of large tables into columnar blocks.

A row of readings is about six times larger in a shuffle than in Parquet, so these operators pack rows with
the same destination into a single shuffle record. Input order never affects the result, but the savings
are greatest when the input is clustered by key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# A task can run several sorts over this many rows without spilling.
ROWS_PER_TASK = 600_000
MIN_ROWS_PER_TASK = 20_000
# Below this row count, packing is not worth the overhead.
MIN_PACKED_ROWS = 1000
CHUNK_BYTES = 64 * 1024**2
ROWS_PER_BATCH = 2**16
# Minimum average occurrences per value for dictionary encoding to save space.
MIN_REPEATS = 8

Batches = Iterator[pa.RecordBatch]


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Estimate the task count for `size` rows. Spark sizes tasks by compressed bytes, a poor proxy for sort memory."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // MIN_ROWS_PER_TASK)
    return max(math.ceil(size / ROWS_PER_TASK), parallelism, 2)


def repartition_by_key(rows: DataFrame, key: str, size: int | None = None) -> DataFrame:
    """Repartition by `key` so downstream windows, aggregations and joins on it avoid a shuffle.

    The input must have no hot keys. Each key's rows are shuffled as one array per column. Triggers a count
    unless `size` provides an upper bound on the number of rows.
    """
    size = rows.count() if size is None else size
    if size < MIN_PACKED_ROWS:
        return rows
    schema = rows.schema.toNullable()
    element_types = {
        field.name: field.dataType for field in schema if field.name != key
    }
    double_columns = [
        name for name, dtype in rows.dtypes if dtype == "double" and name != key
    ]
    element_types |= {f"_short_{name}": ShortType() for name in double_columns}
    packed_schema = StructType(
        [
            schema[key],
            *[
                StructField(name, ArrayType(dtype))
                for name, dtype in element_types.items()
            ],
        ]
    )
    return (
        rows.mapInArrow(
            partial(_collect_arrays_by_key, key=key, names=packed_schema.names),
            packed_schema,
        )
        .repartition(estimate_task_count(rows.sparkSession, size), key)
        .select(key, F.inline(F.arrays_zip(*element_types)))
        .withColumns(
            {
                name: F.coalesce(F.col(f"_short_{name}") / 100.0, name)
                for name in double_columns
            }
        )
        .select(*rows.columns)
    )


def rebalance(rows: DataFrame, label: str) -> DataFrame:
    """Apply Spark's `rebalance` hint on a low-cardinality string column, shuffling rows as small Parquet blocks."""
    blocks_df = rows.mapInArrow(
        partial(_build_label_blocks, label=label),
        "label string, turn long, block binary",
    )
    return blocks_df.hint("rebalance", "label", "turn").mapInArrow(
        _deserialize_blocks, rows.schema.toNullable()
    )


def deduplicate_by_period(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str], period: Column
) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, into balanced partitions that each hold adjacent periods or part of one.

    `period` must be a low-cardinality integer derived from the keys. Large periods are split by the first key.
    Duplicates are dropped both before and after the shuffle. The compared columns must not contain NaN.
    """
    tagged_df = rows.withColumns(
        {"_period": F.coalesce(period, F.lit(0)), "_hash": F.xxhash64(keys[0])}
    )
    period_counts = sorted(tagged_df.groupBy("_period").count().collect())
    if not period_counts:
        return rows
    periods, sizes = np.array(period_counts, np.int64).T
    num_tasks = estimate_task_count(rows.sparkSession, int(sizes.sum()))
    rule = {"keys": keys, "precedence": precedence}
    build_blocks = partial(
        _build_period_blocks, periods=periods, sizes=sizes, tasks=num_tasks, **rule
    )
    blocks_df = tagged_df.mapInArrow(
        build_blocks, "task int, block binary"
    ).repartitionById(num_tasks, F.col("task"))
    return blocks_df.mapInArrow(
        partial(_deduplicate_blocks, **rule), rows.schema.toNullable()
    )


def deduplicate_by_bucket(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str], num_buckets: int
) -> DataFrame:
    """Deduplicate like `deduplicate_by_period`, with one partition per bucket of the first key for a bucketed write."""
    rule = {"keys": keys, "precedence": precedence}
    tagged_df = rows.withColumn("_bucket", F.pmod(F.hash(keys[0]), num_buckets))
    blocks_df = tagged_df.mapInArrow(
        partial(_build_bucket_blocks, **rule), "task int, block binary"
    )
    partitioned_df = blocks_df.repartitionById(num_buckets, F.col("task"))
    return partitioned_df.mapInArrow(
        partial(_deduplicate_blocks, **rule), rows.schema.toNullable()
    )


def _collect_arrays_by_key(batches: Batches, key: str, names: Sequence[str]) -> Batches:
    for batch in _coalesce_batches(batches):
        groups = _group_indices(_dictionary_encode(batch[key]))
        order = np.concatenate(groups)
        sizes = np.array([len(group) for group in groups])
        columns = {key: batch[key].take(order[np.cumsum(sizes) - 1])}
        for name in set(batch.column_names) - {key}:
            values = batch[name].take(order)
            if pa.types.is_float64(values.type):
                columns[f"_short_{name}"], columns[name] = _encode_double_arrays(
                    values, sizes
                )
            else:
                columns[name] = _to_list_array(values, sizes)
        yield pa.record_batch({name: columns[name] for name in names})


def _encode_double_arrays(
    values: pa.Array, sizes: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Losslessly encode each group as a list of int16 hundredths and a list of fallback doubles, empty if unneeded."""
    scaled, fallback = _encode_fixed_point(values, np.int16)
    has_fallback = np.logical_or.reduceat(
        fallback.is_valid().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    )
    return _to_list_array(scaled, sizes), _to_list_array(
        fallback.filter(np.repeat(has_fallback, sizes)), sizes * has_fallback
    )


def _encode_fixed_point(values: pa.Array, kind: type) -> tuple[pa.Array, pa.Array]:
    """Split values into two arrays: integer hundredths where the round trip is bit-exact, and doubles for the rest."""
    doubles = values.to_numpy(zero_copy_only=False)
    scaled = np.rint(
        np.where(np.abs(doubles) < np.iinfo(kind).max // 100, doubles, 0) * 100
    ).astype(kind)
    is_lossless = (scaled / 100.0).view(np.int64) == doubles.view(np.int64)
    needs_fallback = ~is_lossless & values.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(scaled, mask=~is_lossless), pa.array(
        np.where(needs_fallback, doubles, 0), mask=~needs_fallback
    )


def _to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _build_label_blocks(batches: Batches, label: str) -> Batches:
    """Serialize rows into blocks by label, salted with a `turn` that increases with the label's row count.

    The salt is needed because Spark never splits a single map task's output for one key.
    """
    row_counts = Counter()
    for batch in _coalesce_batches(batches):
        for group in _group_indices(_dictionary_encode(batch[label])):
            value = batch[label][group[0]].as_py()
            salt = row_counts[value] // ROWS_PER_TASK
            row_counts[value] += len(group)
            block = _serialize_block(batch.take(group))
            yield pa.record_batch(
                {
                    "label": pa.array([value], pa.string()),
                    "turn": [salt],
                    "block": block,
                }
            )


def _build_period_blocks(
    batches: Batches,
    periods: np.ndarray,
    sizes: np.ndarray,
    tasks: int,
    **rule: Sequence,
) -> Batches:
    """Deduplicate each batch and serialize it into one block per target task.

    Periods occupy consecutive ranges, each row is hashed to a position within its period's range, and the
    combined range is split evenly across tasks.
    """
    offsets = np.cumsum(sizes) - sizes
    rows_per_task = -(-sizes.sum() // tasks)
    for batch in _coalesce_batches(batches):
        row_indices = _argmax_per_key(batch, **rule)
        period_indices = np.searchsorted(
            periods, batch["_period"].to_numpy()[row_indices]
        )
        task_ids = (
            offsets[period_indices]
            + batch["_hash"].to_numpy()[row_indices] % sizes[period_indices]
        ) // rows_per_task
        yield from _build_task_blocks(
            batch.drop_columns(["_period", "_hash"]), row_indices, task_ids
        )


def _build_bucket_blocks(batches: Batches, **rule: Sequence) -> Batches:
    for batch in _coalesce_batches(batches):
        row_indices = _argmax_per_key(batch, **rule)
        yield from _build_task_blocks(
            batch.drop_columns(["_bucket"]),
            row_indices,
            batch["_bucket"].to_numpy()[row_indices],
        )


def _build_task_blocks(
    rows: pa.RecordBatch, kept: np.ndarray, task: np.ndarray
) -> Batches:
    for group in _group_indices(task):
        yield pa.record_batch(
            {
                "task": task[group[:1]].astype(np.int32),
                "block": _serialize_block(rows.take(kept[group])),
            }
        )


def _deduplicate_blocks(batches: Batches, **rule: Sequence) -> Batches:
    for batch in _coalesce_batches(_deserialize_blocks(batches), math.inf):
        row_indices = _argmax_per_key(batch, **rule)
        for start in range(0, len(row_indices), ROWS_PER_BATCH):
            yield batch.take(row_indices[start : start + ROWS_PER_BATCH])


def _argmax_per_key(
    rows: pa.RecordBatch, keys: Sequence[str], precedence: Sequence[str]
) -> np.ndarray:
    """Return the index of each key's highest-precedence row, in key order. Arrow sorts nulls last in both directions."""
    sort_keys = [(name, "ascending") for name in keys] + [
        (name, "descending") for name in precedence
    ]
    order = pc.sort_indices(rows, sort_keys=sort_keys).to_numpy()
    return order[
        np.any(
            [
                np.diff(_dictionary_encode(rows[name])[order], prepend=-1)
                for name in keys
            ],
            axis=0,
        )
    ]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _group_indices(codes: np.ndarray) -> list[np.ndarray]:
    """Group row indices by code, preserving input order within each group."""
    order = np.argsort(codes, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)


def _coalesce_batches(batches: Batches, max_bytes: float = CHUNK_BYTES) -> Batches:
    """Concatenate consecutive batches into batches of roughly `max_bytes`."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        (combined,) = pa.Table.from_batches(buffer).combine_chunks().to_batches()
        buffer.clear()
        return combined

    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def _serialize_block(rows: pa.RecordBatch) -> pa.Array:
    """Serialize a batch as a zstd-compressed Parquet block.

    Blocks shrink as the task count grows, so per-block overhead from dictionaries and the footer must stay low.
    """
    columns = {}
    for name, values in zip(rows.column_names, rows.columns):
        if pa.types.is_float64(values.type):
            columns[f"_short_{name}"], values = _encode_fixed_point(values, np.int32)
            if values.null_count == len(values):
                continue
        columns[name] = values
    encodings = {
        name: encoding
        for name, values in columns.items()
        if (encoding := _choose_parquet_encoding(values))
    }
    options = {
        "column_encoding": encodings,
        "use_dictionary": [name for name in columns if name not in encodings],
    }
    parquet_buffer = pa.BufferOutputStream()
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        parquet_buffer,
        compression="none",
        write_statistics=False,
        store_schema=False,
        **options,
    )
    with pa.CompressedOutputStream(sink, "zstd") as compressed:
        compressed.write(parquet_buffer.getvalue())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _choose_parquet_encoding(values: pa.Array) -> str | None:
    """Return the Parquet encoding for a column, or None to use dictionary encoding."""
    if pa.types.is_date32(values.type):
        return "DELTA_BINARY_PACKED"
    is_string = pa.types.is_string(values.type)
    if (is_string or pa.types.is_integer(values.type)) and len(
        values.unique()
    ) * MIN_REPEATS > len(values):
        return "DELTA_BYTE_ARRAY" if is_string else "BYTE_STREAM_SPLIT"
    return None


def _deserialize_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch["block"]:
            parquet_bytes = pa.CompressedInputStream(
                pa.BufferReader(block.as_buffer()), "zstd"
            ).read()
            yield from map(
                _restore_doubles,
                pq.ParquetFile(pa.BufferReader(parquet_bytes))
                .read(use_threads=False)
                .to_batches(),
            )


def _restore_doubles(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = {}
    for name, values in zip(rows.column_names, rows.columns):
        if name.startswith("_short_"):
            columns[name.removeprefix("_short_")] = pc.divide(
                values.cast(pa.float64()), 100.0
            )
        else:
            columns[name] = (
                pc.coalesce(columns[name], values) if name in columns else values
            )
    return pa.record_batch(columns)
