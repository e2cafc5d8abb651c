"""Hamming-distance search over 64-bit fingerprints using pigeonhole bucketing and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import chunk_by_size, expand_ranges, align_batches_by_key
from skyledger.llm.lookup import salted_join
from skyledger.operators.components import label_components
from skyledger.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

BITS = LANES = 64
BUCKET_ROWS = 8192
BLOCKS_PER_CHUNK = 2**14
PRUNE_INTERVAL_PLANES = 8
ALL_LANES_MASK = np.uint64(2**LANES - 1)


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect distinct `fingerprint` values within Hamming distance `radius`.

    Two fingerprints within the radius agree on at least one of `radius` + 1 disjoint bit bands, so they
    share a bucket. Buckets larger than `bucket_rows` are split recursively on the remaining free bits,
    which keeps the connected components exact. Each task emits a spanning forest rather than all pairs.
    """
    if not 0 <= radius < 16 or bucket_rows < 2**radius:
        raise ValueError(
            "The radius must be 0 to 15, and a bucket must hold 2 ** radius rows."
        )
    split = partial(_split_buckets, parts=radius + 1)
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("fixed")
    )
    finalized_dfs = []
    while True:
        bucketed_df = pending_df.mapInArrow(split, "fingerprint long, fixed long")
        # Deduplicate because different splits can produce the same bucket once few free bits remain.
        bucketed_df = materialize(
            bucketed_df.distinct() if finalized_dfs else bucketed_df, "buckets"
        )
        bucketed_df = bucketed_df.withColumn(
            "bucket", F.expr("xxhash64(fixed, fingerprint & fixed)")
        )
        oversized_df = materialize(
            bucketed_df.groupBy("bucket").count().filter(F.col("count") > bucket_rows),
            "crowded",
        )
        if oversized_df.isEmpty():
            break
        joined_df = salted_join(
            bucketed_df, oversized_df, "bucket", ["fingerprint"], "left"
        )
        finalized_dfs.append(joined_df.filter("count IS NULL").drop("count"))
        pending_df = joined_df.filter("count IS NOT NULL").select(
            "fingerprint", "fixed"
        )
    return (
        reduce(DataFrame.unionByName, finalized_dfs, bucketed_df)
        .select("bucket", "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(partial(_build_bucket_edges, radius=radius), "a long, b long")
    )


def find_pairs_within_radius(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield arrays of the index pairs i < j < `ends[i]` whose values are within Hamming distance `radius`."""
    planes = to_bit_planes(values)
    queries = np.flatnonzero(ends > np.arange(1, len(values) + 1))
    first_blocks = (queries + 1) // LANES
    end_blocks = (ends[queries] - 1) // LANES + 1
    for chunk in chunk_by_size(end_blocks - first_blocks, BLOCKS_PER_CHUNK):
        range_indices, blocks = expand_ranges(first_blocks[chunk], end_blocks[chunk])
        query_ids = queries[chunk][range_indices]
        in_bucket = _lane_mask_from(query_ids + 1 - blocks * LANES) & ~_lane_mask_from(
            ends[query_ids] - blocks * LANES
        )
        matched, lane_masks = _filter_within_radius(
            planes, values[query_ids], blocks, in_bucket, radius
        )
        rows, lanes = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, LANES
            )
        )
        yield np.column_stack(
            [query_ids[matched][rows], blocks[matched][rows] * LANES + lanes]
        )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: bit l of `planes[p, b]` is bit p of `values[64 * b + l]`."""
    padded = np.pad(values, (0, -len(values) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's `active_lanes`. Return the indices and lane masks of those with matches.

    A block's 64 distances are accumulated in bit-sliced counters, one word per binary digit. The counters
    are biased to overflow just past the radius, and a block is pruned once all its lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(blocks), ALL_LANES_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    candidates = np.arange(len(blocks))
    for plane in range(0, BITS, 2):
        a, b = (
            planes[bit][blocks] ^ _broadcast_bit(queries, bit)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes at once; its carry ripples through the higher digits.
        partial_sum = a ^ b
        carry, counters[0] = (a & b) | (
            partial_sum & counters[0]
        ), partial_sum ^ counters[0]
        for digit in range(1, n_digits):
            carry, counters[digit] = carry & counters[digit], carry ^ counters[digit]
        active_lanes = active_lanes & ~carry
        if (plane + 2) % PRUNE_INTERVAL_PLANES == 0:
            active_indices = np.flatnonzero(active_lanes)
            state = candidates, queries, blocks, active_lanes, *counters
            candidates, queries, blocks, active_lanes, *counters = (
                array[active_indices] for array in state
            )
    return candidates, active_lanes


def _broadcast_bit(values: np.ndarray, bit: int) -> np.ndarray:
    return (-(values >> bit & 1)).view(np.uint64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        ALL_LANES_MASK << np.clip(first_lane, 0, LANES - 1).astype(np.uint64),
        0,
    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Emit `parts` copies of each row, each with a different band of its free bits added to the `fixed` mask."""
    for batch in filter(len, batches):
        masks, mask_indices = np.unique(batch["fixed"].to_numpy(), return_inverse=True)
        free_bits = [
            [1 << bit for bit in range(BITS) if not mask >> bit & 1]
            for mask in masks.tolist()
        ]
        for part in range(parts):
            band_masks = np.array(
                [sum(bits[part::parts]) for bits in free_bits], np.uint64
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"],
                    "fixed": (masks | band_masks)[mask_indices],
                }
            )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for pairs in find_pairs_within_radius(
            values, np.searchsorted(buckets, buckets, "right"), radius
        ):
            roots = label_components(roots[pairs], len(values))[roots]
        is_non_root = values != values[roots]
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots][is_non_root]}
        )
