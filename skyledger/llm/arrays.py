"""Utilities for processing Arrow text batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes its input into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most `limit` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    return (slice(int(start), int(end)) for start, end in pairwise(boundaries))


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about `target_bytes` each. Texts must be non-null; an oversized text is never split."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of data in `column`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch[column], target_bytes)
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the integer column `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their `len(texts) + 1` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, with values delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges [start, end) into parallel arrays of range indices and values."""
    counts = ends - starts
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(counts))[range_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


class SpanHasher:
    """Computes 64-bit polynomial hashes for any number of spans in a single pass over a byte array."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = len(data) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
            ) * np.uint64(GOLDEN_RATIO_64)
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[ends] - prefix_sums[starts]
        hashes *= self._inverses[starts]
        return hashes
