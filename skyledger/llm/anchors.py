"""Minimizer anchors for fixed-length windows. An anchor is a window's minimum n-gram hash, so equal windows share it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    SpanHasher,
    split_batches_by_size,
    chunk_by_size,
    expand_ranges,
    flatten_to_bytes,
    run_start_mask,
)
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 4096
CHUNK_BYTES = 2**16
BYTES_PER_BATCH = 2**22


def anchor_segments(
    batches: Iterator[pa.RecordBatch], window: int, slack: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split (`id_key`, `text_key`, `start`, `bytes`) rows into segments of consecutive windows sharing an `anchor`.

    The hashed n-grams are `window - slack` bytes long. Every window belongs to exactly one segment, which
    spans from the `start` of its first window to the `end` of its last and never mixes windows from
    different blocks. `recurs` flags anchors that repeat within the segment, as in periodic text.
    """
    hasher = SpanHasher()
    for batch in split_batches_by_size(
        batches, "bytes", CHUNK_BYTES if with_bytes else BYTES_PER_BATCH
    ):
        data, offsets = flatten_to_bytes(batch["bytes"])
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        if not window_counts.any():
            continue
        row_idx, block_idx = expand_ranges(
            np.zeros_like(window_counts), -(-window_counts // BLOCK_BYTES)
        )
        block_starts = offsets[row_idx] + block_idx * BLOCK_BYTES
        block_ends = np.minimum(
            block_starts + BLOCK_BYTES, (offsets[:-1] + window_counts)[row_idx]
        )
        chunks = chunk_by_size(np.diff(block_starts, append=len(data)), CHUNK_BYTES)
        segments = [
            _compute_segments(
                data, block_starts[chunk], block_ends[chunk], window, slack, hasher
            )
            for chunk in chunks
        ]
        segment_starts, segment_ends, anchors, recurs = map(
            np.concatenate, zip(*segments)
        )
        row_idx = np.searchsorted(offsets, segment_starts, "right") - 1
        shift = batch["start"].to_numpy()[row_idx] - offsets[row_idx]
        columns = {name: batch[name].take(row_idx) for name in ("id_key", "text_key")}
        columns |= {
            "start": segment_starts + shift,
            "end": segment_ends + shift,
            "anchor": anchors.view(np.int64),
            "recurs": recurs,
        }
        if with_bytes:
            columns["bytes"] = pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(segment_starts, segment_ends)
                ],
                pa.binary(),
            )
        yield pa.record_batch(columns)


def _compute_segments(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
    slack: int,
    hasher: SpanHasher,
) -> tuple[np.ndarray, ...]:
    """Compute the segments for windows that begin in the half-open ranges [starts[i], ends[i])."""
    base_offset = starts[0]
    ngram_size = window - slack
    data = data[base_offset : ends[-1] + window - 1]
    starts = starts - base_offset
    ends = ends - base_offset
    min_hashes = hashes = hasher(
        data, slice(0, len(data) - ngram_size + 1), slice(ngram_size, None)
    )
    ngrams_covered = 1
    while ngrams_covered <= slack:
        step = min(ngrams_covered, slack + 1 - ngrams_covered)
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        ngrams_covered = ngrams_covered + step
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    # If the anchor is unchanged after its n-gram slides out of the window, it must occur a second time.
    outgoing_idx = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
    recurs = np.zeros(len(boundaries), bool)
    recurs[
        np.searchsorted(
            boundaries, outgoing_idx[~is_boundary[outgoing_idx + 1]], "right"
        )
        - 1
    ] = True
    valid_idx = np.flatnonzero(
        boundaries < ends[np.searchsorted(starts, boundaries, "right") - 1]
    )
    return (
        base_offset + boundaries[valid_idx],
        base_offset + boundaries[valid_idx + 1] + window - 1,
        min_hashes[boundaries[valid_idx]],
        recurs[valid_idx],
    )
