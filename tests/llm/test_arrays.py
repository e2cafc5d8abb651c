from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import (
    SpanHasher,
    chunk_by_size,
    flatten_to_bytes,
    align_batches_by_key,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunks_cover_input_and_exceed_limit_by_at_most_one_item(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_aligned_batches_do_not_split_key_groups(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert sum(aligned, []) == keys
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))


def test_flatten_to_bytes_respects_slice_offset():
    data, offsets = flatten_to_bytes(pa.array(["skip", "é", "", "ab"])[1:])
    assert (data.tobytes().decode(), offsets.tolist()) == ("éab", [0, 2, 2, 4])


def test_span_hash_is_position_independent():
    starts = np.array([0, 4, 8])
    first, second, other = SpanHasher()(
        np.frombuffer(b"abc-abc-abd", np.uint8), starts, starts + 3
    )
    assert first == second != other
