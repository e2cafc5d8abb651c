"""Verify that the row comparison helper used by most tests detects mismatches."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1.0], [1.0001]),
        ([1.0, None], [1.0, math.nan]),
        (list("aab"), list("abb")),
        ([1], [1, 1]),
        ([""], [None]),
    ],
)
def test_assert_same_rows_raises_on_mismatch(one, other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": one}), pa.table({"x": other}))
