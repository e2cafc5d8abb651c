"""Run-length Burrows-Wheeler index over a shard of passages, based on the r-index of Gagie, Navarro and Prezza (2018)."""

from __future__ import annotations

import numpy as np

from skyledger.llm.arrays import run_start_mask
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

END_MARKER = 256


class RunLengthIndex:
    """A run-length encoded BWT (`letters`, `lengths`) with suffix array samples at each run's `first` and `last` row.

    Each passage is followed by a unique end marker, so matches never cross passages. Positions include
    these markers: passage i begins at `starts[i]`. The full suffix array is discarded after sampling.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.starts = offsets + np.arange(len(offsets))
        self._text = np.append(np.insert(data, offsets[1:], 0), np.zeros(8, np.uint8))
        symbols = self._text[:-8].astype(np.int32)
        symbols[self.starts[1:] - 1] = END_MARKER + np.arange(len(offsets) - 1)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        self.letters = np.minimum(bwt[run_starts], END_MARKER)
        self.lengths = np.diff(run_starts, append=len(symbols))
        self.first, self.last = (
            suffix_array[run_starts],
            suffix_array[run_starts + self.lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring that starts both there and elsewhere.

        Within a run, adjacent suffixes are preceded by the same symbol, so their match is one byte shorter
        than that of the previous position. Only the sampled suffixes on either side of a run boundary can start
        a new match. These are compared directly, and match ends are propagated with a running maximum.
        """
        prev_suffixes = self.last[:-1]
        next_suffixes = self.first[1:]
        lcp = self._common_prefix(prev_suffixes, next_suffixes)
        positions = np.arange(self.starts[-1])
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_ends) - positions

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and end of the bytes covered by each run of repeated `min_length`-byte windows."""
        bounds = np.flatnonzero(
            np.diff(self.matching_statistics() >= min_length, prepend=False)
        )
        passage_ids = np.searchsorted(self.starts, bounds[::2], "right") - 1
        return (
            passage_ids,
            bounds[::2] - self.starts[passage_ids],
            bounds[1::2] - 1 + min_length - self.starts[passage_ids],
        )

    def _common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes.

        Compares eight bytes at a time, up to the end of either passage.
        """
        passage_ends = np.repeat(self.starts[1:] - 1, np.diff(self.starts))
        max_lcp = np.minimum(passage_ends[a] - a, passage_ends[b] - b)
        uint64_view = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=(1,))
        lcp = max_lcp.copy()
        active_pairs = np.arange(len(a))
        offset = 0
        while len(active_pairs):
            diff_bits = uint64_view[a + offset] ^ uint64_view[b + offset]
            lcp[active_pairs] = offset + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            ).astype(np.int64)
            offset += 8
            still_matching = np.flatnonzero(
                (diff_bits == 0) & (max_lcp[active_pairs] > offset)
            )
            active_pairs = active_pairs[still_matching]
            a = a[still_matching]
            b = b[still_matching]
        return np.minimum(lcp, max_lcp)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    rank = np.empty(size, np.int64)
    tied = rows = np.arange(size)
    while len(tied):
        order = np.argsort(keys, kind="stable" if len(tied) < size else None)
        tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        rank[tied] = group_rank = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, rows = tied[still_tied], rows[still_tied]
        keys = group_rank[still_tied] * size + rank[tied + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array
