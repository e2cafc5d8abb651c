"""Edit-distance search over word sequences using CGK embedding, bit-sampling LSH and exact verification.

The embedding is from Chakraborty, Goldenberg and Koucký (2016). At each step, a random walk emits its
current symbol and advances according to a random bit that depends only on the step and that symbol. Two
walks misaligned by an edit therefore drift until they resynchronize, and then emit the same symbols.
This maps a small edit distance to a small Hamming distance, which can be indexed by bit sampling.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_size,
    expand_ranges,
    run_start_mask,
)
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

SAMPLE_BITS, SAMPLES_PER_KEY = 16, 4
MIN_GAP, MAX_GAP = 2, 4
# A key sampled from fewer word positions of an item would collide with too much unrelated text.
MIN_KEY_WORDS = 3
CELLS_PER_CHUNK = 2**18
COLLISIONS_PER_CHUNK = 2**18


class Sequences(NamedTuple):
    """Concatenated sequences of 64-bit symbols, with each sequence's start offset and a final end offset."""

    symbols: np.ndarray
    offsets: np.ndarray

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class Matches(NamedTuple):
    """Parallel arrays of (text, item) matches, with the edit distance and the matched span of the text's symbols."""

    text: np.ndarray
    item: np.ndarray
    distance: np.ndarray
    start: np.ndarray
    end: np.ndarray


class CgkWalkBatch:
    """Vectorized CGK walks from many start positions. Each walk's key packs its last four embedding samples."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, seed: int) -> None:
        self._symbols = symbols
        self._random = np.random.default_rng(seed)
        self._gap = 0
        self.at = starts.copy()
        self.keys = np.zeros(len(starts), np.int64)

    def sample(self) -> None:
        """Advance to the next sampled coordinate and shift its sampled bits into the keys."""
        for multiplier in self._random.integers(-(2**63), 2**63, self._gap) | 1:
            moves = self._symbols.take(self.at, mode="clip")
            moves *= multiplier
            moves >>= 63
            self.at -= moves
        bits = self._symbols.take(self.at, mode="clip")
        bits >>= self._random.integers(64 - SAMPLE_BITS)
        bits &= 2**SAMPLE_BITS - 1
        self.keys <<= SAMPLE_BITS
        self.keys |= bits
        self._gap = self._random.integers(MIN_GAP, MAX_GAP + 1)

    def keep(self, indices: np.ndarray) -> None:
        """Keep only the walks at the given indices."""
        self.at, self.keys = self.at[indices], self.keys[indices]


class CgkEmbedding:
    """One CGK embedding of all items, with a hash table for each run of four sampled coordinates.

    An item is inserted only into the tables that its walk reaches before it ends, so it is compared with
    windows of its own size. Windows with the same start position share a walk regardless of their size.
    """

    def __init__(self, items: Sequences, seed: int) -> None:
        walks = CgkWalkBatch(items.symbols, items.offsets[:-1], seed)
        ends = items.offsets[1:]
        moved = deque([np.zeros(len(ends), int)], SAMPLES_PER_KEY - 1)
        keys, positions = [], []
        while len(ends):
            previous_positions = walks.at.copy()
            walks.sample()
            moved.append(walks.at > previous_positions)
            active = np.flatnonzero(walks.at < ends)
            walks.keep(active)
            ends, moved = ends[active], deque(
                (step[active] for step in moved), moved.maxlen
            )
            is_selective = sum(moved) + 1 >= MIN_KEY_WORDS
            keys.append(_salt_table_keys(walks.keys[is_selective], len(keys)))
            positions.append(walks.at[is_selective])
        self._seed, self._tables = seed, len(keys)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self.positions = np.concatenate(positions)[order]
        self._filter_shift = 64 - min(len(order).bit_length() + 6, 25)
        self._filter = np.zeros(2 ** (64 - self._filter_shift), bool)
        self._filter[self._keys >> self._filter_shift] = True

    def collisions(self, symbols: np.ndarray) -> np.ndarray:
        """Embed the windows at every start, and return each key hit's position in `symbols` and range in `positions`.

        Walks that have converged stay identical, so they are periodically deduplicated.
        """
        walks = CgkWalkBatch(symbols, np.arange(len(symbols)), self._seed)
        hit_keys, hit_positions = [], []
        for table_index in range(self._tables):
            walks.sample()
            if table_index % 2 and table_index >= SAMPLES_PER_KEY:
                walks.keep(
                    np.flatnonzero(
                        run_start_mask(walks.at) | run_start_mask(walks.keys)
                    )
                )
            if table_index + 1 >= MIN_KEY_WORDS:
                keys = _salt_table_keys(walks.keys, table_index)
                hits = np.flatnonzero(self._filter[keys >> self._filter_shift])
                hit_keys.append(keys[hits])
                hit_positions.append(walks.at[hits])
        keys, text_pos = (
            np.concatenate([np.zeros(0, np.int64), *parts])
            for parts in (hit_keys, hit_positions)
        )
        keys = keys[text_pos < len(symbols)]
        text_pos = text_pos[text_pos < len(symbols)]
        buckets = np.vstack(
            [
                text_pos,
                np.searchsorted(self._keys, keys),
                np.searchsorted(self._keys, keys, "right"),
            ]
        )
        return buckets[:, buckets[1] < buckets[2]]


class EditIndex:
    """An index for finding items in texts within a per-item `max_edits`, backed by any number of CGK embeddings."""

    def __init__(self, items: Sequences, max_edits: np.ndarray) -> None:
        self.items = items
        self.max_edits = max_edits
        self.lengths = np.diff(items.offsets)
        self.embeddings: list[CgkEmbedding] = []
        self._positions = np.zeros(0, np.int64)

    def repeat(self) -> None:
        """Add an independent embedding, which increases both recall and search cost."""
        self.embeddings.append(CgkEmbedding(self.items, seed=len(self.embeddings)))
        self._positions = np.append(self._positions, self.embeddings[-1].positions)

    def holds_every_item(self) -> bool:
        """Return whether every item has a key, which guarantees that exact matches are found."""
        return len(np.unique(self.items.holding(self._positions))) == len(self.lengths)

    def search(
        self, texts: Sequences, collisions_at_once: int = COLLISIONS_PER_CHUNK
    ) -> Matches:
        """Return the closest verified match for each (text, item) pair, breaking ties by earliest position.

        A phrase shared by many items collides with all of them at every occurrence, so collisions
        are expanded and verified in chunks to bound memory use.
        """
        text_pos, bucket_starts, bucket_ends = self._buckets(texts.symbols)
        matches = [np.zeros((len(Matches._fields), 0), np.int64)]
        for chunk in chunk_by_size(bucket_ends - bucket_starts, collisions_at_once):
            hits, entries = expand_ranges(bucket_starts[chunk], bucket_ends[chunk])
            matches.append(
                _select_best_matches(
                    self._verify(texts, text_pos[chunk][hits], self._positions[entries])
                )
            )
        return Matches(*_select_best_matches(np.hstack(matches)))

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        """Return the collisions from all embeddings as ranges in `_positions`, sorted by text position."""
        parts, offset = [], 0
        for embedding in self.embeddings:
            parts.append(embedding.collisions(symbols) + [[0], [offset], [offset]])
            offset += len(embedding.positions)
        buckets = np.hstack(parts)
        return buckets[:, np.argsort(buckets[0])]

    def _verify(
        self, texts: Sequences, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Align the window around each collision and return the `Matches` fields for those within `max_edits`."""
        item = self.items.holding(item_pos)
        text, item, start = np.unique(
            [
                texts.holding(text_pos),
                item,
                text_pos - (item_pos - self.items.offsets[item]),
            ],
            axis=1,
        )
        # Insertions and deletions on either side of the collision shift the window by at most `max_edits`.
        low = np.maximum(start - self.max_edits[item], texts.offsets[text])
        high = np.minimum(
            start + self.lengths[item] + self.max_edits[item], texts.offsets[text + 1]
        )
        alignments = np.zeros((3, len(item)), np.int64)
        longest_first = np.argsort(-self.lengths[item], kind="stable")
        for chunk in chunk_by_size(self.lengths[item[longest_first]], CELLS_PER_CHUNK):
            indices = longest_first[chunk]
            alignments[:, indices] = self._align(
                texts.symbols, item[indices], low[indices], high[indices]
            )
        alignments[1:] += low - texts.offsets[text]
        return np.vstack([text, item, alignments])[
            :, alignments[0] <= self.max_edits[item]
        ]

    def _align(
        self, symbols: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each item's minimum Levenshtein distance to any span of its window, and that span's bounds.

        Items must be sorted longest first. Each DP cell holds distance * `unit` + the alignment's start column.
        """
        unit = int((high - low).max()) + 1
        columns = np.arange(unit)
        positions = low[:, None] + columns[:-1]
        windows = symbols.take(positions, mode="clip")
        out_of_bounds = positions >= high[:, None]
        lengths = self.lengths[item]
        starts = self.items.offsets[item]
        dp_table = np.tile(columns, (len(item), 1))
        for word_index, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            row = dp_table[:n_active]
            is_mismatch = (
                windows[:n_active]
                != self.items.symbols[starts[:n_active] + word_index, None]
            )
            substitution_cost = row[:, :-1] + unit * (
                is_mismatch | out_of_bounds[:n_active]
            )
            row += unit
            np.minimum(row[:, 1:], substitution_cost, out=row[:, 1:])
            row[:] = (
                np.minimum.accumulate(row - unit * columns, axis=1) + unit * columns
            )
        end = dp_table.argmin(axis=1)
        return np.vstack([*np.divmod(dp_table.min(axis=1), unit), end])


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    sorted_matches = np.unique(matches, axis=1)
    return sorted_matches[
        :, run_start_mask(sorted_matches[0]) | run_start_mask(sorted_matches[1])
    ]


def _salt_table_keys(keys: np.ndarray, table_index: int) -> np.ndarray:
    """Salt keys with their table index so that all hash tables can share one sorted array."""
    salted = keys + table_index
    salted *= np.uint64(GOLDEN_RATIO_64).view(np.int64)
    return salted
