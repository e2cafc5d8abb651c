"""Subword segmentation lattices, with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from skyledger.session import register_module_by_value

register_module_by_value(__name__)


class PieceTrie:
    """An array-backed byte trie of vocabulary pieces, for vectorised matching at many text positions.

    A node's children are stored contiguously, with one slot per byte value from its lowest to its highest.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        piece_by_node = {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            piece_by_node[node] = piece_id
        spans = [
            range(min(edges), max(edges) + 1) if edges else range(0)
            for edges in children
        ]
        self._piece = np.array(
            [piece_by_node.get(node, -1) for node in range(len(children))], np.int32
        )
        self._lowest = np.array([span.start for span in spans], np.uint8)
        self._width = np.array([len(span) for span in spans], np.int16)
        self._first_slot = np.cumsum(self._width) - self._width
        self._slots = np.array(
            [
                edges.get(byte, 0)
                for edges, span in zip(children, spans)
                for byte in span
            ],
            np.int32,
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, piece ids) for each match length, limited per position by `max_lengths`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            # A byte below the node's lowest wraps around as uint8, so it also fails the range check.
            slot = data[starts + length] - self._lowest[nodes]
            valid = np.flatnonzero(slot < self._width[nodes])
            starts = starts[valid]
            nodes = self._slots[self._first_slot[nodes[valid]] + slot[valid]].astype(
                np.int64
            )
            length += 1
            piece_ids = self._piece[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, starts[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """A lattice with a node at each byte boundary of each word and a log-probability edge per matching piece.

    Nodes that no edge spans are cut points, which every path must visit. The sub-lattices between them are
    processed together, so the step count depends on the longest sub-lattice, even for text without spaces.
    """

    def __init__(
        self,
        trie: PieceTrie,
        log_probs: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._words = len(offsets) - 1
        word_idx = np.repeat(np.arange(self._words), np.diff(offsets))
        lengths, starts, piece_ids = zip(
            *trie.matches(data, offsets[word_idx + 1] - np.arange(len(data)))
        )
        length = np.repeat(lengths, [len(positions) for positions in starts])
        start = np.concatenate(starts)
        n_opened, n_closed = (
            np.bincount(pos, minlength=len(data) + 1)
            for pos in (start + 1, start + length)
        )
        is_cut = np.cumsum(n_opened - n_closed) == 0
        cuts = np.flatnonzero(is_cut)
        self._word = word_idx[cuts[:-1]]
        self._stretch = (np.cumsum(is_cut) - 1)[start]
        self._pieces = np.concatenate(piece_ids)
        self._vocabulary_size = len(log_probs)
        self._weights = log_probs[self._pieces]
        self._sources, self._targets = (
            start + self._stretch,
            start + self._stretch + length,
        )
        self._first, self._last = (
            bounds + np.arange(len(bounds)) for bounds in (cuts[:-1], cuts[1:])
        )
        self._forward = self._sum_paths(self._first, self._sources, self._targets)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over its segmentations."""
        return np.bincount(self._word, self._forward[self._last], self._words)

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given `word_counts`, weighting segmentations by posterior probability."""
        backward = self._sum_paths(self._last, self._targets, self._sources)
        log_joint = (
            self._forward[self._sources] + self._weights + backward[self._targets]
        )
        counts = (
            np.exp(log_joint - self._forward[self._last][self._stretch])
            * word_counts[self._word][self._stretch]
        )
        return np.bincount(self._pieces, counts, self._vocabulary_size)

    def _sum_paths(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log total path weight to each node from its sub-lattice's origin, vectorised over sub-lattices."""
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[origins] = 0
        distance = abs(sources - origins[self._stretch])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        # Edges that start at the same distance have distinct targets, so the indexed writes cannot collide.
        for start, end in pairwise([0, *np.cumsum(np.bincount(distance))]):
            nodes = targets[start:end]
            log_sums[nodes] = _log_add_exp(
                log_sums[nodes], log_sums[sources[start:end]] + weights[start:end]
            )
        return log_sums


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using vectorised primitives. `b` must be finite."""
    return np.maximum(a, b) + np.log1p(np.exp(-np.minimum(abs(a - b), 50)))
