"""Multi-pattern glob matching with a bit-parallel Shift-And automaton that spans multiple machine words."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import flatten_to_bytes
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

WORD_BITS = 64
# Caps the transition masks at 64 MB, since they are serialized with every task.
MAX_STATES = 2**20
STATE_WORDS_PER_CHUNK = 2**16

ANY_BYTE = np.arange(256)
NON_SLASH_BYTES = ANY_BYTE[ANY_BYTE != ord("/")]
UTF8_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
CHARACTER_START_BYTES = np.setdiff1d(NON_SLASH_BYTES, UTF8_CONTINUATION_BYTES)


class GlobAutomaton:
    """Matches entire strings against a list of glob patterns.

    `**` matches any sequence of characters, `*` any sequence without a slash, and `?` any single character
    except a slash. A backslash escapes the next character.

    Each pattern has a start bit followed by one bit per byte. For each input byte, the `advance` mask enables
    transitions to the next state and the `stay` mask enables self-loops, which implement `*` and `**`. Start
    bits cannot be reached by advancing, so adjacent patterns share a bit vector without interfering.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        num_states = sum(len(glob.encode()) + 1 for glob in globs)
        if num_states > MAX_STATES:
            raise ValueError(
                f"The patterns need {num_states} states; an automaton may have {MAX_STATES}."
            )
        num_words = num_states // WORD_BITS + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, num_words), np.uint64)
        last_states = [-1]
        for glob in globs:
            last_states.append(self._add(glob, last_states[-1] + 1))
        self._last_states = np.array(last_states[1:])

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1. Strings must be non-null."""
        data, offsets = flatten_to_bytes(strings)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.full(len(strings), -1)
        chunk_size = max(STATE_WORDS_PER_CHUNK // len(self._initial), 1)
        for start in range(0, len(strings), chunk_size):
            indices = longest_first[start : start + chunk_size]
            matches[indices] = self._first_accepted(
                self._run(data, offsets[indices], lengths[indices])
            )
        return matches

    def _add(self, glob: str, state: int) -> int:
        """Compile a pattern into the masks starting at `state`, and return its accepting state."""
        _set_bit(self._initial, ..., state)
        for token in re.findall(r"\*\*+|\\.|.", glob, re.DOTALL):
            if token.startswith("*"):
                _set_bit(
                    self._stay, NON_SLASH_BYTES if token == "*" else ANY_BYTE, state
                )
            elif token == "?":
                state += 1
                _set_bit(self._advance, CHARACTER_START_BYTES, state)
                _set_bit(self._stay, UTF8_CONTINUATION_BYTES, state)
            else:
                for byte in token[-1].encode():
                    state += 1
                    _set_bit(self._advance, byte, state)
        _set_bit(self._accepting, ..., state)
        return state

    def _run(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Process all strings in lockstep and return their final states. Input must be sorted by descending length."""
        states = np.tile(self._initial, (len(offsets), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:num_active]
            symbols = data[offsets[:num_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> (WORD_BITS - 1)
            active &= self._stay[symbols]
            active |= shifted & self._advance[symbols]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_indices = np.argmax(accepted != 0, axis=1)
        bits = accepted[np.arange(len(states)), word_indices]
        lowest_state = word_indices * WORD_BITS + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._last_states, lowest_state), -1)


def _set_bit(masks: np.ndarray, symbols: object, state: int) -> None:
    masks[symbols, state // WORD_BITS] |= np.uint64(1 << state % WORD_BITS)
