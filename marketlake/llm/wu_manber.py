"""Wu-Manber multi-pattern search over sequences of integer symbols.

See "A Fast Algorithm for Multi-Pattern Searching", 1994. The text is split into lanes whose cursors
advance in lockstep, which vectorizes the algorithm's loop into a few dozen array operations.
"""

from __future__ import annotations

import numpy as np

from marketlake.llm import arrays

_LANE_SIZE = 128
_SLOTS_PER_BLOCK = 16
_MAX_SLOT_BITS = 23


class WuManber:
    """A matcher for patterns given as ``starts`` and ``lengths`` in a flat ``symbols`` array.

    The shortest pattern sets the search window width and limits the maximum shift, so patterns of
    very different lengths perform best in separate matchers.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._symbols = symbols
        self._starts = starts
        self._lengths = lengths
        self._width = int(lengths.min())
        self._block = min(3, self._width // 3 + 1 + (self._width == 2))
        self._last = self._width - self._block
        num_blocks = len(starts) * (self._last + 1)
        self._bits = min((num_blocks * _SLOTS_PER_BLOCK).bit_length(), _MAX_SLOT_BITS)

        # Shift table: how far a window ending in a given block can advance without missing a match.
        self._shifts = np.full(2**self._bits, min(self._last + 1, 255), np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._slots(symbols, starts + offset)] = min(
                self._last - offset, 255
            )

        buckets = self._buckets(symbols, starts)
        self._by_bucket = np.argsort(buckets, kind="stable")
        self._sorted_buckets = buckets[self._by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        positions = self._candidates(text)
        buckets = self._buckets(text, positions)
        entry = np.searchsorted(self._sorted_buckets, buckets, "left")
        end = np.searchsorted(self._sorted_buckets, buckets, "right")
        matches = [np.zeros((2, 0), int)]
        while (pending := entry < end).any():
            positions = positions[pending]
            entry = entry[pending]
            end = end[pending]
            matches.append(self._confirmed(text, positions, self._by_bucket[entry]))
            entry += 1
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the window positions that the shift table does not rule out."""
        num_positions = len(text) - self._width + 1
        cursors = np.arange(0, num_positions, _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, num_positions)
        candidates = [np.zeros(0, int)]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors + self._last)]
            candidates.append(cursors[shifts == 0])
            cursors += np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _confirmed(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths <= len(text)
        for offset in range(lengths.max()):
            actual = text.take(positions + offset, mode="clip")
            is_match &= (offset >= lengths) | (
                actual == self._symbols.take(starts + offset, mode="clip")
            )
        return np.stack([positions[is_match], pattern_ids[is_match]])

    def _buckets(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's bucket key, combining its suffix and prefix block hashes."""
        suffix = self._slots(symbols, starts + self._last)
        prefix = self._slots(symbols, starts)
        return suffix << self._bits | prefix

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = arrays.combine_hashes(
                hashes, symbols[starts + offset].astype(np.uint64)
            )
        return (arrays.mix64(hashes) >> (64 - self._bits)).view(np.int64)
