"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by symbol frequency, so its size
in bits is close to the entropy of the symbols (Ferragina and Manzini, "Opportunistic Data
Structures with Applications", 2000; Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015).
"""

from __future__ import annotations

import numpy as np

from marketlake.llm import arrays

SEPARATOR = 0


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones[word_idx] + np.bitwise_count(self._words[word_idx] & low_mask)


class WaveletTree:
    """Wavelet tree for symbol rank queries, with one bit vector per level.

    A symbol's path has about ``log2(length / count)`` bits. Each level is stably partitioned, zeros
    before ones, to order the next. Paths are assigned so that those ending at a level sort last.
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray) -> None:
        self._depths = (np.log2(len(symbols) / counts).astype(np.uint8) + 1).astype(
            np.uint8
        )
        self._paths = np.zeros(len(counts), np.int32)
        self._levels = []
        inner_nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max()):
            nodes = np.concatenate([inner_nodes, inner_nodes | (1 << level)])
            leaves = np.flatnonzero(self._depths == level + 1)
            inner_nodes, self._paths[leaves] = np.split(
                nodes, [len(nodes) - len(leaves)]
            )
        paths = self._paths[symbols]
        for level in range(self._depths.max()):
            bits = (paths & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            n_remaining = counts[self._depths > level + 1].sum()
            paths = np.concatenate([paths.compress(~bits), paths.compress(bits)])[
                :n_remaining
            ]
        start_positions = np.zeros((1, len(counts)), int)
        self._leaf_starts = self._descend(np.arange(len(counts)), start_positions)[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the positions in its column of ``positions``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        n_finished = np.cumsum(np.bincount(depths, minlength=len(self._levels)))
        paths = self._paths[symbols[order]]
        sorted_positions = positions.take(order, axis=1)
        for level, bits in enumerate(self._levels):
            active_positions = sorted_positions[:, n_finished[level] :]
            ones = bits.ones_before(active_positions)
            branch_bits = (paths[n_finished[level] :] >> level) & 1
            active_positions -= ones
            active_positions += branch_bits * (bits.zeros + ones - active_positions)
        leaf_positions = np.empty_like(sorted_positions)
        leaf_positions[:, order] = sorted_positions
        return leaf_positions


class FMIndex:
    """FM-index over short passages, each terminated by a :data:`SEPARATOR`.

    All other symbols must be consecutive integers starting at 1. A tournament tree over the suffix
    array answers range minimum queries to locate a pattern's first occurrence.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._smaller = arrays.lengths_to_offsets(counts)
        self._transform = WaveletTree(text[suffix_array - 1], counts)
        self._earliest = [np.append(suffix_array, self._size).astype(np.int32)]
        while len(prev_level := self._earliest[-1]) > 2:
            pair_minima = np.minimum(prev_level[0:-1:2], prev_level[1::2])
            self._earliest.append(np.append(pair_minima, np.int32(self._size)))

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        end_limits: np.ndarray,
    ) -> np.ndarray:
        """For each end, return the length of the longest suffix of ``query[:end]`` in the text.

        A match has at most ``max_lengths`` symbols and must end before the text position given by
        ``end_limits``. Every query symbol must occur in the text.
        """
        lengths = np.zeros(len(ends), int)
        active = np.flatnonzero(max_lengths > 0)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        length = 0
        while len(active):
            length += 1
            symbols = query[ends[active] - length]
            intervals = self._smaller[symbols] + self._transform.rank(
                symbols, intervals
            )
            is_match = self._first_position(*intervals) + length < end_limits[active]
            lengths[active[is_match]] = length
            can_extend = is_match & (max_lengths[active] > length)
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths

    def _first_position(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each suffix array range, or the text length for an empty range."""
        minima = np.full(len(low), self._size)
        active = np.arange(len(low))
        for level in self._earliest:
            is_nonempty = low < high
            active = active[is_nonempty]
            low = low[is_nonempty]
            high = high[is_nonempty]
            minima[active] = np.minimum(
                minima[active], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling.

    Separators are ranked by position, so no comparison runs past the end of a passage.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = np.empty(size, int)
    tied = np.arange(size)
    keys = np.where(text == SEPARATOR, suffix_array - size, text)
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied[order]]
        is_group_start = arrays.run_start_mask(keys[order])
        rank[sorted_suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * size + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
