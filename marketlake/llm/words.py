"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marketlake.llm import arrays

# Lookup tables indexed by byte value. Non-ASCII bytes are always treated as part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this many bytes are rare, so they are hashed individually.
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts into maximal runs of ``word_bytes``; ``lower`` lowercases ASCII first."""
        data, text_offsets = arrays.to_utf8_buffer(texts)
        if lower:
            data = arrays.translate_bytes(data, LOWER_CASE)
        in_word = arrays.translate_bytes(data, word_bytes, bool)
        starts, ends = arrays.runs(in_word, text_offsets)
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self))

    def strings(self) -> pa.StringArray:
        return arrays.strings(
            self.data[self.in_word], arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        chunks = self._eight_bytes()
        hashes = arrays.mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = arrays.mix64(
                arrays.combine_hashes(hashes[pending], chunk)
            )
            pending = pending[bytes_left > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def beginnings(self) -> np.ndarray:
        """Return each word's first eight bytes as a zero-padded little-endian integer."""
        return (
            self._eight_bytes()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def _eight_bytes(self) -> np.ndarray:
        """Return a sliding uint64 view whose element ``i`` covers bytes ``i`` to ``i + 7``."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)
