"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each character of an ambiguous word can be kept, replaced by a letter or deleted. These candidates
form a lattice. Viterbi decoding selects the path that minimizes the channel (edit) cost plus the
cost under a character language model trained on the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import arrays
from marketlake.llm.frames import map_batches
from marketlake.llm.words import LOWER_CASE

# Candidate letters for each leetspeak character.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators that may be inserted between the letters of a word.
SPACERS = " .-_*"

# Channel model costs, in nats.
LEET_COST = 1.0
SPACING_COST = 1.0
DOUBLING_COST = 6.0
STRETCHING_COST = 0.2

# 4-gram model over 5-bit symbols: word boundary, a-z, digit, special character, and three classes
# of non-ASCII bytes. The model has about a million entries regardless of corpus size.
_ORDER, _BITS = 4, 5
_NUM_SYMBOLS = 2**_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_BOUNDARY = 0
_DIGIT = 27
_SIGN = 28
_LEAD_BYTE = 29
_LATER_BYTE = 30

# Long words are decoded in chunks of this many bytes.
_CHUNK_BYTES = 64
# Marks a deleted character; this byte never occurs in valid UTF-8.
_EMPTY_SENTINEL = 0xFF


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0x80:
        return _LEAD_BYTE if byte >= 0xC0 else _LATER_BYTE + byte % 2
    character = chr(byte).lower()
    if character.isalpha():
        return string.ascii_lowercase.index(character) + 1
    return (
        _DIGIT if character.isdigit() else _SIGN if character in "$+@|" else _BOUNDARY
    )


def _build_byte_table(characters: str, beyond_ascii: bool = False) -> bytes:
    return bytes(
        beyond_ascii if byte >= 0x80 else chr(byte) in characters for byte in range(256)
    )


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))
_IS_ASCII_LETTER = _build_byte_table(string.ascii_lowercase)
_IS_LEET = _build_byte_table("".join(LEET_SUBSTITUTIONS))
_IS_SPACER = _build_byte_table(SPACERS)
_IS_WORD_CHAR = _build_byte_table(
    string.ascii_lowercase + string.digits + "".join(LEET_SUBSTITUTIONS),
    beyond_ascii=True,
)
_LEET_CANDIDATES = np.array(
    [
        list(LEET_SUBSTITUTIONS.get(chr(byte), "").encode().ljust(2, b"\0"))
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model with Witten-Bell smoothing, stored as negative log probabilities."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the corpus's character n-grams. Each task emits its counts once."""
        totals = (
            map_batches(docs.select("text"), _count_ngrams, "gram long, n long")
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_ORDER)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        counts = counts.reshape((_NUM_SYMBOLS,) * _ORDER)
        probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.sum(axis=tuple(range(_ORDER - order)))
            n_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (ngram_counts + n_types * probabilities) / (
                ngram_counts.sum(-1, keepdims=True) + n_types
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Lowercase A-Z and replace each ambiguous word with its lowest-cost decoding."""
        data, offsets = arrays.to_utf8_buffer(texts)
        data = arrays.translate_bytes(data, LOWER_CASE)
        restored = self._decoded(data, *_find_ambiguous_words(data, offsets))
        deleted = np.flatnonzero(restored == _EMPTY_SENTINEL)
        return arrays.strings(
            np.delete(restored, deleted), offsets - deleted.searchsorted(offsets)
        )

    def _decoded(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run vectorized Viterbi over all words. Each path tracks its word, context and cost."""
        symbol_table = np.frombuffer(_SYMBOL_TABLE, np.uint8)
        word_idx = np.arange(len(starts))
        context = np.zeros(len(starts), int)
        cost = np.zeros(len(starts), np.float32)
        trellis = []
        while len(word_idx):
            position = starts[word_idx] + len(trellis)
            candidates, edit_costs = _build_lattice(
                data, position, len(trellis), ends[word_idx]
            )
            parent, candidate_idx = np.nonzero(np.isfinite(edit_costs))
            word_idx, position, context = (
                word_idx[parent],
                position[parent],
                context[parent],
            )
            candidate = candidates[parent, candidate_idx]
            ngram = context << _BITS | symbol_table[candidate]
            is_emitted = candidate != _EMPTY_SENTINEL
            cost = (
                cost[parent]
                + edit_costs[parent, candidate_idx]
                + self.costs[ngram] * is_emitted
            )
            context = np.where(is_emitted, ngram % _NUM_CONTEXTS, context)

            is_last = position + 1 == ends[word_idx]
            in_word = context % _NUM_SYMBOLS != _BOUNDARY
            cost += self.costs[context << _BITS | _BOUNDARY] * (is_last & in_word)
            best = _best_path_indices(
                word_idx * _NUM_CONTEXTS + context * ~is_last, cost
            )
            active = np.flatnonzero(~is_last[best])
            trellis.append((parent[best], position[best], candidate[best], active))
            word_idx, context, cost = (
                column[best[active]] for column in (word_idx, context, cost)
            )

        restored = data.copy()
        backpointers = np.zeros(0, int)
        for parent, position, candidate, active in reversed(trellis):
            selected = np.append(
                active[backpointers], np.delete(np.arange(len(parent)), active)
            )
            restored[position[selected]] = candidate[selected]
            backpointers = parent[selected]
        return restored


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams, truncating context at the word start since words are decoded independently."""
    counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for row_slice in arrays.iter_row_slices(batch["text"]):
            data, offsets = arrays.to_utf8_buffer(batch["text"][row_slice])
            symbols = np.insert(
                arrays.translate_bytes(data, _SYMBOL_TABLE), offsets[1:], _BOUNDARY
            )
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _ORDER):
                prev_symbols = np.roll(symbols, lag)
                in_word &= prev_symbols != _BOUNDARY
                ngrams |= (prev_symbols * in_word).astype(np.int32) << (_BITS * lag)
            counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _find_ambiguous_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words that contain a letter and have multiple decodings."""
    # Pad each text with two newlines so the patterns below cannot match across texts.
    padded = np.insert(data, np.repeat(offsets, 2), ord("\n"))
    in_word = arrays.translate_bytes(padded, _IS_WORD_CHAR, bool)
    # An exclamation mark can only represent a letter if a word character follows it.
    is_exclamation = padded == ord("!")
    in_word = in_word & (~is_exclamation | np.roll(in_word & ~is_exclamation, -1))
    prev_in_word = np.roll(in_word, 1)
    next_in_word = np.roll(in_word, -1)
    is_single_char = in_word & ~prev_in_word & ~next_in_word
    is_inner_spacer = (
        arrays.translate_bytes(padded, _IS_SPACER, bool) & prev_in_word & next_in_word
    )
    is_char_gap = (
        is_inner_spacer & np.roll(is_single_char, 1) & np.roll(is_single_char, -1)
    )
    # Only join across spaces in runs of three or more single characters.
    is_joiner = is_inner_spacer & (padded != ord(" ")) | is_char_gap & (
        np.roll(is_char_gap, 2) | np.roll(is_char_gap, -2)
    )
    starts, ends = arrays.runs(in_word | is_joiner, np.zeros(0, int))

    is_letter = arrays.translate_bytes(padded, _IS_ASCII_LETTER, bool)
    is_repeated = is_letter & (padded == np.roll(padded, 1))
    ambiguous_positions = np.flatnonzero(
        is_joiner | is_repeated | arrays.translate_bytes(padded, _IS_LEET, bool)
    )
    word_indices = np.searchsorted(starts, ambiguous_positions, "right") - 1
    word_indices = word_indices[arrays.run_start_mask(word_indices)]
    spans = np.column_stack([starts[word_indices], ends[word_indices]])
    starts, ends = spans[np.logical_or.reduceat(is_letter, spans.ravel())[::2]].T

    padding = 2 * np.searchsorted(
        offsets + 2 * np.arange(len(offsets)), starts, "right"
    )
    n_chunks = -((starts - ends) // _CHUNK_BYTES)
    chunk_idx = arrays.expand_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = np.repeat(starts - padding, n_chunks) + _CHUNK_BYTES * chunk_idx
    return chunk_starts, np.minimum(
        chunk_starts + _CHUNK_BYTES, np.repeat(ends - padding, n_chunks)
    )


def _build_lattice(
    data: np.ndarray, positions: np.ndarray, depth: int, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates and their edit costs per position, ``depth`` bytes into each word."""
    observed = data[positions]
    candidates = np.column_stack(
        [observed, _LEET_CANDIDATES[observed], np.full_like(observed, _EMPTY_SENTINEL)]
    )
    edit_costs = np.where(candidates > 0, np.float32(LEET_COST), np.float32(np.inf))
    edit_costs[:, 0] = 0.0
    is_doubled = (
        (depth > 0)
        & (observed < 0x80)
        & (observed == data.take(positions - 1, mode="clip"))
    )
    matches_two_back = (depth > 1) & (observed == data.take(positions - 2, mode="clip"))
    matches_next = (positions + 1 < ends) & (
        observed == data.take(positions + 1, mode="clip")
    )
    is_stretched = is_doubled & (matches_two_back | matches_next)
    edit_costs[:, 3] = np.select(
        [arrays.translate_bytes(observed, _IS_SPACER, bool), is_stretched, is_doubled],
        [SPACING_COST, STRETCHING_COST, DOUBLING_COST],
        np.inf,
    )
    return candidates, edit_costs


def _best_path_indices(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path into each state, taking the first on ties."""
    order = np.argsort(states, kind="stable")
    states, costs = states[order], costs[order]
    group_starts = np.flatnonzero(arrays.run_start_mask(states))
    min_costs = np.repeat(
        np.minimum.reduceat(costs, group_starts),
        np.diff(group_starts, append=len(costs)),
    )
    min_indices = np.flatnonzero(costs == min_costs)
    return order[min_indices[arrays.run_start_mask(states[min_indices])]]
