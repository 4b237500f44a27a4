"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

The patterns are the benchmark's word n-grams. Words are dictionary-encoded with the benchmark's
vocabulary, so verified matches are exact. Documents are searched without a shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketlake.llm import arrays
from marketlake.llm.frames import pack_rows, batched_text_udf, unpack_rows
from marketlake.llm.words import ALPHANUMERIC, Words
from marketlake.llm.wu_manber import WuManber
from marketlake.runtime import materialize

WINDOW_WORDS = 10
# The index for this much benchmark text takes under 100 MB.
BENCHMARK_BYTES_PER_PASS = 4 * 2**20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_UNKNOWN = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hits`` (matched word spans), ``n_hit`` (matched word count) and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    pattern is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the
    whole item if it is shorter. A word is a hit if a pattern match covers it. ``items`` holds the
    distinct ids of the matched items, as sorted strings.

    Null texts have no words, and items without words match nothing. An item with a null id produces
    hits but is not listed. Rows are searched independently, regardless of id. A benchmark larger
    than ``bytes_per_pass`` is processed in multiple passes to limit the broadcast size.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(total_bytes / bytes_per_pass)
    empty_items = array().cast("array<string>")
    result_df = pack_rows(docs, hits=array().cast(_SPANS_TYPE), items=empty_items)
    for pass_idx in range(n_passes):
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_idx
        )
        index = _BenchmarkIndex(shard_df.toArrow(), window)
        result_type = (
            f"n_words long, n_hit long, hits {_SPANS_TYPE}, items array<string>"
        )
        matches = batched_text_udf(
            partial(_find_benchmark_matches, index), result_type
        )("row.text", "hits")
        result_df = (materialize(result_df) if pass_idx else result_df).withColumn(
            "found", matches
        )
        merged_items = sort_array(array_union("items", "found.items")).alias("items")
        result_df = result_df.select(
            "row", "found.n_words", "found.n_hit", "found.hits", merged_items
        )
    return unpack_rows(result_df, "n_words", "n_hit", "hits", "items")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the input rows for which :func:`find_contamination` finds no hits, unchanged."""
    packed_df = docs.select(struct("*").alias("document"), "text")
    return (
        find_contamination(packed_df, benchmark, window)
        .filter("n_hit = 0")
        .select("document.*")
    )


class _BenchmarkIndex:
    """Index of distinct benchmark n-grams, with one searcher per pattern length bucket."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy()
        item_indices = words.owners()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()

        lengths = np.minimum(words.counts(), window)[item_indices]
        starts = np.flatnonzero(words.remaining() >= lengths)
        lengths = lengths[starts]
        pattern_ids = lengths
        for offset in range(window):
            symbol = np.where(
                offset < lengths, symbols.take(starts + offset, mode="clip"), 0
            )
            pattern_ids = np.unique(pattern_ids << 32 | symbol, return_inverse=True)[1]
        first_indices = np.unique(pattern_ids, return_index=True)[1]
        self.lengths = lengths[first_indices]

        sorted_pattern_ids, self._items = np.divmod(
            np.unique(pattern_ids << 32 | item_indices[starts]), 2**32
        )
        self._item_offsets = np.searchsorted(
            sorted_pattern_ids, np.arange(len(first_indices) + 1)
        )

        # Use separate searchers for short items, which would otherwise reduce every shift distance.
        length_bucket = np.log2(self.lengths).astype(int) + (self.lengths == window)
        buckets = (
            np.flatnonzero(length_bucket == bucket)
            for bucket in np.unique(length_bucket)
        )
        self._searchers = [
            (
                members,
                WuManber(
                    symbols, starts[first_indices[members]], self.lengths[members]
                ),
            )
            for members in buckets
        ]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of each match contained in a single text."""
        symbols = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        matches = [np.zeros((2, 0), int)]
        for members, searcher in self._searchers:
            starts, pattern_ids = searcher.search(symbols)
            matches.append(np.stack([starts, members[pattern_ids]]))
        starts, pattern_ids = np.concatenate(matches, axis=1)
        in_bounds = words.remaining()[starts] >= self.lengths[pattern_ids]
        return starts[in_bounds], pattern_ids[in_bounds]

    def items_of(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return the ids of the benchmark items matched by each text."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices << 32 | pattern_ids), 2**32
        )
        counts = self._item_offsets[pattern_ids + 1] - self._item_offsets[pattern_ids]
        items = self._items[
            arrays.expand_ranges(self._item_offsets[pattern_ids], counts)
        ]
        text_indices, items = np.divmod(
            np.unique(np.repeat(text_indices, counts) << 32 | items), 2**32
        )
        ids = self.item_ids.take(items)
        text_indices = text_indices[ids.is_valid().to_numpy(zero_copy_only=False)]
        return arrays.to_list_array(
            np.searchsorted(text_indices, np.arange(n_texts + 1)), ids.drop_null()
        )


def _find_benchmark_matches(
    benchmark: _BenchmarkIndex, texts: pa.Array, earlier_hits: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    starts, pattern_ids = benchmark.occurrences(words)
    text_offsets = words.offsets[pc.list_parent_indices(earlier_hits).to_numpy()]
    prev_starts, prev_ends = (
        text_offsets + bound.to_numpy() for bound in earlier_hits.flatten().flatten()
    )
    ends = starts + benchmark.lengths[pattern_ids]
    is_hit = arrays.range_mask(
        len(words), np.append(starts, prev_starts), np.append(ends, prev_ends)
    )
    results = {
        "n_words": pa.array(words.counts()),
        "n_hit": pa.array(np.diff(arrays.lengths_to_offsets(is_hit)[words.offsets])),
        "hits": arrays.mask_to_spans(is_hit, words.offsets),
        "items": benchmark.items_of(words.owners()[starts], pattern_ids, len(texts)),
    }
    return pa.StructArray.from_arrays(results.values(), list(results))
