"""Exact substring deduplication across a corpus, with one FM-index per shard.

Querying every shard with every document would be quadratic, so sharding is content-based. Each
window of words has an *anchor* (a minimizer): the smallest hash among its shorter n-grams. Equal
windows have the same anchor, and adjacent windows usually share one, so a document splits into
short *passages*, and all occurrences of a window are routed to the shard of its anchor.

1. Documents are hash-partitioned into blocks, and each block counts its passages by anchor.
2. Passages whose anchor occurs more than once are sent to that anchor's shard. The rest, which are
   most of a corpus, cannot contain a duplicate.
3. Each shard indexes its distinct passages in corpus order and queries the index with all passages.
   Their matching statistics give the intervals of at least one window that occur earlier.
4. Each block removes the words of those windows.

Hashes are only used for routing; shards compare the actual words. Each block deduplicates its
passages before the shuffle, and skewed anchors are split by the hash of each full window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from marketlake.llm import arrays
from marketlake.llm.fm_index import SEPARATOR, FMIndex
from marketlake.llm.words import Words
from marketlake.operators.skew import shuffle_partition_count

WINDOW_WORDS = 20
BLOCK_BYTES = 2 * 2**20
SHARD_BYTES = 2 * 2**20
PASSAGES_PER_ANCHOR = 2_000

# A passage's windows are reported as a bitmask that must fit in one integer.
_WINDOWS_PER_PASSAGE = 31
_ANCHOR_SCHEMA = "anchor long, block int, passages int"
_PASSAGE_SCHEMA = "route long, doc_id long, block int, start int, text string"
_FINDING_SCHEMA = "block int, start int, new_windows int"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove passages that already occur earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and ``text`` for each row.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window``
    consecutive words that also start earlier: in a document with a smaller id, or earlier in the
    same document. Windows are matched against the original input. Spans are zero-based word
    offsets, and ``text`` is the remaining words joined by single spaces. The other parameters only
    affect the execution plan.

    A null text has no words, and null ids sort last. Rows with the same id are ordered by text, so
    a duplicate row counts as a later occurrence. Other columns are ignored.
    """
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 8)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), 2 * shuffle_partition_count(docs)
    )
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int").alias("block")
    blocks = docs.select(block_id, col("doc_id").cast("long"), "text").groupBy("block")

    anchor_counts = blocks.applyInArrow(
        lambda rows: _count_anchors(window, rows), _ANCHOR_SCHEMA
    )
    repeated_anchors = (
        anchor_counts.withColumn(
            "passages", F.sum("passages").over(Window.partitionBy("anchor"))
        )
        .filter("passages > 1")
        .select(
            "block", "anchor", (col("passages") > passages_per_anchor).alias("crowded")
        )
    )
    unseen_windows = (
        blocks.cogroup(repeated_anchors.groupBy("block"))
        .applyInArrow(
            lambda rows, anchors: _route_passages(window, rows, anchors),
            _PASSAGE_SCHEMA,
        )
        .repartition("route")
        .sortWithinPartitions("route", col("doc_id").asc_nulls_last(), "start")
        .drop("doc_id")
        .mapInArrow(partial(_search_shards, window, shard_bytes), _FINDING_SCHEMA)
    )
    findings = unseen_windows.unionByName(
        repeated_anchors.drop("crowded"), allowMissingColumns=True
    )
    return blocks.cogroup(findings.groupBy("block")).applyInArrow(
        lambda rows, block_findings: _remove_duplicate_spans(
            window, rows, block_findings
        ),
        _RESULT_SCHEMA,
    )


class _Block:
    """A block's documents in corpus order, split into passages at block-relative word offsets."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0]
        self.doc_ids = docs["doc_id"].combine_chunks()
        self.words = Words.of(docs["text"].combine_chunks())
        self.word_hashes = self.words.hashes()

        ngram_size = math.ceil(window / 3)
        min_hashes = _sliding_minimum(
            arrays.ngram_hashes(self.word_hashes, ngram_size), window - ngram_size + 1
        )
        window_starts = np.flatnonzero(self.words.remaining() >= window)
        anchors = min_hashes[window_starts].view(np.int64)
        indices = np.arange(len(window_starts))
        is_run_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(
            window_starts - indices
        )
        offset_in_run = indices - np.maximum.accumulate(indices * is_run_start)
        first_windows = np.flatnonzero(offset_in_run % _WINDOWS_PER_PASSAGE == 0)

        self.anchors = anchors[first_windows]
        self.starts = window_starts[first_windows]
        self.n_windows = np.diff(first_windows, append=len(window_starts))

    def has_anchor(self, anchors: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the passages whose anchor is in ``anchors``."""
        return pc.is_in(self.anchors, anchors.combine_chunks()).to_numpy(
            zero_copy_only=False
        )


def _count_anchors(window: int, docs: pa.Table) -> pa.Table:
    block = _Block(docs, window)
    anchors, anchor_indices = np.unique(block.anchors, return_inverse=True)
    counts = np.bincount(
        anchor_indices, 1 + _may_have_internal_repeats(window, block)
    ).astype(np.int32)
    block_ids = pa.repeat(block.number, len(anchors))
    return pa.table({"anchor": anchors, "block": block_ids, "passages": counts})


def _route_passages(
    window: int, docs: pa.Table, repeated_anchors: pa.Table
) -> pa.Table:
    block = _Block(docs, window)
    is_skewed = block.has_anchor(
        repeated_anchors["anchor"].filter(repeated_anchors["crowded"])
    )
    route_by_anchor = block.has_anchor(repeated_anchors["anchor"]) & ~is_skewed
    window_starts = arrays.expand_ranges(
        block.starts[is_skewed], block.n_windows[is_skewed]
    )
    window_routes = arrays.ngram_hashes(block.word_hashes, window)[window_starts].view(
        np.int64
    )

    starts = np.concatenate([block.starts[route_by_anchor], window_starts])
    routes = np.concatenate([block.anchors[route_by_anchor], window_routes])
    lengths = (
        np.concatenate([block.n_windows[route_by_anchor], np.ones_like(window_starts)])
        + window
        - 1
    )
    words = block.words.strings().take(arrays.expand_ranges(starts, lengths))
    texts = pc.binary_join(
        arrays.to_list_array(arrays.lengths_to_offsets(lengths), words), " "
    )
    passages = {
        "route": routes,
        "doc_id": block.doc_ids.take(block.words.owners()[starts]),
        "block": pa.repeat(block.number, len(starts)),
        "start": starts.astype(np.int32),
        "text": texts,
    }
    return pa.table(passages).filter(_is_first_occurrence(texts.dictionary_encode()))


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted passages into shards and yield the unseen windows of each.

    When a route crosses a shard boundary, its earlier passages are carried over and indexed again.
    """
    carryover_texts = pa.array([], pa.string())
    carryover_route = None
    for batch in batches:
        for row_slice in arrays.iter_row_slices(batch["text"], shard_bytes):
            shard = batch[row_slice]
            texts = pa.concat_arrays([carryover_texts, shard["text"].cast(pa.string())])
            new_windows = _find_unseen_windows(window, texts)[len(carryover_texts) :]
            findings = {
                "block": shard["block"],
                "start": shard["start"],
                "new_windows": new_windows,
            }
            yield pa.record_batch(findings).filter(new_windows != 0)

            routes = shard["route"].to_numpy()
            if routes[-1] != carryover_route:
                texts = texts[
                    len(carryover_texts) + np.searchsorted(routes, routes[-1]) :
                ]
            carryover_texts = texts.unique()
            carryover_route = routes[-1]


def _remove_duplicate_spans(
    window: int, docs: pa.Table, findings: pa.Table
) -> pa.Table:
    block = _Block(docs, window)
    words = block.words
    is_candidate = block.has_anchor(findings["anchor"].drop_null())
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[
        arrays.expand_ranges(block.starts[is_candidate], block.n_windows[is_candidate])
    ] = True
    starts, bitmasks = (
        findings[name].drop_null().to_numpy() for name in ("start", "new_windows")
    )
    passage_indices, window_offsets = np.nonzero(
        bitmasks[:, None] >> np.arange(_WINDOWS_PER_PASSAGE) & 1
    )
    is_duplicate[starts[passage_indices] + window_offsets] = False

    duplicate_starts = np.flatnonzero(is_duplicate)
    is_removed = arrays.range_mask(
        len(words), duplicate_starts, duplicate_starts + window
    )
    retained_offsets = arrays.lengths_to_offsets(~is_removed)[words.offsets]
    retained_words = arrays.to_list_array(
        retained_offsets, words.strings().filter(~is_removed)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts(),
            "n_removed": words.counts() - np.diff(retained_offsets),
            "removed": arrays.mask_to_spans(is_removed, words.offsets),
            "text": pc.binary_join(retained_words, " "),
        }
    )


def _may_have_internal_repeats(window: int, block: _Block) -> np.ndarray:
    """Flag passages that may contain a window twice (e.g. periodic text). These count as two."""
    window_starts = arrays.expand_ranges(block.starts, block.n_windows)
    hashes = arrays.ngram_hashes(block.word_hashes, window)[window_starts].astype(
        np.uint32
    )
    keys = np.sort(
        np.repeat(np.arange(len(block.starts)), block.n_windows) << 32 | hashes
    )
    return (
        np.bincount(
            keys[~arrays.run_start_mask(keys)] >> 32, minlength=len(block.starts)
        )
        > 0
    )


def _find_unseen_windows(window: int, passages: pa.Array) -> np.ndarray:
    """Return a bitmask per passage marking the windows with no earlier occurrence in the list."""
    encoded = passages.dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, " ")
    offsets = words.offsets.to_numpy().astype(int)
    symbols = words.values.dictionary_encode().indices.to_numpy() + 1
    text = np.insert(symbols.astype(int), offsets[1:], SEPARATOR)
    index = FMIndex(text)

    passage_ids = encoded.indices.to_numpy()
    is_first = _is_first_occurrence(encoded)
    starts = offsets[passage_ids] + passage_ids
    lengths = np.diff(offsets)[passage_ids]
    # A passage's own indexed copy counts as an earlier match for all but its first occurrence.
    limits = starts + ~is_first
    min_ends = np.full(len(passages), window)
    min_ends[is_first] = _first_repeat_ends(
        window, index, text, starts[is_first], lengths[is_first]
    )

    new_windows = (1 << (lengths - window + 1)) - 1
    active = np.flatnonzero(lengths >= min_ends)
    ends = lengths[active]
    while len(active):
        match_lengths = index.matching_statistics(
            text, starts[active] + ends, ends, limits[active] + ends
        )
        n_duplicates = np.maximum(match_lengths - window + 1, 0)
        new_windows[active] &= ~(((1 << n_duplicates) - 1) << (ends - match_lengths))
        # The next relevant interval must contain a window that starts before this match.
        ends = ends - np.maximum(n_duplicates, 1)
        still_active = ends >= min_ends[active]
        active = active[still_active]
        ends = ends[still_active]
    return new_windows.astype(np.int32)


def _first_repeat_ends(
    window: int,
    index: FMIndex,
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the end offset of each indexed passage's first duplicate window.

    The offset exceeds the passage length if there is none. Any window containing an unseen
    substring is itself unseen, so the search skips those windows.
    """
    ends = np.full(len(starts), window)
    active = np.arange(len(starts))
    while len(active):
        query_ends = starts[active] + ends[active]
        match_lengths = index.matching_statistics(
            text, query_ends, np.full(len(active), window), query_ends
        )
        ends[active] += window - match_lengths
        active = active[(match_lengths < window) & (ends[active] <= lengths[active])]
    return ends


def _is_first_occurrence(encoded: pa.DictionaryArray) -> np.ndarray:
    """Flag each value's first occurrence. Relies on Arrow assigning indices in first-seen order."""
    return arrays.run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of the ``width`` values starting at each position, in place."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
