"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature consists of ``chunks * chunk_size`` MinHash values, each truncated to 16 bits. The
fraction of positions where two signatures differ approximates the Jaccard distance of their sets.
If they differ in fewer than ``chunks * (errors + 1)`` positions, then by the pigeonhole principle
some chunk differs in at most ``errors``. Indexing each chunk under every combination of that many
masked positions therefore guarantees that all such pairs share a key (Li and König, "b-Bit
Minwise Hashing", 2010; Norouzi, Punjani and Fleet, "Multi-Index Hashing", 2012).

Signatures of similar sets can exceed that distance by chance. They almost always still share a
key, so candidate pairs are filtered with a slightly higher distance threshold.

Rather than enumerating pairs, the join merges them into candidate clusters, within which matches
are verified against the full shingle sets. Both steps use :mod:`marketlake.llm.linking`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, greatest, lit

from marketlake.llm import arrays
from marketlake.llm.frames import batched_text_udf
from marketlake.llm.linking import LINKS_PER_TASK, Linker, Relation, merge_buckets
from marketlake.llm.words import Words
from marketlake.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
FALSE_NEGATIVE_RATE = 1e-6
DOCS_PER_TILE = 4_096

# Documents with more shingles than this get a higher weight, so fewer fit in a verification tile.
_SHINGLES_PER_DOC = 256
_SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class HammingIndex:
    """Signature chunking scheme. The default joins all pairs within distance 47 of 120 positions.

    At similarity 0.75, the mean distance is 30 and the chance of sharing no key is 1 in 30 billion.
    """

    chunks: int = 24
    chunk_size: int = 5
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
    ) -> HammingIndex:
        """Return the default index, with smaller chunks if needed to meet the false negative rate."""
        default = cls()
        for size in range(default.chunk_size, default.errors, -1):
            index = cls(default.length // size, size)
            if index.chance_apart(similarity) <= false_negative_rate:
                return index
        raise ValueError(
            f"a similarity of {similarity} needs an index with a longer signature"
        )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def chance_apart(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity share no key."""
        return (
            _hamming_tail_probability(self.errors, self.chunk_size, similarity)
            ** self.chunks
        )

    def screen_distance(self, similarity: float, false_negative_rate: float) -> int:
        """Return the smallest threshold >= ``max_distance`` that meets the false negative rate."""
        distances = range(self.max_distance, self.length + 1)
        return next(
            d
            for d in distances
            if _hamming_tail_probability(d, self.length, similarity)
            <= false_negative_rate
        )

    def keys(self, signatures: pa.Array) -> pa.ListArray:
        """Return each signature's bucket keys: one hash per chunk and set of masked positions."""
        minhashes = self._symbols(signatures).reshape(-1, self.chunks, self.chunk_size)
        subsets = list(
            combinations(range(self.chunk_size), self.chunk_size - self.errors)
        )
        table_ids = np.arange(self.chunks * len(subsets), dtype=np.uint64)
        keys = arrays.mix64(table_ids + 1).reshape(self.chunks, len(subsets))
        for positions in zip(*subsets, strict=True):
            keys = arrays.combine_hashes(keys, minhashes[:, :, positions])
        offsets = np.arange(len(signatures) + 1) * len(table_ids)
        return arrays.to_list_array(offsets, arrays.mix64(keys).ravel().view(np.int64))

    def within_distance(
        self, signatures: pa.Array, distance: int | None = None
    ) -> Relation:
        minhashes = self._symbols(signatures)
        distance = self.max_distance if distance is None else distance

        def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = minhashes[candidates] != minhashes[query]
            return mismatches.view(np.uint8).sum(axis=1, dtype=np.uint16) <= distance

        return match_candidates

    def _symbols(self, signatures: pa.Array) -> np.ndarray:
        return (
            arrays.to_utf8_buffer(signatures)[0]
            .view(_SIGNATURE_DTYPE)
            .reshape(-1, self.length)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    index: HammingIndex | None = None,
    docs_per_tile: int = DOCS_PER_TILE,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its
    distinct n-grams of ``shingle_words`` words, stored as 64-bit hashes; a shorter document forms a
    single shingle. Documents match if their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the minimum id in the connected component, and that document is kept.

    There are no false positives. Pairs exactly at ``similarity`` are missed at roughly
    ``false_negative_rate``, and more similar pairs far less often. If ``index`` is not given, it is
    derived from these two parameters.

    Null or blank text has an empty shingle set and no matches. Rows with a null id have no matches
    and are kept. Rows with the same id share their matches and component. Other columns are
    ignored. ``docs_per_tile`` and ``links_per_task`` only affect the execution plan.
    """
    index = index or HammingIndex.for_similarity(similarity, false_negative_rate)
    texts = docs.select(col("doc_id").cast("long"), col("text").alias("payload"))
    minhash_udf = batched_text_udf(
        partial(_compute_minhash_signatures, shingle_words, index.length),
        "n_shingles long, payload binary",
    )
    signatures = materialize(
        texts.select("doc_id", minhash_udf("payload").alias("s")).select(
            "doc_id", "s.*"
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")

    keys = explode_outer(batched_text_udf(index.keys, "array<long>")("payload"))
    groups = merge_buckets(
        valid_signatures.select(keys.alias("bucket"), "doc_id"), docs_per_tile
    )
    hamming_filter = partial(
        index.within_distance,
        distance=index.screen_distance(similarity, false_negative_rate),
    )
    hamming_linker = Linker(
        valid_signatures, hamming_filter, docs_per_tile, links_per_task
    )
    candidate_clusters = hamming_linker.components(groups.withColumn("weight", lit(1)))

    weight = greatest(col("n_shingles") / _SHINGLES_PER_DOC, lit(1))
    candidates = (
        candidate_clusters.join(valid_signatures, "doc_id")
        .groupBy("doc_id", col("component").alias("group"))
        .agg(F.sum(weight).alias("weight"))
    )
    jaccard_filter = partial(
        _build_jaccard_relation, shingle_words, Fraction(str(similarity))
    )
    verified_clusters = Linker(
        texts, jaccard_filter, docs_per_tile, links_per_task
    ).components(candidates)

    component = coalesce("component", "doc_id")
    return signatures.join(
        broadcast_if_small(verified_clusters), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicates` marks as kept, unchanged."""
    duplicates = materialize(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _hamming_tail_probability(distance: int, n_hashes: int, similarity: float) -> float:
    """Return the probability that more than ``distance`` of ``n_hashes`` MinHash values differ."""
    return sum(
        math.comb(n_hashes, n) * (1 - similarity) ** n * similarity ** (n_hashes - n)
        for n in range(distance + 1, n_hashes + 1)
    )


def _shingle_sets(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets."""
    words = Words.of(texts, lower=True)
    counts = words.counts()
    # Zero-pad each text so that shingles never span two texts and short texts get a full shingle.
    padding = np.repeat(words.offsets[1:], shingle_words)
    ngrams = arrays.ngram_hashes(np.insert(words.hashes(), padding, 0), shingle_words)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(counts))
    ends = starts + np.maximum(counts - shingle_words + 1, counts > 0)
    sorted_shingles = (
        np.sort(ngrams[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    sets = [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_shingles]
    return np.concatenate(sets), arrays.lengths_to_offsets(list(map(len, sets)))


def _compute_minhash_signatures(
    shingle_words: int, length: int, texts: pa.Array
) -> pa.StructArray:
    shingles, offsets = _shingle_sets(shingle_words, texts)
    sizes = np.diff(offsets)
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    seeds = (
        arrays.mix64(np.arange(1, length + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    minhashes = np.zeros((len(texts), length), _SIGNATURE_DTYPE)
    permuted = np.empty_like(values)
    for position, (mask, multiplier) in enumerate(seeds):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= multiplier | 1
        minhashes[non_empty, position] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
    signatures = pa.array([row.tobytes() for row in minhashes], pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(sizes), signatures], ["n_shingles", "payload"]
    )


def _build_jaccard_relation(
    shingle_words: int, similarity: Fraction, texts: pa.Array
) -> Relation:
    parts = [
        _shingle_sets(shingle_words, texts[row_slice])
        for row_slice in arrays.iter_row_slices(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    shingles = pa.array(np.concatenate([shingles for shingles, _ in parts]))
    shingle_ids, offsets = (
        shingles.dictionary_encode().indices.to_numpy(),
        arrays.lengths_to_offsets(sizes),
    )
    doc_freq = np.bincount(shingle_ids)
    # Shingles that occur in only one document cannot contribute to an intersection.
    is_shared = doc_freq[shingle_ids] > 1
    shingle_ids, offsets = (
        shingle_ids[is_shared],
        arrays.lengths_to_offsets(is_shared)[offsets],
    )
    n_shared = np.diff(offsets)
    in_query = np.zeros(len(doc_freq), bool)

    def meets_threshold(
        intersection: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[query] + sizes[candidates] - intersection
        return (intersection > 0) & (
            intersection * similarity.denominator >= union * similarity.numerator
        )

    def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(n_shared[query], n_shared[candidates]), query, candidates
        )
        to_verify = candidates[is_match]
        query_shingles = shingle_ids[offsets[query] : offsets[query + 1]]
        in_query[query_shingles] = True
        hits = in_query[
            shingle_ids[arrays.expand_ranges(offsets[to_verify], n_shared[to_verify])]
        ]
        in_query[query_shingles] = False
        intersection = np.add.reduceat(
            hits, arrays.lengths_to_offsets(n_shared[to_verify])[:-1], dtype=int
        )
        is_match[is_match] = meets_threshold(intersection, query, to_verify)
        return is_match

    return match_candidates
