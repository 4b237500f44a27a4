"""Approximate near-duplicate detection that compares 128-byte signatures instead of texts.

A signature is one byte of each of 128 MinHash values (Broder, "On the resemblance and containment
of documents", 1997; Li and König, "b-Bit Minwise Hashing", 2010), packed into 16 longs. Each long
is also an LSH band: texts that match on any band become a candidate pair. A pair with a similarity
of 0.9 is a candidate with 99.99% probability.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, when

from marketlake.operators.copies import (
    bucket_join,
    expand_pairs,
    group_exact_duplicates,
    shingle_texts,
)
from marketlake.operators.near_copies import SIMILARITY_THRESHOLD
from marketlake.operators.skew import with_group_stats
from marketlake.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

BANDS = 16
BYTES_PER_BAND = 8
PERMUTATIONS = BANDS * BYTES_PER_BAND

_BYTE_COLLISION_PROBABILITY = 1 / 256


def with_signature(shingle_sets: DataFrame) -> DataFrame:
    """Replace a non-empty set of ``shingles`` with its MinHash ``signature``."""
    signature_udf = arrow_udf(_compute_signatures, "array<long>")
    return shingle_sets.withColumn("signature", signature_udf("shingles")).drop(
        "shingles"
    )


def estimate_similar_pairs(
    texts: DataFrame, scope: Sequence[str] = (), threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs ``id_a < id_b`` per scope whose estimated ``similarity`` meets the threshold."""
    members = group_exact_duplicates(
        with_signature(shingle_texts(texts)), scope, "signature"
    )
    banded = members.filter("id = leader").selectExpr(
        *scope, "id", "signature", "posexplode(signature) AS (place, band)"
    )
    bucket_keys = ["band", "place", *scope]
    shared_bands = materialize(
        with_group_stats(
            banded, bucket_keys, "id", having="sharers > 1", sharers=count("*")
        )
    )
    sides = (
        shared_bands.withColumnsRenamed(
            {"id": f"id_{side}", "signature": f"signature_{side}"}
        )
        for side in "ab"
    )
    pairs = (
        bucket_join(*sides, bucket_keys, col("sharers"))
        .filter(col("place") == _first_shared_band())
        .select("id_a", "id_b", *scope, _estimate_similarity().alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
    return expand_pairs(materialize(pairs), members, scope, "similarity")


def _compute_signatures(shingles: pa.Array) -> pa.Array:
    values = shingles.flatten().to_numpy().view(np.uint64)
    offsets = shingles.offsets.to_numpy()
    signatures = np.empty((len(shingles), PERMUTATIONS), np.uint8)

    # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = np.random.PCG64(0).random_raw(PERMUTATIONS) | 1
    for column, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(values * multiplier, offsets[:-1] - offsets[0])
        signatures[:, column] = min_hashes >> 24
    signature_offsets = np.arange(len(shingles) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(signature_offsets, signatures.view("<i8").ravel())


def _first_shared_band() -> Column:
    """Return the first matching band's index, so a pair sharing several bands is scored once."""
    matches = (
        when(expr(f"signature_a[{i}] = signature_b[{i}]"), i) for i in range(BANDS)
    )
    return coalesce(*matches)


def _estimate_similarity() -> Column:
    """Return the fraction of equal bytes in the two signatures, corrected for chance collisions."""
    xor_words = (f"signature_a[{i}] ^ signature_b[{i}]" for i in range(BANDS))
    differing_bytes = reduce(operator.add, map(_nonzero_bytes, xor_words))
    return 1 - differing_bytes / (PERMUTATIONS * (1 - _BYTE_COLLISION_PROBABILITY))


def _nonzero_bytes(word: str) -> Column:
    """Count the nonzero bytes in a 64-bit SQL expression.

    Each byte's high nibble is ORed into its low nibble. Adding 15 then carries unless it is zero.
    """
    nibble_mask = 0x0F0F_0F0F_0F0F_0F0F
    carry_mask = 0x1010_1010_1010_1010
    nibbles = f"((({word}) | shiftrightunsigned({word}, 4)) & {nibble_mask})"
    return expr(f"bit_count(({nibbles} + {nibble_mask}) & {carry_mask})")
