"""Exact set membership using a Bloom filter cascade, evaluated as a native column expression.

The first filter stores the members. The second stores the first filter's false positives from a
known universe of keys, the third stores the members that are false positives of the second, and so
on until a filter has no false positives. A key in the universe is a member if an odd number of
filters accept it before one rejects it (Larisch et al., "CRLite", 2017). The cascade grows linearly
with the number of members and only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from marketlake.runtime import materialize

# Each filter is sized so that the key count shrinks by this factor at the next level.
SHRINK_FACTOR = 8.0


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, with hash functions seeded by ``level``."""

    level: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, count: int, error_rate: float, level: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for its ``count`` values."""
        n_probes = max(1, math.ceil(-math.log2(error_rate)))
        n_words = math.ceil(count * n_probes / math.log(2) / 64)
        probe = explode(sequence(lit(1), lit(n_probes))).alias("probe")
        bit = _bit_index(col("key"), col("probe"), level, n_words)
        words_by_index = dict(
            keys_df.select("key", probe)
            .select(bit.alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
            .collect()
        )
        return cls(
            level,
            n_probes,
            tuple(words_by_index.get(index, 0) for index in range(n_words)),
        )

    def accepts(self, key: Column) -> Column:
        # A single string, which the optimizer constant-folds into an array, is much cheaper to
        # pass to Spark than one literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.level, len(self.words))
            return getbit(get(words, shiftright(bit, 6)), bit % 64) == 1

        return forall(lit(list(range(1, self.probes + 1))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact only for the members and universe it was built from."""

    filters: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        shrink: float = SHRINK_FACTOR,
    ) -> BloomCascade:
        """Build a cascade from two DataFrames, each with a non-null ``key`` column.

        The inputs may overlap and contain duplicates. The universe is only counted and filtered:
        just the keys accepted by the first filter are shuffled, after map-side deduplication.
        """
        included_df = materialize(members_df.select("key").distinct())
        candidates_df = universe_df.select("key")
        n_candidates = universe_df.count()
        filters: list[BloomFilter] = []
        while n_included := included_df.count():
            error_rate = min(n_included / max(n_candidates, 1), 1.0) / shrink
            filters.append(
                BloomFilter.of(included_df, n_included, error_rate, len(filters))
            )
            accepted_df = candidates_df.filter(filters[-1].accepts(col("key")))
            false_positives_df = (
                _exclude_members(accepted_df, included_df)
                if len(filters) == 1
                else accepted_df
            )
            included_df, candidates_df, n_candidates = (
                materialize(false_positives_df),
                included_df,
                n_included,
            )
        return cls(tuple(filters))

    def contains(self, key: Column) -> Column:
        rejections = (
            when(~bloom.accepts(key), bloom.level % 2 == 1) for bloom in self.filters
        )
        return coalesce(*rejections, lit(len(self.filters) % 2 == 1))


def _bit_index(key: Column, probe: Column, level: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(level), probe, key), lit(64 * n_words)).cast("int")


def _exclude_members(keys_df: DataFrame, members_df: DataFrame) -> DataFrame:
    combined_df = keys_df.withColumn("member", lit(False)).union(
        members_df.withColumn("member", lit(True))
    )
    membership_df = combined_df.groupBy("key").agg(bool_or("member").alias("member"))
    return membership_df.filter("NOT member").select("key")
