"""Salted joins and group aggregations for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These helpers salt hot keys
explicitly. Rows on the smaller side are replicated only for the salt values that occur for their
key, so rare keys add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from marketlake.runtime import is_broadcastable

SALT_COLUMN = "_salt"
_MIN_SALT_BUCKETS = 32


def shuffle_partition_count(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets, at least one per shuffle partition."""
    return max(shuffle_partition_count(rows), _MIN_SALT_BUCKETS)


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **stats: Column,
) -> DataFrame:
    """Add group aggregates to every row without shuffling a whole group to one partition.

    Equivalent to ``aggregate OVER (PARTITION BY keys)``, but safe for groups of any size.
    ``spread_by`` is hashed to produce the salt and should vary within a group. Only groups that
    satisfy ``having`` are returned. Keys must not be null.
    """
    salted = _with_salt(rows, spread_by)
    replicated_stats = (
        salted.groupBy(*keys)
        .agg(
            collect_set(SALT_COLUMN).alias(SALT_COLUMN),
            *(stat.alias(name) for name, stat in stats.items()),
        )
        .filter(having)
        .withColumn(SALT_COLUMN, explode(SALT_COLUMN))
    )
    return salted.join(replicated_stats, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key, using salting.

    ``spread_by`` names a column of ``rows`` that varies within a key. ``rows`` is read twice.
    """
    salted = _with_salt(rows, spread_by)
    replicated_lookup = (
        salted.select(*keys, SALT_COLUMN).distinct().join(table, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a stored table, broadcasting if small and salting if not."""
    if is_broadcastable(lookup_table):
        return rows.join(broadcast(lookup_table), list(keys), how)
    return salted_lookup(rows, lookup_table, keys, spread_by, how)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        SALT_COLUMN, pmod(xxhash64(spread_by), lit(salt_bucket_count(rows)))
    )
