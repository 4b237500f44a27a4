"""Exact-duplicate grouping, applied by both near-duplicate search methods before comparing texts.

Expensive steps process a single representative row per group, its ``leader``, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketlake.functions.parsing import evaluate_once
from marketlake.functions.text import shingle_hashes, words
from marketlake.operators.skew import join_lookup, salt_bucket_count, with_group_stats
from marketlake.runtime import is_broadcastable, materialize

SHINGLE_WIDTH = 5
ROWS_PER_TILE = 1_000


def shingle_texts(texts: DataFrame, width: int = SHINGLE_WIDTH) -> DataFrame:
    """Replace ``text`` with its ``shingles``. Texts with no words cannot match and are dropped."""
    return (
        texts.withColumn("text", evaluate_once(words(col("text"))))
        .filter("size(text) > 0")
        .withColumn("shingles", shingle_hashes(col("text"), width))
        .drop("text")
    )


def group_exact_duplicates(
    rows: DataFrame, scope: Sequence[str], content_col: str
) -> DataFrame:
    """Map each ``id`` to its ``leader``, the smallest id in its scope with the same content.

    The result is materialized, and ``content_col`` is null for all rows except leaders.
    """
    # The hash comes first in the key because Spark sorts numbers much faster than arrays.
    hashed = materialize(rows.withColumn("hash", xxhash64(content_col)))
    grouped = with_group_stats(
        hashed, ["hash", *scope, content_col], "id", leader=F.min("id")
    )
    leader_content = f"IF(id = leader, {content_col}, NULL) AS {content_col}"
    return materialize(grouped.selectExpr(*scope, "id", "leader", leader_content))


def expand_pairs(
    links: DataFrame, members: DataFrame, scope: Sequence[str], score: str
) -> DataFrame:
    """Expand scored leader pairs into all member id pairs; exact duplicates get a score of 1.

    The output is inherently quadratic in group size, so large groups are split across many tasks.
    Cleaning and clustering operate on leaders and never call this.
    """
    group_key = [*scope, "leader"]
    self_links = members.filter("id <> leader").select(group_key).distinct()
    self_links = self_links.selectExpr(
        *scope, "leader AS id_a", "leader AS id_b", f"1.0D AS {score}"
    )
    tiles_per_group = least(
        ceil(count("*") / ROWS_PER_TILE), lit(salt_bucket_count(members))
    )
    large_groups = materialize(
        members.groupBy(group_key)
        .agg(tiles_per_group.alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = coalesce("tiles", lit(1))
    salted_members = join_lookup(
        members.select(*group_key, "id"), large_groups, group_key, "id", "left"
    )
    salted_members = salted_members.select(
        *group_key, pmod(xxhash64("id"), num_tiles).alias("tile"), "id"
    )

    def join_members(
        rows: DataFrame, leader_col: str, member_col: str, salt_by: str
    ) -> DataFrame:
        """Join leaders to their salted members, replicating each leader's rows to every tile."""
        rows = rows.withColumn("leader", col(leader_col))
        # Materialize first, because a non-broadcast lookup reads its input twice.
        rows = rows if is_broadcastable(large_groups) else materialize(rows)
        return (
            join_lookup(rows, large_groups, group_key, salt_by, "left")
            .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
            .join(
                salted_members.toDF(*group_key, "tile", member_col),
                [*group_key, "tile"],
            )
            .drop("leader", "tiles", "tile")
        )

    left_expanded = join_members(
        links.select(self_links.columns).union(self_links),
        "id_a",
        "one",
        salt_by="id_b",
    )
    return (
        join_members(left_expanded, "id_b", "other", salt_by="one")
        .filter("id_a <> id_b OR one < other")
        .selectExpr(
            *scope, "least(one, other) AS id_a", "greatest(one, other) AS id_b", score
        )
    )


def bucket_join(
    few: DataFrame, many: DataFrame, bucket: Sequence[str], bucket_size: Column
) -> DataFrame:
    """Join rows within each bucket, keeping pairs where ``id_a`` is less than ``id_b``.

    Spark's skew handling only considers size in bytes, but a bucket's join cost grows much faster.
    For large buckets, ``many`` is therefore salted into tiles and ``few`` is replicated to each.
    ``bucket_size`` may be an overestimate.
    """
    num_tiles = least(ceil(bucket_size / ROWS_PER_TILE), lit(salt_bucket_count(many)))
    replicated = few.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    id_col = "id_a" if "id_a" in many.columns else "id_b"
    salted = many.withColumn("tile", pmod(xxhash64(id_col), num_tiles))
    return replicated.join(salted, [*bucket, "tile"]).filter("id_a < id_b")
