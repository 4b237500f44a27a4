"""Exact set similarity join on Jaccard similarity.

Candidates come from prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search", 2007). With every set's shingles ordered by ascending frequency, two similar sets must
share a shingle in their prefixes, so only those are used as join keys and boilerplate never forms
a bucket. Candidates are then verified against the full sets, so there are no false negatives or
false positives.

In every pair, side ``a`` is the one with the smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from marketlake.operators.copies import bucket_join
from marketlake.operators.skew import join_lookup, with_group_stats
from marketlake.runtime import is_broadcastable, materialize, materialize_with_metrics

Side = Literal["a", "b"]


class PrefixFilter:
    """A prefix index for self-joining distinct sets, given as ``id`` and ``shingles``.

    ``bucket`` lists the join keys that two entries must share to be compared. ``busiest_bucket``
    is an upper bound on the entries per side in any bucket that can produce a pair.
    """

    def __init__(
        self, shingle_sets: DataFrame, scope: Sequence[str], threshold: float
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._scope = list(scope)
        self._threshold = Fraction(str(threshold))
        self._sets, metrics = materialize_with_metrics(
            self._with_prefixes(shingle_sets),
            busiest=expr("max(get(prefix, short_prefix - 1).frequency)"),
        )
        self.bucket = [*scope, "shingle", "a_is_shorter"]
        self.busiest_bucket = metrics["busiest"] or 0

    def all_links(self) -> DataFrame:
        """Return every pair ``id_a``, ``id_b`` whose ``jaccard`` is at or above the threshold."""
        return self.links(self.entries("a"), self.entries("b"))

    def prefixes(self) -> DataFrame:
        """Return each set's ``id`` with one row for every ``shingle`` in its prefix."""
        return self._sets.selectExpr(
            *self._scope, "id", "explode(prefix.shingle) AS shingle"
        )

    def entries(self, side: Side) -> DataFrame:
        """Return an index entry for each set and bucket where it can be the given side of a pair.

        For shingles beyond its short prefix, a set can only be the longer one of a pair.
        """
        as_longer_set = "array(false)" if side == "a" else "array(true)"
        roles = f"IF(place < short_prefix, array(true, false), {as_longer_set})"
        entries = self._sets.selectExpr("*", "posexplode(prefix) AS (place, entry)")

        # A shingle more frequent than every short-prefix shingle cannot produce a candidate pair.
        return entries.filter(col("entry.frequency") <= self.busiest_bucket).selectExpr(
            *self._scope,
            "entry.shingle",
            "entry.frequency",
            *(
                f"{name} AS {name}_{side}"
                for name in ("id", "size", "parity", "unshared")
            ),
            f"explode({roles}) AS a_is_shorter",
        )

    def links(
        self, small_side: DataFrame, large_side: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Join opposite-side entries by bucket and return similar pairs meeting ``condition``."""
        num, denom = self._threshold.as_integer_ratio()

        # Each differing parity bit implies at least one shingle in the symmetric difference.
        parity_bound = "unshared_a + unshared_b + bit_count(parity_a ^ parity_b)"
        min_difference = f"greatest({parity_bound}, abs(size_a - size_b))"
        candidates = (
            bucket_join(small_side, large_side, self.bucket, col("frequency"))
            .filter(f"a_is_shorter = (size_a <= size_b) AND {condition}")
            .filter(
                f"{denom + num}L * {min_difference} <= {denom - num}L * (size_a + size_b)"
            )
            .select("id_b", "id_a", *self._scope, "size_a", "size_b")
            .distinct()
        )
        shared_shingles = self._sets.select(*self._scope, "id", "shared")
        if not is_broadcastable(shared_shingles):
            # A non-broadcast lookup reads its input twice, which would recompute the bucket join.
            candidates = materialize(candidates)
        # Heavy duplication skews these joins: a few sets appear in nearly every candidate pair.
        for side, other in ("ab", "ba"):
            lookup = shared_shingles.toDF(*self._scope, f"id_{side}", side)
            candidates = join_lookup(
                candidates, lookup, [*self._scope, f"id_{side}"], f"id_{other}"
            )
        return (
            candidates.withColumn("common", expr("size(array_intersect(a, b))"))
            .withColumn("either", expr("size_a + size_b - common"))
            .filter(f"{denom}L * common >= {num}L * either")
            .selectExpr(*self._scope, "id_a", "id_b", "common / either AS jaccard")
        )

    def _with_prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Compute prefixes for the sets that share enough shingles to have a possible match.

        Two similar sets have a shingle that is in the ``prefix`` of the longer one and among the
        first ``short_prefix`` of the shorter. Shingles unique to one set are dropped, which
        prunes most sets entirely.
        """
        exploded = shingle_sets.selectExpr(
            *self._scope, "id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        shared_shingles = with_group_stats(
            exploded,
            ["shingle", *self._scope],
            "id",
            having="frequency > 1",
            frequency=count("*"),
        )
        overlap_with_shorter = _ceil_product_sql(self._threshold, "size")
        overlap_with_longer = _ceil_product_sql(
            2 * self._threshold / (1 + self._threshold), "size"
        )
        return (
            shared_shingles.groupBy("id", *self._scope, "size")
            .agg(
                expr("sort_array(collect_list(struct(frequency, shingle))) AS ordered"),
                expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS parity"),
            )
            .filter(f"size(ordered) >= {overlap_with_shorter}")
            .selectExpr(
                *self._scope,
                "id",
                "size",
                "parity",
                "size - size(ordered) AS unshared",
                "ordered.shingle AS shared",
                f"slice(ordered, 1, size(ordered) - {overlap_with_shorter} + 1) AS prefix",
                f"size(ordered) - {overlap_with_longer} + 1 AS short_prefix",
            )
        )


def _ceil_product_sql(ratio: Fraction, column: str) -> str:
    """Return SQL for ``ceil(ratio * column)``, using integers to keep the threshold exact."""
    return f"int(({ratio.numerator}L * {column} + {ratio.denominator - 1}) div {ratio.denominator})"
