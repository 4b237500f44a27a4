"""Near-duplicate text detection: similar pairs, deduplication and story clustering.

Exact duplicates are grouped first, and one representative of each group, its ``leader``, goes
through an exact similarity join. Many slightly different copies of one story would still create a
hot bucket in that join. Deduplication and clustering do not need all of its pairs, so they first
compare each text with its buckets' heads (their few smallest ids) and run the full comparison
only for unresolved cases. The results remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from marketlake.operators.copies import (
    expand_pairs,
    group_exact_duplicates,
    shingle_texts,
)
from marketlake.operators.graph import connected_components
from marketlake.operators.prefix_filter import PrefixFilter, Side
from marketlake.operators.ranking import top_per_large_group
from marketlake.operators.skew import salted_lookup, with_group_stats
from marketlake.runtime import materialize

SIMILARITY_THRESHOLD = 0.8
HOT_BUCKET_SIZE = 1_000
BUCKET_HEADS = 8


class NearDuplicateIndex:
    """An index over a table of ``id`` and ``text``, with one row for each id in each ``scope``.

    Texts are compared within their scope only. Building the index runs Spark jobs.
    """

    def __init__(
        self,
        texts: DataFrame,
        scope: Sequence[str] = (),
        threshold: float = SIMILARITY_THRESHOLD,
        crowded_bucket: int = HOT_BUCKET_SIZE,
    ) -> None:
        self._scope = list(scope)
        self._members = group_exact_duplicates(shingle_texts(texts), scope, "shingles")
        self._leaders = PrefixFilter(
            self._members.filter("id = leader"), scope, threshold
        )
        self._crowded = self._leaders.busiest_bucket > crowded_bucket

    def pairs(self) -> DataFrame:
        """Return every pair ``id_a < id_b`` whose ``jaccard`` is at or above the threshold."""
        return expand_pairs(
            self._leaders.all_links(), self._members, self._scope, "jaccard"
        )

    def redundant_ids(self) -> DataFrame:
        """Return each ``id`` that has lower-id near duplicates, with any as ``duplicate_of``."""
        exact_duplicates = self._members.filter("id <> leader").select(
            *self._scope, "id", "leader"
        )
        near_duplicates = self._partners(smallest=False).select(
            *self._scope, "id_b", "partner"
        )
        return exact_duplicates.union(near_duplicates).toDF(
            *self._scope, "id", "duplicate_of"
        )

    def originals(self) -> DataFrame:
        """Return the :meth:`redundant_ids`, with the smallest matching id as ``duplicate_of``."""
        return (
            self._for_members(
                self._partners(smallest=True).withColumnRenamed("id_b", "id")
            )
            .selectExpr(*self._scope, "id", "coalesce(partner, leader) AS duplicate_of")
            .filter("duplicate_of < id")
        )

    def stories(self) -> DataFrame:
        """Cluster near duplicates transitively, adding each story's smallest id and size.

        ``survives`` is true if a row has no direct near duplicate with a smaller id.
        """
        if self._crowded:
            edges = self._spanning_links()
            matches = self._partners(smallest=False)
        else:
            edges = materialize(self._leaders.all_links())
            matches = self._smallest_of(edges)
        leaders = self._components(edges).join(
            matches.withColumnRenamed("id_b", "id"), [*self._scope, "id"], "left"
        )
        clustered = self._for_members(leaders).selectExpr(
            *self._scope,
            "id",
            "coalesce(component, leader) AS component",
            "id = leader AND partner IS NULL AS survives",
        )
        return with_group_stats(
            materialize(clustered),
            [*self._scope, "component"],
            spread_by="id",
            having="story_size > 1",
            story_id=F.min("id"),
            story_size=count("*"),
        ).select(*self._scope, "id", "story_id", "story_size", "survives")

    @cached_property
    def _heads(self) -> DataFrame:
        entries = self._leaders.entries("a")
        bucket_keys = self._leaders.bucket
        return materialize(
            top_per_large_group(entries, bucket_keys, ["id_a"], BUCKET_HEADS)
        )

    @cached_property
    def _links_to_heads(self) -> DataFrame:
        return materialize(self._leaders.links(self._heads, self._leaders.entries("b")))

    def _partners(self, smallest: bool) -> DataFrame:
        """Return each leader ``id_b`` that matches a lower-id leader, with one as ``partner``."""
        leaders = self._leaders
        if not self._crowded:
            return self._smallest_of(leaders.all_links())

        # Heads are already compared, so a first or smaller match must follow a bucket's last head.
        head_matches = self._smallest_of(self._links_to_heads)
        last_heads = self._heads.filter(col("rank") == BUCKET_HEADS)
        cutoffs = last_heads.selectExpr(*leaders.bucket, "id_a AS horizon")
        unresolved = (
            salted_lookup(leaders.entries("b"), cutoffs, leaders.bucket, "id_b")
            .join(head_matches, [*self._scope, "id_b"], "left")
            .filter("horizon < coalesce(partner, id_b)")
        )
        if not smallest:
            unresolved = unresolved.filter("partner IS NULL")
        new_pairs = leaders.links(
            unresolved, leaders.entries("a"), "id_a < coalesce(partner, id_b)"
        )
        return self._smallest_of(self._links_to_heads.union(new_pairs))

    def _spanning_links(self) -> DataFrame:
        """Return enough edges to connect every story without enumerating all of its pairs.

        Edges to the bucket heads connect most of a large cluster. After that, two entries of a
        bucket need comparing only if at least one is outside the largest component that has a
        member in the bucket.
        """
        scope, leaders = self._scope, self._leaders
        head_components = materialize(self._components(self._links_to_heads))
        sized = with_group_stats(
            head_components, [*scope, "component"], "id", weight=count("*")
        )
        prefixes = with_group_stats(
            leaders.prefixes().join(materialize(sized), [*scope, "id"]),
            [*scope, "shingle"],
            spread_by="id",
            largest=F.max(struct("weight", "component"))["component"],
        )
        largest = materialize(
            prefixes.filter("component = largest").select(*scope, "shingle", "id")
        )

        def get_entries(side: Side, in_largest: bool) -> DataFrame:
            members = largest.withColumnRenamed("id", f"id_{side}")
            how = "left_semi" if in_largest else "left_anti"
            return leaders.entries(side).join(members, members.columns, how)

        b_outside = leaders.links(
            get_entries("b", in_largest=False), leaders.entries("a")
        )
        a_outside = leaders.links(
            get_entries("a", in_largest=False), get_entries("b", in_largest=True)
        )
        known_edges = head_components.selectExpr(
            *scope, "component AS id_a", "id AS id_b"
        )
        return known_edges.union(b_outside.union(a_outside).select(known_edges.columns))

    def _components(self, pairs: DataFrame) -> DataFrame:
        edges = pairs.selectExpr(*self._scope, "id_b AS a", "id_a AS b")
        return connected_components(edges, self._scope).withColumnRenamed("node", "id")

    def _smallest_of(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("id_b", *self._scope).agg(F.min("id_a").alias("partner"))

    def _for_members(self, leaders: DataFrame) -> DataFrame:
        """Left join every member to ``leaders`` on its leader's ``id``."""
        members = self._members.drop("shingles")
        lookup = leaders.withColumnRenamed("id", "leader")
        return salted_lookup(members, lookup, [*self._scope, "leader"], "id", "left")
