"""Connected components of a within-group relation, computed without enumerating all pairs.

A *cell* is a set of members compared in one task, which runs a breadth-first search and returns a
spanning forest. A group that fits in a task is a single cell. Larger groups are hash-partitioned
into *tiles* and processed in two passes:

1. Each tile forms a cell together with the group's first member. This connects a large cluster of
   duplicates in linear time.
2. Members outside the group's largest component are re-tiled, and each of their tiles is paired
   with every other tile in a cell. No edge is missed, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.llm import arrays
from marketlake.llm.frames import map_batches
from marketlake.operators.graph import connected_components, find_component_roots
from marketlake.operators.skew import join_lookup, with_group_stats
from marketlake.runtime import broadcast_if_small, materialize

LINKS_PER_TASK = 2_000_000

# Maps a member index and candidate indices within a cell to a mask of the related candidates.
Relation = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Linker:
    """Finds connected components of related documents within groups.

    ``relation`` builds a cell's :data:`Relation` from its rows of ``payloads``, which has
    ``doc_id`` and ``payload`` columns. ``capacity`` is the approximate total weight per tile.
    """

    payloads: DataFrame
    relation: Callable[[pa.Array], Relation]
    capacity: int
    links_per_task: int = LINKS_PER_TASK

    def components(self, members: DataFrame) -> DataFrame:
        """Label each linked ``doc_id`` with its ``component``, identified by its minimum id.

        ``members`` has ``doc_id``, ``weight`` and ``group`` columns, where ``group`` is the id of
        the group's first member. A document may belong to multiple groups.
        """
        members = materialize(members)
        tile_counts = members.groupBy("group").agg(
            self._tiles(F.sum("weight")).alias("tiles")
        )
        large_groups = materialize(tile_counts.filter("tiles > 1"))
        tiled = join_lookup(members, large_groups, ["group"], "doc_id", "left")
        edges = materialize(self._links(self._first_cells(tiled)))
        labels = self._labels(edges)
        if large_groups.isEmpty():
            return labels
        large_group_members = tiled.filter("tiles > 1").join(
            broadcast_if_small(labels), "doc_id", "left"
        )
        large_group_members = large_group_members.withColumn(
            "label", coalesce("component", "doc_id")
        )
        return self._labels(
            edges.union(materialize(self._links(self._last_cells(large_group_members))))
        )

    def _tiles(self, weight: Column) -> Column:
        return ceil(weight / self.capacity)

    def _first_cells(self, tiled: DataFrame) -> DataFrame:
        """Assign first-pass ``cells``: one tile per member, or all for a group's first member."""
        n_tiles = coalesce("tiles", lit(1))
        is_first = col("doc_id") == col("group")
        own_tile = array(pmod(xxhash64("doc_id"), n_tiles))
        assigned_tiles = when(is_first, sequence(lit(0), n_tiles - 1)).otherwise(
            own_tile
        )
        cells = transform(assigned_tiles, lambda tile: xxhash64("group", tile))
        return tiled.select("doc_id", cells.alias("cells"))

    def _last_cells(self, members: DataFrame) -> DataFrame:
        """Assign second-pass ``cells`` by pairing each residual tile with every other tile.

        Residual members, those outside the group's largest component, take the lowest-numbered
        tiles. The largest component takes the rest.
        """
        members = materialize(members)
        component_weights = members.groupBy("group", "label").agg(
            F.sum("weight").alias("weight")
        )
        layouts = component_weights.groupBy("group").agg(
            max_by("label", struct("weight", "label")).alias("largest"),
            self._tiles(F.sum("weight") - F.max("weight")).alias("stray_tiles"),
            self._tiles(F.max("weight")).alias("other_tiles"),
        )
        joined = join_lookup(
            members, materialize(layouts.filter("stray_tiles > 0")), ["group"], "doc_id"
        )
        is_residual = col("label") != col("largest")
        doc_hash = xxhash64("doc_id")
        residual_tiles = col("stray_tiles")
        main_tiles = col("other_tiles")
        own_tile = when(is_residual, pmod(doc_hash, residual_tiles)).otherwise(
            residual_tiles + pmod(doc_hash, main_tiles)
        )
        paired_tiles = sequence(
            lit(0),
            when(is_residual, residual_tiles + main_tiles).otherwise(residual_tiles)
            - 1,
        )
        cells = transform(
            array_remove(paired_tiles, own_tile),
            lambda tile: xxhash64(
                "group", least(own_tile, tile), greatest(own_tile, tile)
            ),
        )
        return joined.select("doc_id", cells.alias("cells"))

    def _links(self, cells: DataFrame) -> DataFrame:
        members = cells.join(self.payloads, "doc_id")
        members = members.select(explode("cells").alias("cell"), "doc_id", "payload")
        sorted_members = members.repartition("cell").sortWithinPartitions(
            "cell", "doc_id"
        )
        return map_batches(sorted_members, _CellLinker(self.relation), "a long, b long")

    def _labels(self, edges: DataFrame) -> DataFrame:
        """Label components in one task if the edges fit, otherwise by distributed contraction."""
        if edges.count() <= self.links_per_task:
            labels = map_batches(
                edges.coalesce(1),
                _resolve_local_components,
                "doc_id long, component long",
            )
            return materialize(labels)
        nodes = materialize(
            connected_components(edges, links_in_memory=self.links_per_task)
        )
        with_min_id = with_group_stats(
            nodes, ["component"], "node", smallest=F.min("node")
        )
        return materialize(
            with_min_id.selectExpr("node AS doc_id", "smallest AS component")
        )


def merge_buckets(buckets: DataFrame, capacity: int) -> DataFrame:
    """Return ``group`` and ``doc_id`` for documents that share a ``bucket``.

    A group is identified by its minimum id, so buckets with the same minimum id are merged.
    Duplicates share most of their buckets, so a large cluster is searched a few times rather than
    once per bucket. Buckets larger than ``capacity`` get their minimum id from a partial aggregate
    and are salted so that they never end up in a single task.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    hot_buckets = materialize(bucket_stats.filter(col("size") > capacity).drop("size"))
    salted_key = when(isnull("first"), col("bucket")).otherwise(
        xxhash64("doc_id", "first")
    )
    salted = join_lookup(buckets, hot_buckets, ["bucket"], "doc_id", "left").withColumn(
        "bucket", salted_key
    )
    bucket_window = Window.partitionBy("bucket")
    window_min_id = when(
        count("*").over(bucket_window) > 1, F.min("doc_id").over(bucket_window)
    )
    grouped = salted.select(coalesce("first", window_min_id).alias("group"), "doc_id")
    return grouped.filter("group IS NOT NULL").distinct()


def spanning_forest(size: int, relation: Relation) -> np.ndarray:
    """Return the component root (lowest index) for each of ``size`` members.

    Members are only compared with unvisited ones, so a cluster of duplicates takes near-linear time.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_related = relation(frontier.pop(), unvisited)
            if is_related.any():
                roots[unvisited[is_related]] = root
                frontier.extend(unvisited[is_related])
                unvisited = unvisited[~is_related]
    return roots


@dataclass(frozen=True)
class _CellLinker:
    """Converts batches sorted by cell into edges from each member to its component root."""

    relation: Callable[[pa.Array], Relation]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in arrays.rebatch_by_group(batches, ["cell"]):
            ids = batch["doc_id"].to_numpy()
            payloads = batch["payload"]
            roots = ids.copy()
            for start, end in pairwise(bounds):
                relation = self.relation(payloads[start:end])
                roots[start:end] = ids[start + spanning_forest(end - start, relation)]
            edges = pa.table({"a": ids, "b": roots}).filter(ids != roots)
            yield from edges.group_by(["a", "b"], use_threads=False).aggregate(
                []
            ).to_batches()


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        ids, indices = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        roots = find_component_roots(len(ids), *indices)
        yield pa.record_batch({"doc_id": ids, "component": ids[roots]})
