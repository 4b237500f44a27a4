"""Connected components of an edge table.

Each iteration contracts the graph: tasks find components among their own edges, and every node is
then mapped to the first node, in a new random order, of those it was merged with. This converges
in a logarithmic number of iterations regardless of graph diameter (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018), and no task ever needs to hold a
whole component.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, min_by, xxhash64

from marketlake.operators.skew import salted_lookup
from marketlake.runtime import (
    materialize,
    materialize_with_metrics,
    register_module_by_value,
)

register_module_by_value(__name__)

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame,
    scope: Sequence[str] = (),
    links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative of its ``component``.

    Nodes with different values in the ``scope`` columns are distinct. Edges are partitioned by
    ``a``, so pass high-degree nodes as ``b`` to limit skew.
    """
    scope = list(scope)
    parent_mappings: list[DataFrame] = []
    for seed in itertools.count():
        local_roots = materialize(
            _find_local_components(edges, scope, seed, links_in_memory)
        )
        parents, metrics = materialize_with_metrics(
            local_roots.groupBy(*scope, "node").agg(
                min_by("root", xxhash64("root", lit(seed))).alias("component"),
                (F.min("root") != F.max("root")).alias("contested"),
            ),
            contested=count_if("contested"),
        )
        parent_mappings.append(parents.drop("contested"))
        if not metrics["contested"]:
            break
        edges = _contract_edges(local_roots, parent_mappings[-1], scope)

    labels = parent_mappings.pop()
    for mapping in reversed(parent_mappings):
        lookup = labels.selectExpr(*scope, "node AS component", "component AS onward")
        labels = salted_lookup(
            mapping, lookup, [*scope, "component"], "node", "left"
        ).selectExpr(*scope, "node", "coalesce(onward, component) AS component")
    return labels


def find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``count`` nodes via edges ``a[i], b[i]``."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_components(
    edges: DataFrame, scope: list[str], seed: int, at_once: int
) -> DataFrame:
    """Return each ``node`` with the ``root`` of every task-local component that contains it."""
    sort_keys = (xxhash64(side, lit(seed)).alias(f"{side}_place") for side in "ab")
    schema = edges.selectExpr(*scope, "a AS node", "a AS root").schema
    rebalanced = edges.select(*scope, "a", "b", *sort_keys).hint(
        "rebalance", *scope, "a"
    )
    return rebalanced.mapInPandas(
        partial(_merge_batches, scope=scope, at_once=at_once), schema
    )


def _contract_edges(
    local_roots: DataFrame, parents: DataFrame, scope: list[str]
) -> DataFrame:
    """Return the edges that remain after replacing every node with its parent."""
    return (
        local_roots.join(parents, [*scope, "node"])
        .selectExpr(*scope, "root AS node", "component AS b")
        .distinct()
        .transform(salted_lookup, parents, [*scope, "node"], "b")
        .where("component <> b")
        .selectExpr(*scope, "least(component, b) AS a", "greatest(component, b) AS b")
    )


def _merge_batches(
    batches: Iterator[pd.DataFrame], scope: list[str], at_once: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), at_once):
            buffer.append(batch.iloc[start : start + at_once])
            if sum(map(len, buffer)) >= at_once:
                yield _merge_components(pd.concat(buffer), scope)
                buffer = []
    if buffer:
        yield _merge_components(pd.concat(buffer), scope)


def _merge_components(edges: pd.DataFrame, scope: list[str]) -> pd.DataFrame:
    columns = ["place", *scope, "node"]
    endpoints = pd.concat(
        [
            edges[[f"{side}_place", *scope, side]].set_axis(columns, axis=1)
            for side in "ab"
        ],
        ignore_index=True,
    ).sort_values("place")
    node_indices = (
        endpoints.groupby(columns, sort=False).ngroup().sort_index().to_numpy()
    )
    nodes = endpoints.drop_duplicates().drop(columns="place")
    root = find_component_roots(len(nodes), *np.split(node_indices, 2))
    return nodes.assign(root=nodes["node"].to_numpy()[root])
