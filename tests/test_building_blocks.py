"""Tests for skew handling, ranking, connected components and scratch directories."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from marketlake.errors import LakeError
from marketlake.operators.graph import connected_components
from marketlake.operators.ranking import top_per_group, top_per_large_group
from marketlake.operators.skew import salted_lookup, with_group_stats
from marketlake.runtime import (
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.brute_force import components
from tests.support import make_df, rows


@pytest.fixture
def lopsided(spark, configure):
    """Return 4,000 skewed rows, half with key 0, and disable broadcast joins and AQE."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    return spark.range(4_000).selectExpr("id", "greatest(id - 1999, 0) AS key")


def get_max_partition_size(df):
    return max(count for _, count in rows(df.groupBy(spark_partition_id()).count()))


def test_group_stats_distribute_hot_key_across_partitions(lopsided):
    stats_df = with_group_stats(lopsided, ["key"], "id", size=F.count("*"))
    assert rows(stats_df.groupBy("size").count()) == [(1, 2_000), (2_000, 2_000)]
    assert get_max_partition_size(stats_df) < 1_000


def test_salted_lookup_distributes_hot_key_and_keeps_unmatched_rows(spark, lopsided):
    lookup_df = make_df(
        spark, "key long, name string", [(0, "hot"), (5, "rare"), (-1, "unused")]
    )
    joined_df = salted_lookup(lopsided, lookup_df, ["key"], "id", "left")
    assert rows(joined_df.groupBy("name").count()) == [
        (None, 1_999),
        ("hot", 2_000),
        ("rare", 1),
    ]
    assert (
        get_max_partition_size(joined_df.filter("name IS NULL OR name <> ''")) < 1_000
    )


def test_top_per_large_group_matches_top_per_group(lopsided):
    args = (lopsided, ["key"], [desc("id")], 1_200)
    assert rows(top_per_large_group(*args)) == rows(top_per_group(*args))


def test_connected_components_match_brute_force_with_few_edges_per_task(spark):
    rng = random.Random(5)
    chain_edges = [(0, f"n{index:03}", f"n{index + 1:03}") for index in range(150)]
    star_edges = [(1, "n000", f"n{index:03}") for index in range(80)]
    random_edges = [
        (2, f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(50)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]

    edges_df = make_df(spark, "day int, a string, b string", edges)
    labels = rows(connected_components(edges_df, ["day"], links_in_memory=25))
    actual = components(((day, node), (day, label)) for day, node, label in labels)
    assert actual == components(((day, a), (day, b)) for day, a, b in edges)
    assert len(labels) == sum(map(len, actual))
    assert len({(day, label) for day, _, label in labels}) == len(actual)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    existing_dir = scratch_folder(spark, "earlier")
    with scratch_scope():
        scoped_dir = run_concurrently(
            spark, {"own": lambda: scratch_folder(spark, "own")}
        )["own"]
        assert os.path.isdir(scoped_dir)
    assert os.path.isdir(existing_dir) and not os.path.exists(scoped_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    actions = {
        "bad": lambda: 1 / 0,
        "good": lambda: results.append(spark.range(2).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert results == [2]
