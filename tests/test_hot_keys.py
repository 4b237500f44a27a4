"""Tests that partitions stay balanced under key skew with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from marketlake.operators import attribution, copies
from marketlake.operators.skew import salted_lookup
from marketlake.sources.lookups import default_watchlist

NUM_PARTITIONS = 16


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_attribution_salts_hot_token_and_skips_phrases_starting_with_space(
    spark, monkeypatch
):
    lookup_results = []

    def spy_salted_lookup(phrases_df, *args):
        lookup_results.append(salted_lookup(phrases_df, *args, "left"))
        return salted_lookup(phrases_df, *args)

    monkeypatch.setattr(attribution, "salted_lookup", spy_salted_lookup)
    title_expr = "concat('Bitcoin story', id, ', again', id) AS title"
    items_df = spark.range(3_000).selectExpr("id", "string(NULL) AS ticker", title_expr)
    assert (
        attribution.attribute_tickers(items_df, default_watchlist(spark)).count()
        == 3_000
    )
    sizes = get_partition_sizes(lookup_results[0])
    assert sum(sizes) == 9_000 and max(sizes) < 2.5 * 9_000 / NUM_PARTITIONS
    assert "title" not in lookup_results[0].columns


def test_expand_pairs_distributes_large_duplicate_group_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "ROWS_PER_TILE", 10)
    members_df = spark.range(400).selectExpr("id", "0L AS leader")
    empty_edges_df = members_df.limit(0).selectExpr(
        "id AS id_a", "id AS id_b", "1.0D AS score"
    )
    sizes = get_partition_sizes(
        copies.expand_pairs(empty_edges_df, members_df, [], "score")
    )
    assert sum(sizes) == 400 * 399 // 2 and max(sizes) < 4 * sum(sizes) / NUM_PARTITIONS
