"""Tests for refreshing the lake layer by layer and rerunning over existing data."""

import json

from marketlake.plans.bronze import POLLED_SOURCES, RawInputs
from marketlake.plans.refresh import compute_layer_counts, refresh, refresh_days
from marketlake.sources.dataset import Dataset
from tests import brute_force
from tests.support import (
    DAY,
    make_arrow_table,
    rows,
    run_sql,
)
from tests.test_gold import expected_silver

POLLED_FEEDS = ("crypto_live", "intraday", "news_rss")


def get_sql_records(data_dir, query_name, lines):
    columns, result_rows = run_sql(
        data_dir, query_name, bronze_lines=make_arrow_table("bronze_lines", lines)
    )
    return [dict(zip(columns, row, strict=True)) for row in result_rows]


def overwrite_partitions(existing_records, new_records, *partition_columns):
    partitions = brute_force.group_records(
        existing_records, *partition_columns
    ) | brute_force.group_records(new_records, *partition_columns)
    return [record for partition in partitions.values() for record in partition]


def count_by_group(layer, records, group_column):
    return [
        (layer, key, len(group), len({record["ticker"] for record in group} - {None}))
        for (key,), group in brute_force.group_records(records, group_column).items()
    ]


def test_layer_by_layer_refresh_cleans_all_polled_dates(spark, lake, data_root):
    data_dir = f"{data_root}/sf0.001"
    refresh(lake, DAY, "bronze", RawInputs.from_dataset(Dataset(spark, data_dir)))
    refresh(lake, DAY, "silver")
    columns = ["partition_date", "source_type", "external_id"]
    expected = expected_silver(data_dir, brute_force.LOADERS).select(columns)
    assert len(expected["partition_date"].unique()) > 1
    assert rows(lake.silver.read(), *columns) == rows(expected)


def test_refresh_is_idempotent(spark, lake, awkward_dir):
    polls = RawInputs.from_dataset(Dataset(spark, awkward_dir), POLLED_SOURCES)
    counts_per_run = []
    for _ in range(2):
        for layer in ("bronze", "silver"):
            refresh_days(lake, [DAY], layer, polls)
        counts_per_run.append(rows(compute_layer_counts(lake)))
    assert counts_per_run[0] and counts_per_run[0] == counts_per_run[1]
