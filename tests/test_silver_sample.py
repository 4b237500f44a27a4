"""Tests for sampling Silver using precomputed record counts by date."""

import datetime as dt

import pytest

from marketlake.operators.records import count_by_type_and_date, silver_sample
from marketlake.runtime import materialize
from tests.support import DAY, make_bar, make_input_table, rows, story

EARLIER, EARLIEST = (DAY - dt.timedelta(days_ago) for days_ago in (1, 2))


def test_partitions_older_than_sampled_records_are_pruned(spark, lake, tmp_path):
    records = [
        make_bar("A", day, 1.0, partition_date=day) for day in (EARLIEST, EARLIER, DAY)
    ]
    records.append(story("B", EARLIEST, None, partition_date=EARLIEST))
    lake.silver.write(make_input_table(spark, "silver_records", records))
    silver_df = lake.silver.read()
    counts_df = materialize(count_by_type_and_date(silver_df))

    # Deliberately corrupt this file so that any scan that opens it fails.
    (old_file,) = tmp_path.rglob(
        f"source_type=stock_ohlcv/partition_date={EARLIEST}/*.parquet"
    )
    old_file.write_bytes(b"not parquet")
    sample_df = silver_sample(silver_df, 2, counts_df)
    assert rows(sample_df, "ticker", "date") == [
        ("A", EARLIER),
        ("A", DAY),
        ("B", EARLIEST),
    ]


@pytest.mark.parametrize("per_kind", [2, 7])
def test_precomputed_counts_do_not_change_sample_of_malformed_and_duplicate_records(
    spark, per_kind
):
    records = [
        *[make_bar("TWICE", DAY, 1.0)] * 2,
        make_bar("TIED", DAY, 1.0, partition_date=EARLIER),
        make_bar("UNPLACED", DAY, 1.0, partition_date=None),
        make_bar(None, "someday", 1.0),
        make_bar("BLANK", "", 1.0),
        {**make_bar("UNDATED", DAY, 1.0, partition_date=EARLIEST), "date": None},
        make_bar("NO KIND", DAY, 1.0, source_type=None, partition_date=EARLIEST),
        make_bar("EMPTY KIND", DAY, 1.0, source_type=""),
    ]
    silver_df = make_input_table(spark, "silver_records", records)
    sample_df = silver_sample(
        silver_df, per_kind, materialize(count_by_type_and_date(silver_df))
    )
    assert rows(sample_df) == rows(silver_sample(silver_df, per_kind))


def test_empty_input_returns_empty_sample(spark):
    silver_df = make_input_table(spark, "silver_records", [])
    assert (
        rows(
            silver_sample(
                silver_df, counts=materialize(count_by_type_and_date(silver_df))
            )
        )
        == []
    )
