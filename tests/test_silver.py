import datetime as dt
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from marketlake.errors import NoInputError
from marketlake.plans import silver
from marketlake.plans.lake import Lake
from marketlake.queries import quality
from marketlake.sources.bronze import bronze_records
from tests.brute_force import group_records
from tests.support import DAY, make_bar, make_input_table, rows, read_records, story

PREVIOUS_DAY = DAY - dt.timedelta(1)


def make_bronze_records(spark, *records, day=DAY):
    json_lines = (json.dumps(record, default=str) for record in records)
    bronze_lines = [
        {"feed": "stocks", "ingest_date": day, "line": line} for line in json_lines
    ]
    return bronze_records(make_input_table(spark, "bronze_lines", bronze_lines))


def test_build_reports_stage_counts_and_quarantines_rejects(spark, lake):
    valid_bar = make_bar("A", DAY, 1.0, ingested_at="1")
    headline = "Made up coin climbs to a new high as buyers keep coming"
    records = [
        valid_bar,
        valid_bar,
        {**valid_bar, "ingested_at": "2"},
        {**make_bar("B", DAY, 1.0), "date": None},
    ]
    records += [
        story("A", DAY, headline),
        story("B", DAY, headline),
        story("C", DAY, "Other news"),
    ]
    bronze_df = make_bronze_records(spark, *records).union(
        make_bronze_records(spark, valid_bar, day=PREVIOUS_DAY)
    )

    run = silver.build_silver(lake, [DAY], bronze_df, keep_rejects=True)

    assert list(run.stage_counts.values()) == [7, 1, 1, 1, 4]
    assert (run.null_counts["close"], run.null_counts["date"]) == (3, 1)
    assert run.partitions == {("stock_ohlcv", DAY), ("crypto_news", DAY)}
    expected_hash = hashlib.sha256(
        f"vault_stock|{valid_bar['external_id']}|1".encode()
    ).hexdigest()
    assert (expected_hash, DAY) in rows(
        lake.silver.read(), "dedup_hash", "partition_date"
    )
    rejected_df = spark.read.parquet(lake.quarantine_path(silver.REJECTED_RECORDS))
    assert rows(rejected_df, "ticker", "reason") == [
        ("B", "near_duplicate"),
        ("B", "null_date"),
    ]
    metrics = dict(
        rows(lake.metrics.read().filter("label_name IS NULL"), "metric", "reading")
    )
    assert (
        metrics["silver_records_in_total"],
        metrics["silver_records_out_total"],
    ) == (7, 4)


def test_rerun_overwrites_only_affected_partitions(spark, lake):
    silver.build_silver(
        lake,
        bronze=make_bronze_records(
            spark, make_bar("OLD", DAY, 1.0), story("NEWS", DAY, "x")
        ),
    )
    previous_day_bar = make_bar("PAST", DAY, 1.0, partition_date=PREVIOUS_DAY)
    lake.silver.write(make_input_table(spark, "silver_records", [previous_day_bar]))
    silver.build_silver(
        lake, bronze=make_bronze_records(spark, make_bar("NEW", DAY, 1.0))
    )
    assert rows(lake.silver.read(), "ticker") == [("NEW",), ("NEWS",), ("PAST",)]
    assert rows(lake.silver.read(PREVIOUS_DAY), "ticker") == [("PAST",)]


def test_date_without_records_fails_before_writing(spark, lake):
    with pytest.raises(NoInputError, match="any day"):
        silver.build_silver(lake)
    with pytest.raises(NoInputError, match=str(PREVIOUS_DAY)):
        silver.build_silver(
            lake,
            [DAY, PREVIOUS_DAY],
            make_bronze_records(spark, make_bar("A", DAY, 1.0)),
        )
    assert rows(lake.silver.read()) == []


def test_build_with_only_invalid_records_succeeds_despite_metrics_write_failure(
    spark, lake, caplog
):
    Path(lake.root).mkdir()
    Path(lake.metrics.root).write_text("a file where the folder should be")
    run = silver.build_silver(lake, bronze=make_bronze_records(spark, {"ticker": "A"}))
    assert (run.stage_counts["invalid"], run.partitions) == (1, set())
    assert "were not recorded" in caplog.text


def test_inventory_counts_stored_files(spark, data_dir):
    records_by_type = group_records(
        read_records(data_dir, "silver_records"), "source_type"
    )
    inventory = rows(quality.silver_inventory(spark, data_dir))
    assert len(inventory) == len(records_by_type)
    for (
        source_type,
        day_count,
        first_day,
        last_day,
        record_count,
        file_count,
        size,
        layer_size,
    ) in inventory:
        days = {record["partition_date"] for record in records_by_type[source_type,]}
        assert (day_count, first_day, last_day) == (len(days), min(days), max(days))
        assert record_count == len(records_by_type[source_type,])
        assert file_count >= day_count and 0 < size < layer_size == sum(
            row[6] for row in inventory
        )


def test_reprocessing_clears_quarantine_only_for_corrected_date(spark, lake):
    valid_bar = make_bar("A", DAY, 1.0)
    invalid_bar = make_bar("A", DAY, 1.0, source=None)
    bronze_df = make_bronze_records(spark, invalid_bar).union(
        make_bronze_records(spark, invalid_bar, day=PREVIOUS_DAY)
    )
    rejected_df = silver.quarantine_rejects(lake, bronze=bronze_df)
    assert rows(rejected_df, "ingest_date") == [(PREVIOUS_DAY,), (DAY,)]
    assert (
        rows(
            silver.quarantine_rejects(
                lake, [DAY], make_bronze_records(spark, valid_bar)
            )
        )
        == []
    )
    quarantine_df = spark.read.parquet(lake.quarantine_path(silver.REJECTED_RECORDS))
    assert rows(quarantine_df, "ingest_date") == [(PREVIOUS_DAY,)]


def test_cleaning_without_broadcast_does_not_shuffle_dedup_hash(
    spark, lake, configure, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    original, duplicate = (
        story(ticker, DAY, "Made up shares rally") for ticker in "AB"
    )
    bar_with_duplicate_id = make_bar(
        "LOST", DAY, 1.0, external_id=duplicate["external_id"]
    )
    same_hash_bars = [
        make_bar("C", DAY, 1.0, "x|y", external_id="z"),
        make_bar("D", DAY, 1.0, "x", external_id="y|z", ingested_at=""),
    ]
    bronze_df = make_bronze_records(
        spark,
        duplicate,
        original,
        bar_with_duplicate_id,
        {"ticker": "E"},
        *same_hash_bars,
    )

    run = silver.build_silver(lake, bronze=bronze_df)

    assert list(run.stage_counts.values()) == [6, 1, 2, 1, 2]
    hashes = dict(rows(lake.silver.read(), "ticker", "dedup_hash"))
    assert (
        list(hashes) == ["A", "D"]
        and hashes["D"] == hashlib.sha256(b"x|y|z|").hexdigest()
    )
    assert shuffles and not any("dedup_hash" in columns for columns in shuffles)


def test_gzipped_bronze_preserves_all_lines_and_limits_lines_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("marketlake.sources.bronze.LINES_PER_GZIP_FILE", 2)
    store = Lake(spark, str(tmp_path), gzip_bronze=True).bronze
    records_df = make_input_table(
        spark, "silver_records", [make_bar(ticker, DAY, 1.0) for ticker in "ABC"]
    )
    assert store.write_day("stocks", DAY, records_df.coalesce(1)) == 3
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.json.gz")
    ]
    assert sorted(len(content.splitlines()) for content in file_contents) == [1, 2]
    assert rows(bronze_records(store.lines()), "ticker") == [("A",), ("B",), ("C",)]


def test_merge_without_broadcast_shuffles_stored_versions_once(
    spark, lake, configure, shuffles
):
    def merge_and_count_shuffles(*versions):
        records = [
            make_bar(ticker, day, 1.0, ingested_at=ingested_at)
            for ticker, day, ingested_at in versions
        ]
        shuffles.clear()
        silver.merge_silver_versions(
            lake, make_input_table(spark, "silver_records", records)
        )
        return len(shuffles)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        merge_and_count_shuffles(
            ("A", DAY, "1"), ("A", DAY, "2"), ("B", DAY, "2"), ("C", "2020-01-02", "1")
        )
        == 1
    )
    historical_files = {
        f
        for f in silver.current_records_table(lake).read().inputFiles()
        if "part=202001" in f
    }
    # One shuffle deduplicates the incoming versions, and the other merges them with the stored ones.
    assert (
        merge_and_count_shuffles(("A", DAY, "3"), ("B", DAY, "1"), ("D", DAY, None))
        == 2
    )
    current_df = silver.current_records_table(lake).read()
    expected_versions = [("A", "3"), ("B", "2"), ("C", "1"), ("D", None)]
    assert rows(current_df, "ticker", "ingested_at") == expected_versions
    assert historical_files and historical_files < set(current_df.inputFiles())
