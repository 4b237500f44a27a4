"""Streaming jobs that incrementally update Silver from Bronze.

A late-arriving line can turn a stored record into a duplicate, so a micro-batch cannot be cleaned
in isolation. Instead, each batch determines which (source type, ingest date) partitions to rebuild.
Near-duplicate detection runs only for dates whose archive headlines changed, and its results are
persisted for other batches to reuse. Cleaning is idempotent, so replaying a batch is safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, concat, lit, xxhash64

from marketlake.functions.identity import fingerprint_input
from marketlake.operators import cleaning
from marketlake.operators.dedup import (
    exact_dedup_where,
    split_duplicate_candidates,
    materialize_deduplicated,
)
from marketlake.plans.lake import Lake
from marketlake.runtime import RECORD_CODEC, materialize, observed
from marketlake.schemas import ARCHIVE_NEWS, DATE, TEXT, struct_of
from marketlake.sources.bronze import FILE_KEY, bronze_records
from marketlake.sources.daily_table import DatePartitionedTable
from marketlake.sources.merge_table import MicroBatch
from marketlake.sources.silver import Partition
from marketlake.streaming.runner import run_stream

_NEAR_DUPLICATES_SCHEMA = struct_of(
    ingest_date=DATE, external_id=TEXT, duplicate_of=TEXT
)


def stream_bronze_files(lake: Lake, trigger_interval: str | None = None) -> None:
    """Stream new Bronze files into Silver, also reprocessing partitions that a loader overwrote."""

    def process_batch(new_files: DataFrame, _batch: MicroBatch) -> None:
        new_files = materialize(new_files)
        ingest_dates, feeds = new_files.select(
            collect_set("ingest_date"), collect_set("feed")
        ).first()
        incoming_df = lake.bronze.lines(ingest_dates, feeds).join(
            new_files, list(FILE_KEY), "left_semi"
        )
        records = materialize(bronze_records(lake.bronze.lines(ingest_dates)))
        key_columns = (
            "source_type",
            "ingest_date",
            "source",
            "external_id",
            "ingested_at",
        )
        incoming_df = materialize(
            bronze_records(incoming_df).select(*key_columns), RECORD_CODEC
        )
        _rebuild_affected_partitions(lake, incoming_df, records, ingest_dates)

    run_stream(
        lake.bronze.new_files(),
        lake.checkpoint_path("bronze_files"),
        process_batch,
        trigger_interval,
    )


def stream_bronze_lines(
    lake: Lake, lines: DataFrame, trigger_interval: str | None = None
) -> None:
    """Stream rows of ``feed``, ``ingest_date`` and ``line`` from any source into Silver.

    An arbitrary source cannot be re-read by date, so its records are persisted to a
    date-partitioned journal table.
    """
    journal = DatePartitionedTable(lake.spark, lake.table_path("bronze_journal"))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        observation = Observation()
        journal_df = batch_df.withColumn("batch", lit(batch.number))
        (
            journal_df.observe(observation, collect_set("ingest_date").alias("days"))
            .write.partitionBy("ingest_date", "batch")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(journal.root, mode="overwrite", compression=RECORD_CODEC)
        )
        ingest_dates = observed(observation).get("days", [])
        records = journal.read(journal_df.schema, ingest_dates)
        _rebuild_affected_partitions(
            lake, records.filter(col("batch") == batch.number), records, ingest_dates
        )

    run_stream(
        bronze_records(lines),
        lake.checkpoint_path("bronze_lines"),
        process_batch,
        trigger_interval,
    )


def _rebuild_affected_partitions(
    lake: Lake,
    incoming_df: DataFrame,
    records: DataFrame,
    ingest_dates: Collection[dt.date],
) -> None:
    """Rebuild the Silver partitions that ``incoming_df`` can affect.

    ``records`` holds all records for the batch's ingest dates. Partitions with no input are left
    unchanged, since their Bronze files may simply have expired. A date is reprocessed for each of
    its batches, so only duplicate candidates are shuffled and sorted by fingerprint.
    """
    unique_df, candidates_df = split_duplicate_candidates(records)
    affected_partitions = _collect_partitions(incoming_df) | _find_matching_partitions(
        candidates_df, incoming_df, fingerprint_input()
    )
    near_duplicates_table = DatePartitionedTable(
        lake.spark, lake.table_path("near_copies")
    )
    near_duplicates = near_duplicates_table.read(_NEAR_DUPLICATES_SCHEMA, ingest_dates)
    if news_dates := [
        ingest_date
        for source_type, ingest_date in affected_partitions
        if source_type == ARCHIVE_NEWS
    ]:
        is_news_date = col("ingest_date").isin(news_dates)
        headlines = exact_dedup_where(
            candidates_df.filter(is_news_date), cleaning.is_archive_news()
        )
        new_near_duplicates = cleaning.near_copies(
            headlines.unionByName(unique_df.filter(is_news_date))
        )
        old_and_new_duplicates = new_near_duplicates.unionByName(
            near_duplicates.filter(is_news_date)
        )
        affected_partitions |= _find_matching_partitions(
            records.filter(~_build_partition_filter(affected_partitions)),
            old_and_new_duplicates,
            col("external_id"),
        )
        near_duplicates = new_near_duplicates.unionByName(
            near_duplicates.filter(~is_news_date)
        )
    if not affected_partitions:
        return

    is_affected = _build_partition_filter(affected_partitions)
    deduplicated_candidates_df, _ = materialize_deduplicated(
        exact_dedup_where(candidates_df, is_affected)
    )
    deduplicated_df = deduplicated_candidates_df.unionByName(
        unique_df.filter(is_affected)
    )
    valid_df = cleaning.get_valid_records(
        cleaning.with_rejection_reason(deduplicated_df, near_duplicates)
    )
    lake.silver.clear(
        affected_partitions - lake.silver.write(valid_df, derive_hash=True)
    )
    # Persist near-duplicates last, so a replay can still find the IDs that are no longer duplicates.
    if news_dates:
        near_duplicates_table.replace(new_near_duplicates, news_dates)


def _find_matching_partitions(
    records: DataFrame, lookup_df: DataFrame, join_key: Column
) -> set[Partition]:
    """Return the partitions of records that match ``lookup_df`` on ``join_key`` and ingest date.

    Keys are shuffled only as 64-bit hashes. At worst, a collision rebuilds an extra partition for
    the same date.
    """
    left_df, right_df = (
        df.withColumn("short_hash", xxhash64(join_key)) for df in (records, lookup_df)
    )
    return _collect_partitions(
        left_df.join(right_df, ["short_hash", "ingest_date"], "left_semi")
    )


def _build_partition_filter(partitions: Collection[Partition]) -> Column:
    partition_keys = [
        f"{ingest_date}{source_type}" for source_type, ingest_date in partitions
    ]
    return concat(col("ingest_date").cast("string"), "source_type").isin(partition_keys)


def _collect_partitions(records: DataFrame) -> set[Partition]:
    partitions = records.select("source_type", "ingest_date").dropna().distinct()
    return set(map(tuple, partitions.collect()))
