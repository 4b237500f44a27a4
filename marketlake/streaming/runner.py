"""Helpers for running micro-batch streams and replaying stored tables as streams."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from marketlake.plans.lake import Lake
from marketlake.runtime import (
    create_local_dataframe,
    scratch_folder,
    scratch_scope,
    get_size_in_bytes,
)
from marketlake.sources.dataset import Dataset, estimate_decode_tasks
from marketlake.sources.filesystem import UNLIMITED_FILE_AGE, HadoopFileSystem
from marketlake.sources.merge_table import MicroBatch, MergeTable

log = logging.getLogger(__name__)

REPLAY_BATCHES = 3
MONTH_PARTITION_EXPR = "year(date) * 100 + month(date)"

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    stream: DataFrame,
    checkpoint_path: str,
    apply_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_interval: str | None = None,
) -> None:
    """Process all data available since the last checkpoint, then stop.

    With a ``trigger_interval``, such as ``"5 minutes"``, keep polling for new data instead. An
    interrupted batch is reprocessed by the next run with the same batch id.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = HadoopFileSystem(stream.sparkSession).read(
            f"{checkpoint_path}/metadata"
        )
        apply_batch(batch_df, MicroBatch(json.loads(metadata)["id"], batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    for progress in query.recentProgress:
        metrics = {name: row.asDict() for name, row in progress.observedMetrics.items()}
        log.info(
            "batch %d took %d ms %s",
            progress.batchId,
            progress.batchDuration,
            metrics or "",
        )


def aggregate_into_table(
    lake: Lake,
    table_name: str,
    stream: DataFrame,
    prepare_fn: Transform,
    aggregate_fn: Transform,
    key_columns: Sequence[str],
    partition_by: str,
    trigger_interval: str | None = None,
    split_by: str | None = None,
) -> MergeTable:
    """Incrementally maintain ``table_name`` as ``aggregate_fn(prepare_fn(all rows so far))``.

    Polls repeat months of history and corrections can arrive at any time, so no watermark could
    safely evict state. Instead, the table holds the state and each batch is upserted into it.
    """
    schema = aggregate_fn(
        prepare_fn(create_local_dataframe(lake.spark, [], stream.schema))
    ).schema
    table = MergeTable(
        lake.spark,
        lake.table_path(table_name),
        schema,
        key_columns,
        partition_by,
        split_by,
    )

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(prepare_fn(batch_df), aggregate_fn, batch)

    run_stream(stream, lake.checkpoint_path(table_name), merge_batch, trigger_interval)
    return table


def observe_failures(parsed: DataFrame) -> DataFrame:
    """Add the count of responses with a ``problem`` to each batch's observed metrics."""
    return parsed.observe("responses", count("problem").alias("failed"))


def read_landing_stream(
    dataset: Dataset, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset table as a file stream. The table must be stored as a folder."""
    reader = dataset.spark.readStream.schema(dataset.table(table_name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        dataset.path(table_name)
    )


def replay(
    dataset: Dataset, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, to backfill a streaming job.

    A file cannot span batches, so a table with too few files is first repartitioned into a
    temporary folder. Otherwise it is read in place.
    """
    spark = dataset.spark
    df = dataset.table(table_name)
    num_files = len(df._jdf.inputFiles())
    if num_files < batches:
        dataset = Dataset(spark, scratch_folder(spark, "replay"))
        num_files = batches * estimate_decode_tasks(
            spark, get_size_in_bytes(df) // batches
        )
        df.repartition(num_files).write.parquet(dataset.path(table_name))
    return read_landing_stream(dataset, table_name, math.ceil(num_files / batches))
