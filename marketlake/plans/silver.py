"""Jobs that build Silver from Bronze and maintain the current records table."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from marketlake.errors import NoInputError
from marketlake.operators import cleaning
from marketlake.operators.dedup import (
    NATURAL_KEY,
    exact_dedup,
    latest_versions,
    materialize_deduplicated,
)
from marketlake.operators.inventory import null_counts
from marketlake.plans.lake import Lake
from marketlake.runtime import observed, scratch_scope
from marketlake.sources import metrics
from marketlake.sources.bronze import bronze_records
from marketlake.sources.dataset import TABLE_SCHEMAS
from marketlake.sources.merge_table import MergeTable
from marketlake.sources.metrics import MetricSample
from marketlake.sources.silver import Partition

log = logging.getLogger(__name__)

REJECTED_RECORDS = "records"

_STAGE_METRICS = {
    "records_in": metrics.SILVER_RECORDS_IN,
    "duplicates_exact": metrics.SILVER_EXACT_DUPLICATES,
    "duplicates_near": metrics.SILVER_NEAR_DUPLICATES,
    "invalid": metrics.SILVER_INVALID,
    "records_out": metrics.SILVER_RECORDS_OUT,
}


@dataclass(frozen=True)
class SilverRun:
    """Result of a Silver run: partitions written, per-stage counts, input null counts and duration."""

    partitions: set[Partition]
    stage_counts: dict[str, int]
    null_counts: dict[str, int]
    seconds: float


@scratch_scope()
def build_silver(
    lake: Lake,
    days: Collection[dt.date] | None = None,
    bronze: DataFrame | None = None,
    keep_rejects: bool = False,
    allow_empty: bool = False,
) -> SilverRun:
    """Clean some or all ingest dates into Silver, overwriting only the affected partitions.

    The input is ``bronze`` if given, otherwise the lake's Bronze layer. It is scanned once, and all
    counts are collected as observed metrics. If a requested date has no records, the run fails
    before any write unless ``allow_empty`` is set.
    """
    start_time = time.monotonic()
    null_obs, stage_obs = Observation(), Observation()
    records = _read_bronze_days(lake, days, bronze).observe(null_obs, *null_counts())
    deduplicated, found_days = materialize_deduplicated(exact_dedup(records))
    missing_days = sorted(set(days or ()) - set(found_days))
    if missing_days or not found_days:
        message = f"Bronze has no records for {', '.join(map(str, missing_days)) or 'any day'}"
        if not allow_empty:
            raise NoInputError(message)
        log.warning(message)

    validated = cleaning.validate_records(deduplicated, name_originals=keep_rejects)
    count_exprs = (expr.alias(name) for name, expr in cleaning.stage_counts().items())
    valid_records = cleaning.get_valid_records(
        validated.observe(stage_obs, *count_exprs)
    )
    partitions = lake.silver.write(
        valid_records, many_days=len(found_days) > 1, derive_hash=True
    )
    if keep_rejects:
        rejected = cleaning.get_rejected_records(validated)
        lake.daily_quarantine(REJECTED_RECORDS).replace(rejected, days or found_days)

    run = SilverRun(
        partitions,
        observed(stage_obs),
        observed(null_obs),
        time.monotonic() - start_time,
    )
    log.info("silver: %s in %.1f s", run.stage_counts, run.seconds)
    lake.metrics.push("silver", _build_metric_samples(run))
    return run


@scratch_scope()
def quarantine_rejects(
    lake: Lake, days: Collection[dt.date] | None = None, bronze: DataFrame | None = None
) -> DataFrame:
    """Quarantine rejected records by ingest date and return them, without modifying Silver."""
    deduplicated, found_days = materialize_deduplicated(
        exact_dedup(_read_bronze_days(lake, days, bronze))
    )
    rejected = cleaning.get_rejected_records(
        cleaning.validate_records(deduplicated, name_originals=True)
    )
    quarantine = lake.daily_quarantine(REJECTED_RECORDS)
    target_days = days or found_days
    quarantine.replace(rejected, target_days)
    return quarantine.read(rejected.schema, target_days)


def current_records_table(lake: Lake) -> MergeTable:
    """Return the table that holds the latest version of every record.

    It is partitioned by the month in the record's ID, or by day when the ID includes a time, as it
    does for the much higher-volume intraday bars. Upserting one day of polled data therefore does
    not rewrite historical partitions.
    """
    period_pattern = "[|]([0-9]{4}-[0-9]{2}(-[0-9]{2}(?=T))?)"
    partition_expr = f"replace(regexp_extract(external_id, '{period_pattern}', 1), '-')"
    schema = TABLE_SCHEMAS["silver_records"]
    return MergeTable(
        lake.spark, lake.table_path("records"), schema, NATURAL_KEY, partition_expr
    )


def merge_silver_versions(lake: Lake, silver: DataFrame) -> None:
    """Upsert Silver records into :func:`current_records_table`, always keeping the latest version."""
    current_records_table(lake).upsert(silver, latest_versions, fold_placed=True)


def merge_bronze_versions(
    lake: Lake, days: Collection[dt.date] | None = None, bronze: DataFrame | None = None
) -> None:
    """Upsert valid Bronze records into :func:`current_records_table`. Days can be merged in any order."""
    valid_records = _read_bronze_days(lake, days, bronze).filter(
        cleaning.missing_field_reason().isNull()
    )
    merge_silver_versions(
        lake, valid_records.withColumnRenamed("ingest_date", "partition_date")
    )


def _read_bronze_days(
    lake: Lake, days: Collection[dt.date] | None, bronze: DataFrame | None
) -> DataFrame:
    if bronze is None:
        return bronze_records(lake.bronze.lines(days))
    return bronze if days is None else bronze.filter(col("ingest_date").isin(*days))


def _build_metric_samples(run: SilverRun) -> list[MetricSample]:
    return [
        *(
            MetricSample(_STAGE_METRICS[stage], count)
            for stage, count in run.stage_counts.items()
        ),
        *(
            MetricSample(metrics.SILVER_NULLS, n, "column", name)
            for name, n in run.null_counts.items()
        ),
        MetricSample(metrics.SILVER_SECONDS, run.seconds),
    ]
