"""Queries for data quality, storage inventory and the monitoring dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import inventory, monitoring
from marketlake.operators.constraints import constraint_report
from marketlake.queries.cleaning import bronze_scan
from marketlake.queries.inputs import create_scratch_lake, silver, table


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the tracked Bronze columns per ingest date, before cleaning."""
    return inventory.null_profile(bronze_scan(spark, data_dir))


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze file and byte counts per feed and ingest date, with totals."""
    return inventory.bronze_inventory(table(spark, data_dir, "bronze_lines"))


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned Silver table and report ingest dates, files and bytes per source type."""
    store = create_scratch_lake(spark).silver
    store.write(silver(spark, data_dir))
    return inventory.silver_inventory(store.read(), store.files())


def lake_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker, date and ID counts per source type and for the whole lake."""
    return inventory.coverage_estimates(silver(spark, data_dir))


def gold_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data that would violate the warehouse's key, NOT NULL and decimal range constraints."""
    return constraint_report(silver(spark, data_dir))


def run_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals of records, duplicates, loaded rows and durations for monitoring."""
    return monitoring.compute_daily_totals(table(spark, data_dir, "metric_samples"))
