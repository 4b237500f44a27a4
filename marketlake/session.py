"""Spark session defaults for the CLI and scripts. These settings never affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Size the codegen cache to fit all nine Gold plans and a stream's micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the cluster or the caller has not set a value.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and compress well, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
    # Apply per-group top-k limits before the shuffle for every limit the charts allow.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    # Lists collected per group are short, so many groups fit in the aggregation hash map.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}


def build_session(
    app_name: str = "marketlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override all defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
