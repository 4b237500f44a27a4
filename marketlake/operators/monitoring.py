"""Monitoring dashboard aggregates, computed from the metric samples pushed by job runs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from marketlake.functions.dates import to_utc_date
from marketlake.sources import metrics

SERIES_KEY = ("job", "metric", "label_name", "label_value")

# Maps each dashboard total to the metrics it sums.
TOTAL_METRICS = {
    "bronze_records": [metrics.BRONZE_RECORDS],
    "silver_records_out": [metrics.SILVER_RECORDS_OUT],
    "duplicates_removed": [
        metrics.SILVER_EXACT_DUPLICATES,
        metrics.SILVER_NEAR_DUPLICATES,
    ],
    "invalid_records": [metrics.SILVER_INVALID],
    "gold_rows": [metrics.GOLD_ROWS],
    "bronze_seconds": [metrics.BRONZE_SECONDS],
    "silver_seconds": [metrics.SILVER_SECONDS],
    "gold_seconds": [metrics.GOLD_SECONDS],
}


def get_latest_daily_readings(samples: DataFrame) -> DataFrame:
    """Return the latest reading per series and UTC day. Each push supersedes the previous one."""
    day = to_utc_date(col("pushed_at")).alias("day")
    return samples.groupBy(day, *SERIES_KEY).agg(_latest_reading().alias("reading"))


def compute_daily_totals(samples: DataFrame) -> DataFrame:
    """Compute the daily dashboard totals. A total is null if any of its metrics was not pushed."""

    def sum_metric(metric: str) -> Column:
        return F.sum(when(col("metric") == metric, col("reading")))

    totals = {
        name: reduce(operator.add, map(sum_metric, terms))
        for name, terms in TOTAL_METRICS.items()
    }
    by_day = get_latest_daily_readings(samples).groupBy("day")
    return by_day.agg(*(total.alias(name) for name, total in totals.items()))


def compute_row_count_drift(stored_counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each table's ``stored_rows`` with its latest reported row count."""
    reported_counts = (
        samples.filter(col("metric") == metrics.GOLD_ROWS)
        .filter("job = 'gold' AND label_name = 'table'")
        .groupBy(col("label_value").alias("table_name"))
        .agg(_latest_reading().alias("reported_rows"))
    )
    return stored_counts.join(reported_counts, "table_name", "left").withColumn(
        "drift", col("stored_rows") - col("reported_rows")
    )


def _latest_reading() -> Column:
    return F.max(struct("pushed_at", "reading"))["reading"]
