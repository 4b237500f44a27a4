"""Log of run metrics, such as record counts and durations for each job."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.dataset import TABLE_SCHEMAS
from marketlake.sources.filesystem import HadoopFileSystem

log = logging.getLogger(__name__)

# Metric names queried by monitoring dashboards.
BRONZE_RECORDS = "bronze_records_total"
BRONZE_FAILED_RESPONSES = "bronze_failed_responses_total"
BRONZE_SECONDS = "bronze_write_duration_seconds"
SILVER_RECORDS_IN = "silver_records_in_total"
SILVER_RECORDS_OUT = "silver_records_out_total"
SILVER_EXACT_DUPLICATES = "silver_duplicates_exact_total"
SILVER_NEAR_DUPLICATES = "silver_duplicates_approximate_total"
SILVER_INVALID = "silver_invalid_records_total"
SILVER_NULLS = "silver_null_count_total"
SILVER_SECONDS = "silver_transform_duration_seconds"
GOLD_ROWS = "gold_rows_loaded_total"
GOLD_REJECTED_ROWS = "gold_rows_rejected_total"
GOLD_BAD_DATES = "gold_unreadable_dates_total"
GOLD_SECONDS = "gold_kpi_compute_duration_seconds"
TONE_ACCURACY = "tone_held_out_accuracy_ratio"


@dataclass(frozen=True)
class MetricSample:
    """A single metric value for a job, optionally labeled with a feed, column or table."""

    metric: str
    reading: float
    label_name: str | None = None
    label_value: str | None = None


@dataclass(frozen=True)
class MetricsLog:
    """An append-only log. Each push writes its own small JSON Lines file to avoid conflicts."""

    spark: SparkSession
    root: str

    def push(self, job: str, samples: Iterable[MetricSample]) -> None:
        """Record samples. Write errors are only logged, because monitoring must not fail a job."""
        now = dt.datetime.now(dt.UTC)
        json_lines = "".join(
            json.dumps({"pushed_at": now.isoformat(), "job": job, **asdict(sample)})
            + "\n"
            for sample in samples
        )
        file_name = f"{now:%Y%m%dT%H%M%S}-{job}-{uuid.uuid4().hex}.json"
        try:
            HadoopFileSystem(self.spark).publish(
                f"{self.root}/{file_name}", json_lines.encode()
            )
        except (OSError, Py4JError, PySparkException):
            log.warning(
                "the metrics of the %s job were not recorded", job, exc_info=True
            )

    def read(self) -> DataFrame:
        """Read all recorded samples."""
        paths = [self.root] if HadoopFileSystem(self.spark).exists(self.root) else []
        return self.spark.read.schema(TABLE_SCHEMAS["metric_samples"]).json(paths)
