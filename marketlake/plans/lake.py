"""Storage layout for a lake's layers, quarantine and metrics."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.bronze import BronzeStore
from marketlake.sources.daily_table import DatePartitionedTable
from marketlake.sources.filesystem import HadoopFileSystem
from marketlake.sources.metrics import MetricsLog
from marketlake.sources.silver import SilverStore
from marketlake.sources.warehouse import ParquetWarehouse, Warehouse


class Lake:
    """A data lake under one ``root`` directory, which also holds Gold unless a warehouse is given."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        warehouse: Warehouse | None = None,
        gzip_bronze: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeStore(spark, f"{self.root}/bronze", gzip_bronze)
        self.silver = SilverStore(spark, f"{self.root}/silver")
        self.gold = warehouse or ParquetWarehouse(spark, f"{self.root}/gold")
        self.metrics = MetricsLog(spark, f"{self.root}/metrics")

    def quarantine_path(self, name: str) -> str:
        """Return the path where a job's rejected rows are stored as Parquet for inspection."""
        return f"{self.root}/quarantine/{name}"

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named quarantine table with the given rejected rows."""
        rows.hint("rebalance").write.parquet(self.quarantine_path(name), "overwrite")

    def daily_quarantine(self, name: str) -> DatePartitionedTable:
        """Return a job's quarantine table, partitioned by ingest date."""
        return DatePartitionedTable(self.spark, self.quarantine_path(name))

    def note_landed_days(self, run_day: dt.date, days: Collection[dt.date]) -> None:
        """Write a manifest of the ingest dates a Bronze run loaded, for the next Silver run."""
        content = json.dumps(sorted(map(str, days))).encode()
        HadoopFileSystem(self.spark).publish(
            f"{self.root}/runs/{run_day}/{uuid.uuid4().hex}.json", content
        )

    def landed_days(self, run_day: dt.date) -> set[dt.date]:
        """Return the ingest dates loaded by all Bronze runs for ``run_day``."""
        fs = HadoopFileSystem(self.spark)
        run_dir = f"{self.root}/runs/{run_day}"
        manifests = (
            json.loads(fs.read(f"{run_dir}/{name}")) for name in fs.children(run_dir)
        )
        return {dt.date.fromisoformat(day) for days in manifests for day in days}

    def table_path(self, name: str) -> str:
        """Return the path of a current-state table maintained by merges."""
        return f"{self.root}/current/{name}"

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"
