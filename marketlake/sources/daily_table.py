"""A Parquet table partitioned by ingest date, with partition-level overwrites."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from marketlake.runtime import observed
from marketlake.sources.filesystem import HadoopFileSystem


@dataclass(frozen=True)
class DatePartitionedTable:
    """Rows under ``root``, as ``ingest_date=<day>/``."""

    spark: SparkSession
    root: str

    def replace(self, rows: DataFrame, days: Collection[dt.date]) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, truncating any that get no rows."""
        observation = Observation()
        (
            rows.hint("rebalance")
            .observe(observation, collect_set("ingest_date").alias("days"))
            .write.partitionBy("ingest_date")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.root, mode="overwrite")
        )
        for folder in self._folders(
            set(days) - set(observed(observation).get("days", ()))
        ):
            rows.drop("ingest_date").limit(0).write.parquet(folder, mode="overwrite")

    def read(self, schema: StructType, days: Collection[dt.date]) -> DataFrame:
        """Read the partitions for ``days`` without listing any others."""
        reader = self.spark.read.schema(schema)
        folders = self._folders(days)
        if folders:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*folders).select(*schema.names)

    def _folders(self, days: Collection[dt.date]) -> list[str]:
        folders = (f"{self.root}/ingest_date={day}" for day in days)
        return list(filter(HadoopFileSystem(self.spark).exists, folders))
