"""The Silver layer: one Parquet table, partitioned by source type and ingest date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from marketlake.functions.identity import record_fingerprint
from marketlake.runtime import RECORD_CODEC, create_local_dataframe, observed
from marketlake.schemas import SILVER_SCHEMA
from marketlake.sources.filesystem import LISTING_SCHEMA, HadoopFileSystem

PARTITION_COLUMNS = ("source_type", "partition_date")

# The folder name Spark uses for an empty partition value.
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str, dt.date]


@dataclass(frozen=True)
class SilverStore:
    """The Silver table, stored as ``<root>/source_type=<type>/partition_date=<ingest date>/``."""

    spark: SparkSession
    root: str

    def write(
        self, records: DataFrame, many_days: bool = True, derive_hash: bool = False
    ) -> set[Partition]:
        """Overwrite the partitions present in ``records`` and return those partitions.

        With ``many_days``, records are first rebalanced into evenly sized files, since every task
        would otherwise write a small file to every partition. With ``derive_hash``, ``dedup_hash``
        is computed after that shuffle to keep it out of the shuffled data.
        """
        observation = Observation()
        if many_days:
            records = records.hint("rebalance", *PARTITION_COLUMNS)
        if derive_hash:
            records = records.withColumn("dedup_hash", record_fingerprint())
        partitions = collect_set(struct(*PARTITION_COLUMNS)).alias("partitions")
        (
            records.observe(observation, partitions)
            .write.partitionBy(*PARTITION_COLUMNS)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.root, mode="overwrite", compression=RECORD_CODEC)
        )
        return set(map(tuple, observed(observation).get("partitions", ())))

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        fs = HadoopFileSystem(self.spark)
        folders_by_type = {
            unquote(name.removeprefix("source_type=")).replace(_EMPTY_VALUE, ""): name
            for name in fs.children(self.root)
        }
        for source_type, ingest_date in partitions:
            folder = f"{self.root}/{folders_by_type.get(source_type)}/partition_date={ingest_date}"
            if source_type in folders_by_type and fs.exists(folder):
                empty_df = create_local_dataframe(self.spark, [], SILVER_SCHEMA).drop(
                    *PARTITION_COLUMNS
                )
                empty_df.write.parquet(folder, mode="overwrite")

    def read(self, ingest_date: dt.date | None = None) -> DataFrame:
        """Read all records, or those for one ingest date. A missing table reads as empty."""
        records = self._load("parquet", SILVER_SCHEMA).select(*SILVER_SCHEMA.names)
        return (
            records
            if ingest_date is None
            else records.filter(col("partition_date") == ingest_date)
        )

    def files(self) -> DataFrame:
        """List the partition and ``length`` of every data file without reading its contents."""
        schema = StructType.fromDDL(
            f"{LISTING_SCHEMA}, source_type string, partition_date date"
        )
        return self._load("binaryFile", schema).select(*PARTITION_COLUMNS, "length")

    def _load(self, file_format: str, schema: StructType) -> DataFrame:
        if not HadoopFileSystem(self.spark).children(self.root):
            return create_local_dataframe(self.spark, [], schema)
        df = self.spark.read.load(
            self.root, file_format, schema, pathGlobFilter="*.parquet"
        )

        # Spark reads an empty partition value back as null, but a stored source_type is never null.
        return df.fillna({"source_type": ""})
