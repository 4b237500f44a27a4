"""The warehouse interface for publishing Gold tables, and its Parquet implementation."""

from __future__ import annotations

import datetime as dt
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.schemas import GOLD_TABLES, GoldTable, get_gold_table
from marketlake.sources.filesystem import HadoopFileSystem
from marketlake.sources.manifests import ManifestStore

CommitCallback = Callable[[], None]


class Warehouse(ABC):
    """Access to Gold tables by name. Unknown names are rejected before use in a path or query."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        return self._read(get_gold_table(name))

    def exists(self, name: str) -> bool:
        return self._exists(get_gold_table(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return the existing Gold tables, keyed by name."""
        return {name: self.read(name) for name in GOLD_TABLES if self.exists(name)}

    def register_views(self) -> None:
        """Register each existing table as a temporary view of the same name for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def stage(
        self, name: str, df: DataFrame, updated_at: dt.datetime
    ) -> CommitCallback:
        """Stage a full overwrite of a table and return a callback that commits it.

        Staged data is not visible to readers. Schema columns missing from ``df`` are filled with
        nulls, and extra columns are dropped.
        """
        table = get_gold_table(name)
        input_columns = set(df.columns)
        cast_exprs = (
            f"cast({f'`{c.name}`' if c.name in input_columns else 'NULL'} AS {c.dataType.simpleString()})"
            f" AS `{c.name}`"
            for c in table.columns
        )
        typed_df = df.selectExpr(*cast_exprs).withColumn("updated_at", lit(updated_at))
        return self._stage(table, typed_df)

    @abstractmethod
    def _read(self, table: GoldTable) -> DataFrame: ...

    @abstractmethod
    def _exists(self, table: GoldTable) -> bool: ...

    @abstractmethod
    def _stage(self, table: GoldTable, df: DataFrame) -> CommitCallback: ...


@dataclass(frozen=True)
class ParquetWarehouse(Warehouse):
    """A warehouse that stores each table version as a Parquet folder in ``<root>/<table>/data``.

    A manifest points to the current version, so readers never see an incomplete load.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str | None:
        """Return a table's current data path for external tools, or None if it was never loaded."""
        if manifest := self._manifests(get_gold_table(name)).newest():
            return f"{self.root}/{name}/data/{manifest['folder']}"
        # Fall back to a plain Parquet folder until the table's first load.
        fallback_path = f"{self.root}/{name}"
        return (
            fallback_path
            if HadoopFileSystem(self.spark).exists(f"{fallback_path}/_SUCCESS")
            else None
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data folders, for a retention job to delete."""
        all_paths = {
            f"{self.root}/{name}/data/{folder}"
            for name in GOLD_TABLES
            for folder in HadoopFileSystem(self.spark).children(
                f"{self.root}/{name}/data"
            )
        }
        return sorted(all_paths - set(map(self.path, GOLD_TABLES)))

    def _read(self, table: GoldTable) -> DataFrame:
        path = self.path(table.name) or f"{self.root}/{table.name}"
        return self.spark.read.schema(table.stored_schema).parquet(path)

    def _exists(self, table: GoldTable) -> bool:
        return self.path(table.name) is not None

    def _stage(self, table: GoldTable, df: DataFrame) -> CommitCallback:
        manifests = self._manifests(table)
        version = (manifests.newest() or {"version": 0})["version"] + 1
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{table.name}/data/{folder}")
        return partial(manifests.publish, {"version": version, "folder": folder})

    def _manifests(self, table: GoldTable) -> ManifestStore:
        return ManifestStore(self.spark, f"{self.root}/{table.name}/manifests")
