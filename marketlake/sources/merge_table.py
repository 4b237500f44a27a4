"""Atomic upserts into a partitioned Parquet table.

Overwriting the partitions that a merge is reading loses data if the job fails midway. Merges are
therefore copy-on-write: changed partitions are written to a new folder, and a small manifest with
each partition's location is published last. Readers never see a partially applied merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from marketlake.errors import LakeError
from marketlake.runtime import (
    RECORD_CODEC,
    broadcast_if_small,
    is_broadcastable,
    materialize_with_metrics,
    scratch_scope,
)
from marketlake.sources.filesystem import HadoopFileSystem
from marketlake.sources.manifests import ManifestStore

_PARTITION_COLUMN = "part"
_CHANGE_COLUMN = "_change"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by the stream id in its checkpoint and its batch number."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    partition_by: str
    split_by: str | None = None
    version: int = 0
    stream_id: str | None = None
    batch_id: int = -1
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def levels(self) -> list[Column]:
        exprs = filter(None, (self.partition_by, self.split_by))
        return [
            F.expr(f"string(coalesce(try_cast({expr} AS bigint), 0))") for expr in exprs
        ]

    @property
    def partition(self) -> Column:
        return concat_ws("_", *self.levels)


@dataclass(frozen=True)
class MergeTable:
    """A single-writer table whose merges rewrite only the partitions with changed rows.

    ``partition_by`` is a SQL expression over the ``key`` columns that yields a bounded set of
    integers, such as a day or a hash bucket. ``split_by`` optionally defines subpartitions. Both
    are fixed on the first write. An upsert too large to broadcast rewrites every partition that
    its keys map to, because change detection would cost more than the rewrite.

    Streaming jobs pass their ``batch`` to each merge. An already merged batch is skipped, which
    makes replay after a restart idempotent.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str]
    partition_by: str
    split_by: str | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df``, which must have the columns used by ``partition_by``."""
        manifest = self._manifest()
        partition_values = set(
            keys_df.select(collect_set(manifest.levels[0])).first()[0]
        )
        partitions = [
            part
            for part in manifest.folders
            if part.partition("_")[0] in partition_values
        ]
        return _null_safe_join(
            self._scan(manifest, partitions), keys_df, keys_df.columns, "left_semi"
        )

    @scratch_scope()
    def upsert(
        self,
        df: DataFrame,
        aggregate_fn: Callable[..., DataFrame],
        batch: MicroBatch | None = None,
        fold_placed: bool = False,
    ) -> None:
        """Insert new keys and update existing ones.

        ``aggregate_fn`` reduces its input to one row per key. It is applied to the incoming rows,
        and then to the union of that result and the stored rows with the same keys.

        With ``fold_placed``, ``aggregate_fn`` may also receive a column name to group by and keep.
        One shuffle then both partitions and aggregates the data, which suits keys with few rows.
        """
        manifest = self._manifest()

        def aggregate_and_partition(input_df: DataFrame) -> DataFrame:
            if not fold_placed:
                return self._placed(manifest, aggregate_fn(input_df))
            tagged_df = input_df.withColumn(_PARTITION_COLUMN, manifest.partition)
            return aggregate_fn(
                tagged_df.repartitionByRange(_PARTITION_COLUMN, *self.key),
                _PARTITION_COLUMN,
            )

        if self._has_merged(manifest, batch):
            return
        if not manifest.folders:
            self._commit(manifest, aggregate_and_partition(df), (), batch)
            return
        updates_df, metrics = materialize_with_metrics(
            aggregate_fn(df), parts=collect_set(manifest.partition)
        )
        affected_partitions = set(metrics["parts"])
        existing_df = self._scan(manifest, affected_partitions)
        if is_broadcastable(updates_df):
            matched_df = _null_safe_join(existing_df, updates_df, self.key, "left_semi")
            self._exchange(
                manifest,
                matched_df,
                aggregate_fn(matched_df.unionByName(updates_df)),
                batch,
            )
        else:
            self._commit(
                manifest,
                aggregate_and_partition(existing_df.unionByName(updates_df)),
                affected_partitions,
                batch,
            )

    @scratch_scope()
    def replace_matching(
        self, keys_df: DataFrame, df: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Replace the rows that :meth:`read_matching` returns for ``keys_df`` with ``df``."""
        manifest = self._manifest()
        if self._has_merged(manifest, batch):
            return
        if manifest.folders:
            self._exchange(manifest, self.read_matching(keys_df), df, batch)
        else:
            self._commit(manifest, self._placed(manifest, df), (), batch)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted partition folders, for a retention job to delete."""
        fs = HadoopFileSystem(self.spark)
        manifest = self._manifest()
        all_paths = (
            f"{self.root}/data/{folder}/{partition}"
            for folder in fs.children(f"{self.root}/data")
            for partition in fs.children(f"{self.root}/data/{folder}")
        )
        return sorted(set(all_paths) - set(self._paths(manifest, manifest.folders)))

    def _has_merged(self, manifest: _Manifest, batch: MicroBatch | None) -> bool:
        if batch is None:
            return False
        if (
            manifest.stream_id not in (None, batch.stream_id)
            or batch.number < manifest.batch_id
        ):
            raise LakeError(
                f"{self.root} is ahead of its stream, whose checkpoint must be lost"
            )
        return batch.number == manifest.batch_id

    def _exchange(
        self,
        manifest: _Manifest,
        old_df: DataFrame,
        new_df: DataFrame,
        batch: MicroBatch | None,
    ) -> None:
        """Replace ``old_df`` with ``new_df``. Rows in both do not trigger a partition rewrite."""
        signed_df = old_df.withColumn(_CHANGE_COLUMN, lit(-1)).unionByName(
            new_df.withColumn(_CHANGE_COLUMN, lit(1))
        )
        net_df = signed_df.groupBy(*self.schema.names).agg(
            F.sum(_CHANGE_COLUMN).alias(_CHANGE_COLUMN)
        )
        changes_df, metrics = materialize_with_metrics(
            net_df.filter(col(_CHANGE_COLUMN) != 0),
            parts=collect_set(manifest.partition),
        )
        dirty_partitions = set(metrics["parts"])
        unchanged_df = _null_safe_join(
            self._scan(manifest, dirty_partitions), changes_df, self.key, "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            changes_df.filter(col(_CHANGE_COLUMN) > 0).drop(_CHANGE_COLUMN)
        )
        self._commit(
            manifest,
            self._placed(manifest, merged_df) if dirty_partitions else None,
            dirty_partitions,
            batch,
        )

    def _placed(self, manifest: _Manifest, df: DataFrame) -> DataFrame:
        tagged_df = df.select(*self.schema.names).withColumn(
            _PARTITION_COLUMN, manifest.partition
        )
        return tagged_df.hint("rebalance", _PARTITION_COLUMN)

    def _commit(
        self,
        manifest: _Manifest,
        partitioned_df: DataFrame | None,
        dirty_partitions: Collection[str],
        batch: MicroBatch | None,
    ) -> None:
        version = manifest.version + 1
        folders = {
            part: name
            for part, name in manifest.folders.items()
            if part not in dirty_partitions
        }
        if partitioned_df is not None:
            folder = f"{version:012d}-{uuid.uuid4().hex}"
            path = f"{self.root}/data/{folder}"
            writer = partitioned_df.select(
                *self.schema.names, _PARTITION_COLUMN
            ).write.partitionBy(_PARTITION_COLUMN)
            writer.parquet(path, compression=RECORD_CODEC)
            partition_folders = HadoopFileSystem(self.spark).children(path)
            folders |= {
                name.removeprefix(f"{_PARTITION_COLUMN}="): folder
                for name in partition_folders
            }
        next_manifest = replace(manifest, version=version, folders=folders)
        if batch is not None:
            next_manifest = replace(
                next_manifest, stream_id=batch.stream_id, batch_id=batch.number
            )
        self._manifests().publish(asdict(next_manifest))

    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, f"{self.root}/manifests")

    def _manifest(self) -> _Manifest:
        latest = self._manifests().newest()
        return (
            _Manifest(**latest)
            if latest
            else _Manifest(self.partition_by, self.split_by)
        )

    def _paths(self, manifest: _Manifest, partitions: Collection[str]) -> list[str]:
        existing_partitions = (part for part in partitions if part in manifest.folders)
        return [
            f"{self.root}/data/{manifest.folders[part]}/{_PARTITION_COLUMN}={part}"
            for part in existing_partitions
        ]

    def _scan(self, manifest: _Manifest, partitions: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *self._paths(manifest, partitions)
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe semi or anti join, broadcasting a small ``right_df`` to avoid a shuffle."""
    conditions = [
        col(f"own.{name}").eqNullSafe(col(f"other.{name}")) for name in join_keys
    ]
    return left_df.alias("own").join(
        broadcast_if_small(right_df).alias("other"), conditions, how
    )
