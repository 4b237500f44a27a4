"""Cluster runtime utilities: shared scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.errors import LakeError
from marketlake.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4 * 2**20
BROADCAST_BYTES = 8 * 2**20
MAX_CONCURRENT_ACTIONS = 16
# Codec for full-record tables: Spark's default compresses numeric and hexadecimal text poorly.
RECORD_CODEC = "zstd"

Key = TypeVar("Key")
Result = TypeVar("Result")

_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which has a single machine, may fall back to the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits or, without one, on Spark shutdown.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"marketlake-{label}-")
    if cleanup_stack := _scratch_owner.get():
        cleanup_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. Also usable as a decorator."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_owner.reset, _scratch_owner.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch storage and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    optimizer accurate size statistics, so later joins only broadcast the table if it is small.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch data."""

    @wraps(build)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        path = f"{scratch_folder(spark, 'result')}/rows"
        with scratch_scope():
            result = build(spark, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, codec: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(rows.observe(observation, *metric_columns), codec)
    return table, observed(observation) or table.agg(*metric_columns).first().asDict()


def observed(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict if Spark skipped the step on empty input."""
    return observation.get if observation._jo.getRow().size() else {}


def get_size_in_bytes(table: DataFrame) -> int:
    """Return the size of a table's files, or Spark's size estimate for a derived DataFrame."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and a stored table is small enough to broadcast."""
    enabled = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return enabled and get_size_in_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored lookup table if it is small; larger ones are shuffled."""
    return table.hint("broadcast") if is_broadcastable(table) else table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not idle the cluster.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the user has already configured a limit.

    Text batches are copied several times off-heap, which is costly at Spark's default size. The
    limit stays set on the session because plans are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(MAX_ARROW_BATCH_BYTES))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
