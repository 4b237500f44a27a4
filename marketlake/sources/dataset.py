"""Reader for a dataset: a folder with one Parquet table, ``NAME.parquet``, per lake input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from marketlake.runtime import get_size_in_bytes
from marketlake.schemas import (
    DATE,
    DOUBLE,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    LONG,
    TEXT,
    struct_of,
)
from marketlake.sources.filesystem import HadoopFileSystem

# In compressed bytes of raw text: the minimum that justifies a task, and Spark's rough split size.
_MIN_BYTES_PER_TASK = 2**18
_BYTES_PER_CORE = 2**21

_RESPONSE_COLUMN_TYPES = {"fetched_at": TIMESTAMP, "body": TEXT}

TABLE_SCHEMAS = {
    "stock_files": struct_of(file_path=TEXT, modified_at=TIMESTAMP, body=TEXT),
    "coin_files": struct_of(file_name=TEXT, modified_at=TIMESTAMP, body=TEXT),
    "candle_payloads": struct_of(
        payload_id=LONG, coin_id=TEXT, **_RESPONSE_COLUMN_TYPES
    ),
    "chart_payloads": struct_of(
        payload_id=LONG, ticker=TEXT, bar_interval=TEXT, **_RESPONSE_COLUMN_TYPES
    ),
    "feed_payloads": struct_of(
        payload_id=LONG, source=TEXT, ticker=TEXT, **_RESPONSE_COLUMN_TYPES
    ),
    "watchlist": struct_of(
        ticker=TEXT, kind=TEXT, coin_id=TEXT, aliases=ArrayType(TEXT)
    ),
    "sentiment_lexicon": struct_of(term=TEXT, kind=TEXT, weight=DOUBLE),
    "sentiment_model": struct_of(
        model_name=TEXT,
        network=BinaryType(),
        tokenizer=TEXT,
        labels=ArrayType(TEXT),
        max_tokens=LONG,
    ),
    "bronze_lines": struct_of(
        feed=TEXT, ingest_date=DATE, file_name=TEXT, line_no=LONG, line=TEXT
    ),
    "silver_records": StructType([*ENVELOPE_SCHEMA, *struct_of(partition_date=DATE)]),
    "labelled_headlines": struct_of(
        label_id=LONG, ticker=TEXT, published_on=DATE, headline=TEXT, tone=TEXT
    ),
    "compare_requests": struct_of(
        request_id=LONG, requested_at=TIMESTAMP, tickers=TEXT
    ),
    "metric_samples": struct_of(
        pushed_at=TIMESTAMP,
        job=TEXT,
        metric=TEXT,
        label_name=TEXT,
        label_value=TEXT,
        reading=DOUBLE,
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reads a folder's tables with explicit schemas, avoiding inference from Parquet footers."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopFileSystem(self.spark).exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def to_decode(self, name: str) -> DataFrame:
        """Read a raw text table, repartitioning it if the scan would leave most cores idle.

        Spark sizes tasks by compressed bytes, which is a poor proxy for parsing cost. A table
        that is large enough to saturate the cluster is not shuffled.
        """
        df = self.table(name)
        size_bytes = get_size_in_bytes(df)
        num_tasks = estimate_decode_tasks(self.spark, size_bytes)
        return (
            df.repartition(num_tasks)
            if num_tasks > max(2, size_bytes // _BYTES_PER_CORE)
            else df
        )


def estimate_decode_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many parallel tasks to use for decoding ``size_bytes`` of compressed input."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK)
    )
