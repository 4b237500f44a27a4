"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.types import StructType

from marketlake.llm.arrays import iter_row_slices
from marketlake.runtime import limit_arrow_batches

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Batches = Iterator[pa.RecordBatch]


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        struct("*").alias("row"), *(col.alias(name) for name, col in columns.items())
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    result_names = {result_col.rpartition(".")[2] for result_col in result_cols}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(F.col(col_name), lit(""))


def batched_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on ~1 MB chunks. The first argument must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_row_slices(columns[0])
        ]
        _release_memory()
        return pa.concat_arrays(results)

    limit_arrow_batches(SparkSession.active())
    return arrow_udf(apply, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over small batches, releasing unused worker memory after each task."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused pool memory, since reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
