"""Exact deduplication by most-significant-digit radix partitioning.

Texts are compared byte for byte, never by hash. All documents start in one bucket, which is split
recursively on successive byte ranges (radix digits) until a bucket holds one document or its texts
are exhausted. The digit width grows at each level, so the number of levels is logarithmic in the
length of the longest text.

Buckets too large for one task are split across the cluster, which only requires counting their
digits. Each remaining bucket is sent to one task and split locally. Each text is therefore shuffled
once, and very large duplicate groups, which stay oversized at every level, are not shuffled at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substring,
    when,
)

from marketlake.llm import arrays
from marketlake.llm.frames import (
    WHITESPACE_PATTERN,
    map_batches,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from marketlake.operators.skew import join_lookup, shuffle_partition_count
from marketlake.runtime import materialize

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 16
BUCKET_BYTES = 32 * 2**20

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_ROW_OVERHEAD_BYTES = 256
_MIN_BUCKET_ROWS = 200
_BUCKET_KEYS = ["digit", "parent"]
_SMALL_BUCKET_KEYS = [*_BUCKET_KEYS, "offset"]


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace and treating null as empty."""
    return regexp_replace(coalesce(text, lit("")), WHITESPACE_PATTERN, "")


def mark_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the document whose original text has the most code
    points, breaking ties by smallest id (nulls last). Repeated rows all count towards
    ``group_size``, and are all ``kept`` if their id is. The size parameters only affect the plan.
    """
    marked_df = _mark_duplicates(docs, bucket_bytes, first_digit_bytes)
    return unpack_rows(marked_df, "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, unchanged and without repeats."""
    marked_df = _mark_duplicates(docs, BUCKET_BYTES, FIRST_DIGIT_BYTES)
    canonical_df = marked_df.filter("kept AND group_size > 1")
    # Only canonical rows with a null id need their text as a grouping key.
    fallback_key = when(col("keep_id").isNull(), remove_whitespace(col("row.text")))
    deduped_df = canonical_df.groupBy("keep_id", fallback_key).agg(
        first("row").alias("row")
    )
    return (
        marked_df.filter("group_size = 1")
        .select("row")
        .union(deduped_df.select("row"))
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame, bucket_bytes: int, first_digit_bytes: int
) -> DataFrame:
    max_bucket_rows = max(
        docs.count() // shuffle_partition_count(docs), _MIN_BUCKET_ROWS
    )
    exceeds_limit = (col("group_size") > max_bucket_rows) | (
        col("weight") > bucket_bytes
    )

    pending_df = pack_rows(
        docs, doc_id=col("doc_id").cast("long"), parent=lit(0).cast("long")
    )
    small_bucket_dfs, resolved_dfs = [], []
    offset, width = 0, first_digit_bytes
    while True:
        normalized_text = remove_whitespace(col("row.text")).cast("binary")
        digits_df = pending_df.withColumn(
            "digit", substring(normalized_text, offset + 1, width)
        )
        large_buckets_df = materialize(
            _buckets(digits_df).filter(exceeds_limit & (col("group_size") > 1))
        )
        joined_df = join_lookup(
            digits_df, large_buckets_df, _BUCKET_KEYS, "doc_id", "left"
        )
        is_large = col("bucket").isNotNull()
        is_exhausted = col("digit_bytes") < width

        small_bucket_dfs.append(
            joined_df.filter(~is_large).select(
                "row", "doc_id", *_BUCKET_KEYS, lit(offset).alias("offset")
            )
        )
        if not large_buckets_df.filter(is_exhausted).isEmpty():
            resolved_dfs.append(
                joined_df.filter(is_exhausted).select("row", "keep_id", "group_size")
            )
        if large_buckets_df.filter(~is_exhausted).isEmpty():
            break
        next_level_df = joined_df.filter(~is_exhausted).selectExpr(
            "row", "doc_id", "bucket AS parent"
        )
        pending_df = materialize(next_level_df)
        offset = offset + width
        width = min(width * DIGIT_GROWTH, bucket_bytes)

    resolved_dfs.append(
        _split_small_buckets(reduce(DataFrame.unionByName, small_bucket_dfs))
    )
    marked_df = reduce(DataFrame.unionByName, resolved_dfs)
    return marked_df.withColumn("kept", col("row.doc_id").eqNullSafe(col("keep_id")))


def _buckets(digits_df: DataFrame) -> DataFrame:
    """Aggregate to one row per bucket. Ids are nondeterministic, so materialize before use."""
    text = text_or_empty("row.text")
    sort_key = struct(-length(text), col("doc_id").isNull(), "doc_id")
    return (
        digits_df.groupBy(*_BUCKET_KEYS)
        .agg(
            count("*").alias("group_size"),
            F.sum(octet_length(text) + _ROW_OVERHEAD_BYTES).alias("weight"),
            F.min(sort_key)["doc_id"].alias("keep_id"),
        )
        .withColumns(
            {"bucket": monotonically_increasing_id(), "digit_bytes": length("digit")}
        )
    )


def _split_small_buckets(df: DataFrame) -> DataFrame:
    schema = df.selectExpr("row", "bigint(NULL) AS keep_id", "0L AS group_size").schema
    sorted_df = df.repartition(*_SMALL_BUCKET_KEYS).sortWithinPartitions(
        *_SMALL_BUCKET_KEYS
    )
    return map_batches(sorted_df, _resolve_bucket_duplicates, schema)


def _resolve_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in arrays.rebatch_by_group(batches, _SMALL_BUCKET_KEYS):
        texts = batch["row"].field("text").fill_null("")
        text_bytes, char_counts = (
            texts.cast(pa.large_binary()),
            pc.utf8_length(texts).to_pylist(),
        )
        ids, offsets = batch["doc_id"].to_pylist(), batch["offset"].to_pylist()
        keep_ids, group_sizes = list(ids), [1] * len(ids)
        for start, end in pairwise(bounds):
            if end - start == 1:
                continue
            bucket = {
                i: text_bytes[i].as_py().translate(None, _WHITESPACE_BYTES)
                for i in range(start, end)
            }
            for group in _group_equal_texts(bucket, offsets[start], FIRST_DIGIT_BYTES):
                keep_idx = min(
                    group, key=lambda i: (-char_counts[i], ids[i] is None, ids[i] or 0)
                )
                for row_idx in group:
                    keep_ids[row_idx], group_sizes[row_idx] = ids[keep_idx], len(group)
        results = pa.array(keep_ids, pa.int64()), pa.array(group_sizes, pa.int64())
        yield pa.record_batch(
            [batch["row"], *results], ["row", "keep_id", "group_size"]
        )


def _group_equal_texts(
    bucket: dict[int, bytes], offset: int, width: int
) -> Iterator[list[int]]:
    """Yield row indices grouped by equal text. Texts must share their first ``offset`` bytes."""
    sub_buckets = defaultdict(dict)
    for row_idx, text in bucket.items():
        sub_buckets[text[offset : offset + width]][row_idx] = text
    for digit, sub_bucket in sub_buckets.items():
        if len(sub_bucket) == 1 or len(digit) < width:
            yield list(sub_bucket)
        else:
            yield from _group_equal_texts(
                sub_bucket, offset + width, width * DIGIT_GROWTH
            )
