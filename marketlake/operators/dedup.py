"""Deterministic record deduplication.

Records are selected by aggregating over a total order. Partial aggregation therefore collapses
duplicates before the shuffle, and the result never depends on input order or partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    split,
    struct,
    xxhash64,
)

from marketlake.functions.identity import record_fingerprint, fingerprint_input
from marketlake.runtime import (
    RECORD_CODEC,
    broadcast_if_small,
    is_broadcastable,
    materialize,
    materialize_with_metrics,
)
from marketlake.schemas import ENVELOPE_FIELDS

NATURAL_KEY = ("external_id", "source")
POLL_ORDER = ("fetched_at", "payload_id", "position")


def exact_dedup(records: DataFrame) -> DataFrame:
    """Keep the minimum record per fingerprint and ingest date, with the group size in ``copies``.

    A digest is incompressible and would dominate the record size, so records are grouped by the
    unhashed fingerprint input. The id comes first in the key because it sorts quickly and keeps
    similar rows adjacent.
    """
    parts = split(fingerprint_input(), r"\|", 2)
    return (
        records.groupBy(parts[1].alias("tail"), parts[0].alias("head"), "ingest_date")
        .agg(count("*").alias("copies"), F.min(struct(*ENVELOPE_FIELDS)).alias("kept"))
        .select("ingest_date", "copies", "kept.*")
        .select(
            "ingest_date",
            record_fingerprint().alias("dedup_hash"),
            "copies",
            *ENVELOPE_FIELDS,
        )
    )


def materialize_deduplicated(
    deduplicated: DataFrame,
) -> tuple[DataFrame, list[dt.date]]:
    """Materialize the records and list their ingest dates. ``dedup_hash`` is recomputed on read."""
    ingest_dates = collect_set("ingest_date")
    materialized, metrics = materialize_with_metrics(
        deduplicated.drop("dedup_hash"), RECORD_CODEC, days=ingest_dates
    )
    return materialized.withColumn("dedup_hash", record_fingerprint()), metrics["days"]


def exact_dedup_where(records: DataFrame, predicate: Column) -> DataFrame:
    """Compute ``exact_dedup(records).where(predicate)`` without sorting irrelevant records.

    A non-matching record affects the result only if it shares a fingerprint with a matching one.
    Those few fingerprints are found using short hashes, so the other records are not shuffled.
    """
    predicate = coalesce(predicate, lit(False))
    hashed = records.withColumn(
        "short_hash", xxhash64(record_fingerprint(), "ingest_date")
    )
    conflict_flags = hashed.groupBy("short_hash").agg(
        (F.min(predicate) != F.max(predicate)).alias("contested")
    )
    conflicting_hashes = broadcast_if_small(
        materialize(conflict_flags.filter("contested"))
    )
    candidates = hashed.join(conflicting_hashes, "short_hash", "left").filter(
        predicate | col("contested")
    )
    return exact_dedup(candidates).filter(predicate)


def split_duplicate_candidates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized records into unique records and duplicate candidates, per ingest date.

    The unique records already match the output of :func:`exact_dedup`, and only their short hashes
    are shuffled. If there are too many duplicate hashes to broadcast, all records are candidates.
    """
    hashed = records.withColumn(
        "short_hash", xxhash64(fingerprint_input(), "ingest_date")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("short_hash").count().filter("count > 1").drop("count")
    )
    if is_broadcastable(duplicate_hashes):
        unique = hashed.join(broadcast(duplicate_hashes), "short_hash", "left_anti")
        candidates = hashed.join(broadcast(duplicate_hashes), "short_hash", "left_semi")
        candidates = materialize(candidates.drop("short_hash"), RECORD_CODEC)
    else:
        unique, candidates = records.limit(0), records
    unique = unique.withColumns(
        {"dedup_hash": record_fingerprint(), "copies": lit(1).cast("long")}
    )
    return (
        unique.select("ingest_date", "dedup_hash", "copies", *ENVELOPE_FIELDS),
        candidates,
    )


def latest_versions(records: DataFrame, *within: str) -> DataFrame:
    """Return the most recently ingested record per natural key, with its ``partition_date``.

    ``within`` lists additional columns to group by and keep, such as a partitioning column.
    """
    order_columns = ("ingested_at", "partition_date")
    other_columns = [
        name for name in ENVELOPE_FIELDS if name not in (*NATURAL_KEY, *order_columns)
    ]
    return (
        records.groupBy(*within, *NATURAL_KEY)
        .agg(F.max(struct(*order_columns, *other_columns)).alias("latest"))
        .select(*within, *NATURAL_KEY, "latest.*")
        .select(*within, *ENVELOPE_FIELDS, "partition_date")
    )


def keep_first_polled(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the earliest polled record per key, breaking ties by position in the response."""
    other_columns = [
        name for name in records.columns if name not in (*key, *POLL_ORDER)
    ]
    return (
        records.groupBy(*key)
        .agg(F.min(struct(*POLL_ORDER, *other_columns)).alias("first"))
        .select(*key, "first.*")
        .select(records.columns)
    )
