"""Deduplication and validation of Bronze records, per ingest date.

Three stages run in order: remove exact duplicates, remove near-duplicate archive headlines, and
reject records that are missing a required field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from marketlake.operators.near_copies import NearDuplicateIndex
from marketlake.operators.skew import join_lookup
from marketlake.runtime import (
    RECORD_CODEC,
    broadcast_if_small,
    is_broadcastable,
    materialize,
)
from marketlake.schemas import ARCHIVE_NEWS, ENVELOPE_FIELDS, REQUIRED_FIELDS

DAY_SCOPE = ("ingest_date",)
NEAR_DUPLICATE = "near_duplicate"


def is_archive_news() -> Column:
    return col("source_type") == ARCHIVE_NEWS


def get_archive_texts(deduplicated: DataFrame) -> DataFrame:
    """Return the ``text`` to compare per archive news ``id``: its headline, or else its URL."""
    text = expr("coalesce(nullif(headline, ''), url, '')")
    return (
        deduplicated.filter(is_archive_news() & (col("external_id") != ""))
        .groupBy(col("external_id").alias("id"), *DAY_SCOPE)
        .agg(F.max(text).alias("text"))
    )


def build_headline_index(deduplicated: DataFrame) -> NearDuplicateIndex:
    """Build a near-duplicate index over the archive headlines left after exact deduplication."""
    return NearDuplicateIndex(get_archive_texts(deduplicated), DAY_SCOPE)


def missing_field_reason() -> Column:
    """Return ``null_<field>`` for the first missing required field, or null if none is missing."""
    return coalesce(*(when(isnull(name), f"null_{name}") for name in REQUIRED_FIELDS))


def validate_records(
    deduplicated: DataFrame, name_originals: bool = False
) -> DataFrame:
    """Add a rejection ``reason`` to the records left after exact deduplication; null means valid.

    For a near duplicate, ``duplicate_of`` holds a smaller matching id. With ``name_originals``,
    which is more expensive, it holds the smallest. ``deduplicated`` is read repeatedly, so
    materialize it first.
    """
    return with_rejection_reason(
        deduplicated, near_copies(deduplicated, name_originals)
    )


def near_copies(deduplicated: DataFrame, name_originals: bool = False) -> DataFrame:
    """Materialize each day's mapping from near-duplicate ``external_id`` to ``duplicate_of``.

    An id is about as long as its headline and would be shuffled with every shingle, so the search
    uses order-preserving numeric surrogate keys and maps only the results back to the ids.
    """
    sort_key = ("id", *DAY_SCOPE)
    sorted_texts = (
        get_archive_texts(deduplicated)
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
    )
    texts = materialize(
        sorted_texts.withColumn("number", monotonically_increasing_id()), RECORD_CODEC
    )
    index = NearDuplicateIndex(
        texts.selectExpr("number AS id", *DAY_SCOPE, "text"), DAY_SCOPE
    )
    duplicates = materialize(
        index.originals() if name_originals else index.redundant_ids()
    )
    originals = texts.selectExpr("number AS duplicate_of", "id AS original")
    return materialize(
        join_lookup(duplicates, originals, ["duplicate_of"], "id")
        .join(texts.selectExpr("number AS id", "id AS external_id"), "id")
        .selectExpr(*DAY_SCOPE, "external_id", "original AS duplicate_of")
    )


def with_rejection_reason(deduplicated: DataFrame, copies: DataFrame) -> DataFrame:
    """Like :func:`validate_records`, using precomputed :func:`near_copies` for the same dates.

    If ``copies`` is too large to broadcast, only archive news is shuffled for the full join. The
    rare near-duplicate ids that also match another source type are found with a semi join on hashes.
    """
    join_key = [*DAY_SCOPE, "external_id"]
    if is_broadcastable(copies):
        joined = deduplicated.join(broadcast(copies), join_key, "left")
    else:
        is_news = coalesce(is_archive_news(), lit(False))
        news = deduplicated.filter(is_news)
        others = deduplicated.filter(~is_news)
        short_hash = xxhash64(*join_key).alias("short_hash")
        other_hashes = others.select(short_hash).distinct()
        other_matches = copies.select("*", short_hash).join(
            other_hashes, "short_hash", "left_semi"
        )
        other_matches = broadcast_if_small(
            materialize(other_matches.drop("short_hash"))
        )
        joined = news.join(copies, join_key, "left").unionByName(
            others.join(other_matches, join_key, "left")
        )
    reason = when(isnotnull("duplicate_of"), NEAR_DUPLICATE).otherwise(
        missing_field_reason()
    )
    return joined.withColumn("reason", reason)


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, in the Silver schema."""
    return validated.filter("reason IS NULL").select(
        *ENVELOPE_FIELDS, "dedup_hash", col("ingest_date").alias("partition_date")
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the full records that failed validation, with their rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "ingest_date", "dedup_hash", *ENVELOPE_FIELDS, "reason", "duplicate_of"
    )


def stage_counts() -> dict[str, Column]:
    """Return aggregates over validated records that count input, removals per stage and output."""
    return {
        "records_in": F.sum("copies"),
        "duplicates_exact": F.sum("copies") - F.count("*"),
        "duplicates_near": F.count("duplicate_of"),
        "invalid": F.count("reason") - F.count("duplicate_of"),
        "records_out": F.count("*") - F.count("reason"),
    }


def compute_cleaning_stats(validated: DataFrame) -> DataFrame:
    """Compute :func:`stage_counts` and the distinct near-duplicate id count per ingest date."""
    duplicate_id = when(isnotnull("duplicate_of"), col("external_id"))
    return validated.groupBy("ingest_date").agg(
        *(count.alias(name) for name, count in stage_counts().items()),
        count_distinct(duplicate_id).alias("near_duplicate_ids"),
    )
