"""Routing of records from Silver's unified schema into typed daily bars, intraday bars and news."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    isnotnull,
    lit,
    try_element_at,
)

from marketlake.functions.dates import (
    parse_strict_date,
    parse_strict_timestamp,
    parse_date_arg,
)
from marketlake.functions.parsing import evaluate_once, finite_or_null
from marketlake.operators.ranking import latest_n_per_group
from marketlake.schemas import INTRADAY, NEWS_TYPES, PRICE_FIELDS


def is_news() -> Column:
    return col("source_type").isin(*NEWS_TYPES)


def is_intraday() -> Column:
    return col("source_type") == INTRADAY


def is_daily_bar() -> Column:
    """Match all source types except news and intraday, so a new price feed needs no change here."""
    return ~col("source_type").isin(*NEWS_TYPES, INTRADAY)


def get_daily_bars(silver: DataFrame) -> DataFrame:
    """Return the daily bar records with a ticker, a valid date and a finite close."""
    return (
        _filter_valid_dates(silver.filter(is_daily_bar()))
        .select("date", "ticker", "source", *_finite_prices(), "volume", "ingested_at")
        .filter("ticker IS NOT NULL AND close IS NOT NULL")
    )


def get_intraday_bars(silver: DataFrame) -> DataFrame:
    """Return intraday records with a ticker, an interval, a valid start time and a finite close."""
    parsed_ts = evaluate_once(parse_strict_timestamp(col("ts"))).alias("ts")
    parsed_date = parse_strict_date(col("date")).alias("date")
    return (
        silver.filter(is_intraday())
        .select(
            "ticker", parsed_ts, "interval", parsed_date, *_finite_prices(), "volume"
        )
        .filter("ticker IS NOT NULL AND `interval` IS NOT NULL")
        .filter("close IS NOT NULL AND ts IS NOT NULL")
    )


def get_news_records(silver: DataFrame) -> DataFrame:
    """Return the news records with a ticker and a valid date."""
    news = silver.filter(is_news() & isnotnull("ticker"))
    return _filter_valid_dates(news).select(
        "date", "ticker", "headline", "url", "source"
    )


def prefilter_date_range(
    silver: DataFrame, start: dt.date | str | None, end: dt.date | str | None
) -> DataFrame:
    """Return a superset of the records in a date range.

    Dates are compared as ISO strings to allow predicate pushdown.
    """
    if start_date := parse_date_arg(start):
        silver = silver.filter(col("date") >= start_date.isoformat())
    if end_date := parse_date_arg(end):
        silver = silver.filter(col("date") <= end_date.isoformat())
    return silver


def count_by_type_and_date(silver: DataFrame) -> DataFrame:
    """Return the record ``count`` and earliest ingest date per source type and raw date string."""
    return silver.groupBy("source_type", "date").agg(
        count("*").alias("count"), F.min("partition_date").alias("first_ingested")
    )


def silver_sample(
    silver: DataFrame, per_type: int = 300, counts: DataFrame | None = None
) -> DataFrame:
    """Return the latest records per source type for browsing, breaking ties on all output columns.

    If ``counts`` holds the stored result of :func:`count_by_type_and_date`, Silver is scanned once,
    and only its recent ingest partitions are read.
    """
    if counts is not None:
        silver = _filter_recent_ingest_days(silver, counts, per_type)
    keys = ["source_type"]
    value_cols = (*PRICE_FIELDS, "volume", "headline", "ingested_at")
    output_cols = ("source", "external_id", "ticker", "date", *value_cols)
    order = [desc("date"), "ticker", "source", "external_id", *value_cols]
    records = silver.select(*keys, *output_cols)
    return (
        latest_n_per_group(
            records, keys, col("date"), order, per_type, "position", counts=counts
        )
        .select(*keys, "position", *output_cols)
        .withColumn("date", parse_strict_date(col("date")))
    )


def _filter_recent_ingest_days(
    silver: DataFrame, counts: DataFrame, per_type: int
) -> DataFrame:
    """Prune each source type's partitions before the earliest ingest date of its latest records."""
    newest_first = Window.partitionBy("source_type").orderBy(desc("date"))
    cutoffs = (
        counts.withColumn("newer", F.sum("count").over(newest_first) - col("count"))
        .filter(col("newer") < per_type)
        .groupBy("source_type")
        .agg(F.min("first_ingested"))
        .dropna()
        .collect()
    )
    if not cutoffs:
        return silver
    cutoff_by_type = create_map(*(lit(value) for row in cutoffs for value in row))
    is_recent = col("partition_date") >= try_element_at(cutoff_by_type, "source_type")
    return silver.filter(coalesce(is_recent, lit(True)))


def _filter_valid_dates(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("date", evaluate_once(parse_strict_date(col("date"))))
    return parsed.filter("date IS NOT NULL")


def _finite_prices() -> list[Column]:
    return [finite_or_null(col(name)).alias(name) for name in PRICE_FIELDS]
