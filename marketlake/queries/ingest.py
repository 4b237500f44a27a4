"""Queries that ingest raw inputs into Bronze. Each loader returns the records it wrote."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.operators.attribution import attribute_tickers
from marketlake.operators.inventory import feed_counts
from marketlake.plans import bronze
from marketlake.plans.lake import Lake
from marketlake.queries.inputs import create_scratch_lake, read_raw_text, table
from marketlake.runtime import run_concurrently
from marketlake.sources import feeds, responses
from marketlake.sources.archives import DEFAULT_RECORD_BUDGET
from marketlake.sources.bronze import bronze_records
from marketlake.sources.dataset import Dataset

INGEST_DAY = dt.date(2025, 6, 30)


def ingest_stock_archive(
    spark: SparkSession, data_dir: str, day: dt.date = INGEST_DAY
) -> DataFrame:
    """Load the stock and ETF archive as daily bar records."""
    lake, raw = _start(spark, data_dir, "stocks")
    return _get_loaded_rows(bronze.ingest_stocks(lake, raw.stocks, day))


def ingest_recent_stock_archive(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = INGEST_DAY,
    budgets: Sequence[int] = (DEFAULT_RECORD_BUDGET, 2_000),
) -> DataFrame:
    """Load the most recently modified stock files, once per record budget."""

    def load_with_budget(budget: int) -> DataFrame:
        lake, raw = _start(spark, data_dir, "stocks")
        records = _get_loaded_rows(
            bronze.ingest_recent_stocks(lake, raw.stocks, day, budget)
        )
        return records.select(lit(budget).cast("long").alias("budget"), "*")

    results = run_concurrently(
        spark, {budget: partial(load_with_budget, budget) for budget in budgets}
    )
    return reduce(DataFrame.union, results.values())


def ingest_coin_archive_bars(
    spark: SparkSession, data_dir: str, day: dt.date = INGEST_DAY
) -> DataFrame:
    """Load the coin archive's prices as daily bar records."""
    lake, raw = _start(spark, data_dir, "coins")
    return _get_loaded_rows(bronze.ingest_coin_bars(lake, raw.coins, day))


def ingest_coin_archive_news(
    spark: SparkSession, data_dir: str, day: dt.date = INGEST_DAY
) -> DataFrame:
    """Load the coin archive's article lists as one news record per headline."""
    lake, raw = _start(spark, data_dir, "coins")
    return _get_loaded_rows(bronze.ingest_coin_news(lake, raw.coins, day))


def ingest_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw candle responses as coin bar records."""
    lake, raw = _start(spark, data_dir, "candles")
    return _get_loaded_rows(bronze.ingest_candles(lake, raw.candles, raw.watchlist))


def ingest_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw chart responses as intraday bar records."""
    lake, raw = _start(spark, data_dir, "charts")
    return _get_loaded_rows(bronze.ingest_charts(lake, raw.charts))


def ingest_news_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw RSS and Atom responses as news records, deduplicated within each ingest date."""
    lake, raw = _start(spark, data_dir, "feeds")
    records = _get_loaded_rows(bronze.ingest_feeds(lake, raw.feeds, raw.watchlist))
    record_columns = records.drop("ingest_date", "payload_id", "position").columns
    return records.select("ingest_date", *record_columns)


def build_bronze(
    spark: SparkSession, data_dir: str, day: dt.date = INGEST_DAY
) -> DataFrame:
    """Run all loaders and return the Bronze counts per feed and ingest date."""
    lake, raw = _start(spark, data_dir, *bronze.SOURCES)
    bronze.build_bronze(lake, raw, day)
    return feed_counts(bronze_records(lake.bronze.lines()))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses from the three polled feeds that could not be fully parsed, with the reason."""
    parsed_by_feed = {
        "crypto_live": responses.parse_candles(
            read_raw_text(spark, data_dir, "candle_payloads")
        ),
        "intraday": responses.parse_charts(
            read_raw_text(spark, data_dir, "chart_payloads")
        ),
        "news_rss": feeds.parse_feeds(read_raw_text(spark, data_dir, "feed_payloads")),
    }
    failures = (
        responses.failed_responses(df).select(lit(feed).alias("feed"), "*")
        for feed, df in parsed_by_feed.items()
    )
    return reduce(DataFrame.union, failures)


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the items that have a title from each RSS or Atom response."""
    return _items(spark, data_dir).select(
        "payload_id", "position", "title", "link", "published"
    )


def feed_item_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed item's date in the publisher's local time and the parsing rule that matched."""
    return _items(spark, data_dir).select("payload_id", "position", "date", "rule")


def ticker_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each feed item to the coin and equity tickers it covers."""
    items = _items(spark, data_dir).select("payload_id", "position", "ticker", "title")
    return attribute_tickers(items, table(spark, data_dir, "watchlist"))


def _start(
    spark: SparkSession, data_dir: str, *sources: str
) -> tuple[Lake, bronze.RawInputs]:
    return create_scratch_lake(spark), bronze.RawInputs.from_dataset(
        Dataset(spark, data_dir), sources
    )


def _get_loaded_rows(load_result: bronze.LoadResult) -> DataFrame:
    return load_result.rows.drop("ingested_at")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.explode_feed_items(
        feeds.parse_feeds(read_raw_text(spark, data_dir, "feed_payloads"))
    )
