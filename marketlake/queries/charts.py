"""Symbol page queries, computed for all symbols at once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import charts
from marketlake.queries.inputs import market


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 daily bars per ticker, sorted for charting."""
    return charts.price_series(market(spark, data_dir).prices)


def intraday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5,000 intraday bars per ticker and supported interval, sorted for charting."""
    return charts.intraday_series(market(spark, data_dir).intraday)


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 365 days of news sentiment and returns per ticker, sorted for charting."""
    return charts.get_sentiment_series(market(spark, data_dir).sentiment_daily)


def available_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intraday intervals available for each ticker's chart."""
    return charts.available_intervals(market(spark, data_dir).intraday)


def trailing_range_bars(
    spark: SparkSession, data_dir: str, range_name: str = "1Y"
) -> DataFrame:
    """Return each ticker's daily bars in a trailing range (default one year), labelled up or down."""
    return charts.get_trailing_range_bars(market(spark, data_dir).prices, range_name)


def intraday_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday bars per ticker, interval and trailing range, labelled up or down."""
    return charts.intraday_range_bars(market(spark, data_dir).intraday)


def range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change, high, low and bar count per ticker, interval and trailing range."""
    gold = market(spark, data_dir)
    return charts.range_stats(gold.prices, gold.intraday)


def news_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marker with sentiment and a label for each news day on each ticker's one-year chart."""
    gold = market(spark, data_dir)
    return charts.build_news_markers(
        charts.get_trailing_range_bars(gold.prices), gold.headlines
    )


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's latest close, total return, coverage and average sentiment."""
    gold = market(spark, data_dir)
    return charts.build_symbol_summary(gold.prices, gold.headlines)


def symbol_page(
    spark: SparkSession,
    data_dir: str,
    tickers: Iterable[str] | None = None,
    news_start: str | None = "2025-01-01",
    news_end: str | None = "2025-06-20",
) -> DataFrame:
    """Build one record per symbol with all of its page data, optionally filtered to ``tickers``."""
    gold = market(spark, data_dir, tickers).storing("daily_prices", "news_headlines")
    tables = gold.prices, gold.headlines, gold.sentiment_daily, gold.intraday
    return charts.build_symbol_records(*tables, news_start, news_end)
