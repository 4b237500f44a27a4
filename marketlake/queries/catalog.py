"""Queries for searching symbols and browsing the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import catalog
from marketlake.operators.records import prefilter_date_range
from marketlake.plans.market import SAME_DAY_TABLES, DerivedMarket
from marketlake.queries.inputs import lexicon, market, silver
from marketlake.runtime import materialize
from marketlake.schemas import get_gold_table


def symbol_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage, latest close and news count for each ticker and price source."""
    gold = market(spark, data_dir)
    return catalog.build_symbol_catalog(gold.prices, gold.news_volume)


def symbol_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalog to one row per ticker, labelled as stock, ETF or crypto."""
    return catalog.roll_up_symbols(symbol_catalog(spark, data_dir))


def symbol_search(spark: SparkSession, data_dir: str, text: str = " d ") -> DataFrame:
    """Return tickers that have price data and contain ``text``, with the total match count."""
    return catalog.symbol_search(market(spark, data_dir).prices, text)


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the warehouse's tickers, trading days and date range."""
    return catalog.warehouse_overview(market(spark, data_dir).prices)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 largest price sources and their shares of the total."""
    return catalog.source_mix(market(spark, data_dir).prices)


def best_covered_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 tickers by price bar count."""
    return catalog.top_tickers_by_bar_count(market(spark, data_dir).prices)


def most_reported_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tickers by news count, among those with price data."""
    gold = market(spark, data_dir)
    return catalog.top_tickers_by_news_count(gold.prices, gold.news_volume)


def silver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 Silver records per source type."""
    return market(spark, data_dir).table("silver_sample")


def table_page(
    spark: SparkSession,
    data_dir: str,
    name: str = "daily_prices",
    limit: int = 50,
    offset: int = 100,
    column: str = "source",
    value: str = "VAULT_s",
    start: str = "2025-01-01",
    end: str = "2025-06-15",
) -> DataFrame:
    """Return one page of a filtered Gold table, with the total number of matching rows."""
    records = silver(spark, data_dir)
    if name in SAME_DAY_TABLES:
        records = prefilter_date_range(records, start, end)
    gold_df = materialize(DerivedMarket(records, lexicon(spark, data_dir)).table(name))
    return catalog.paginate_table(
        gold_df, get_gold_table(name), limit, offset, column, value, start, end
    )
