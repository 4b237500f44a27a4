"""Queries for price bars, returns, movers, volatility and market-wide correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import correlation, prices
from marketlake.queries.inputs import market, silver
from marketlake.runtime import stored_result


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily bar per date, ticker and source."""
    return market(spark, data_dir).prices


def daily_prices_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ingested record for each daily bar, so reloads do not double-count volume."""
    return prices.get_last_written_prices(silver(spark, data_dir))


def intraday_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday bars deduplicated by ticker, start time and interval."""
    return market(spark, data_dir).intraday


def primary_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price source used to compute each ticker's returns."""
    return prices.select_primary_sources(daily_prices(spark, data_dir))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each ticker's secondary sources from its primary source."""
    return prices.compute_source_deviation(daily_prices(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's percent change in close from its previous bar."""
    return market(spark, data_dir).returns


def recent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest 90 returns per ticker."""
    return market(spark, data_dir).recent_returns


def recent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest 90 closes and volumes per ticker, across all sources."""
    recent_bars = prices.get_recent_prices(daily_prices(spark, data_dir))
    return recent_bars.select("ticker", "recency", "date", "source", "close", "volume")


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market(spark, data_dir).table("top_movers")


def rolling_volatility_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of each ticker's last seven daily returns."""
    return market(spark, data_dir).table("rolling_volatility_7d")


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per asset type and year."""
    return prices.estimate_return_quantiles(daily_prices(spark, data_dir))


@stored_result
def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five peers by correlation of recent returns."""
    return correlation.find_top_peers(recent_returns(spark, data_dir))


@stored_result
def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate market-wide search for pairs with strong positive or negative correlation."""
    return correlation.find_correlated_pairs_approx(recent_returns(spark, data_dir))


@stored_result
def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into the connected components formed by strongly correlated pairs."""
    return correlation.cluster_by_correlation(recent_returns(spark, data_dir))
