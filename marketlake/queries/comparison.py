"""Queries for users' ticker comparison requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import comparison
from marketlake.operators.news import get_latest_headlines
from marketlake.queries.inputs import market, silver, table

log = logging.getLogger(__name__)


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean return, volatility, latest close and news count for each request's tickers."""
    for reason, count in (
        refused_comparisons(spark, data_dir).groupBy("reason").count().collect()
    ):
        log.warning("%d comparison requests were refused: %s tickers", count, reason)
    return comparison.join_ticker_metrics(
        _load_requested_tickers(spark, data_dir), ticker_metrics(spark, data_dir)
    )


def refused_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests rejected for having too few or too many tickers."""
    return comparison.get_rejected_requests(table(spark, data_dir, "compare_requests"))


def compare_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation matrix for each request."""
    recent_returns = market(spark, data_dir).recent_returns
    return comparison.compute_correlation_matrix(
        _load_requested_tickers(spark, data_dir), recent_returns
    )


def compare_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of recent returns, with shared bins within each request."""
    recent_returns = market(spark, data_dir).recent_returns
    return comparison.compute_return_histogram(
        _load_requested_tickers(spark, data_dir), recent_returns
    )


def compare_return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal densities to recent returns, evaluated on a shared grid within each request."""
    recent_returns = market(spark, data_dir).recent_returns
    return comparison.compute_return_density(
        _load_requested_tickers(spark, data_dir), recent_returns
    )


def compare_return_volume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request's recent returns with closing price and volume."""
    gold = market(spark, data_dir)
    requested = _load_requested_tickers(spark, data_dir)
    return comparison.get_return_volume_points(
        requested, gold.recent_returns, gold.prices
    )


def compare_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top headline terms for each request's word cloud."""
    headlines = get_latest_headlines(silver(spark, data_dir))
    return comparison.get_top_terms_per_request(
        _load_requested_tickers(spark, data_dir), headlines
    )


def ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean return, volatility, latest close and news count."""
    gold = market(spark, data_dir)
    return comparison.ticker_metrics(gold.prices, gold.returns, gold.news_volume)


def profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each ticker's return, volatility, news volume and price to [0, 1]."""
    return comparison.profile_scores(ticker_metrics(spark, data_dir))


def _load_requested_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.explode_requested_tickers(
        table(spark, data_dir, "compare_requests")
    )
