"""Queries for headlines, sentiment and their relationship to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import news, signals
from marketlake.operators.sentiment import with_sentiment
from marketlake.queries.inputs import lexicon, market, silver


def news_volume_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per ticker and day."""
    return market(spark, data_dir).news_volume


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon-based sentiment score and label for each distinct headline."""
    headlines = news.get_distinct_headlines(silver(spark, data_dir))
    return with_sentiment(headlines, lexicon(spark, data_dir))


def news_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 headlines per ticker with their sentiment score and label."""
    return market(spark, data_dir).headlines


def news_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's daily news sentiment with its same-day return."""
    return market(spark, data_dir).sentiment_daily


def tone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative headlines per ticker."""
    return news.count_headlines_by_sentiment(news_headlines(spark, data_dir))


def headline_feed(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-06-27",
) -> DataFrame:
    """Return the latest 50 scored headlines per ticker within a date range."""
    return news.get_headline_feed(news_headlines(spark, data_dir), start=start, end=end)


def headline_search(
    spark: SparkSession,
    data_dir: str,
    tone: str = "negative",
    text: str = " AFTER ",
    start: str = "2025-03-01",
    end: str = "2025-06-20",
) -> DataFrame:
    """Filter the Gold headlines by sentiment label, substring and date range."""
    return news.search_headlines(
        news_headlines(spark, data_dir), tone, text, start, end
    )


def headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 most frequent terms in the latest headlines across all tickers."""
    return news.get_top_headline_terms(
        news.get_latest_headlines(silver(spark, data_dir))
    )


def sentiment_lead_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each day's sentiment with the return on the ticker's next day with news."""
    return signals.build_sentiment_lead_pairs(news_sentiment_daily(spark, data_dir))


def sentiment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the relationship between sentiment and the subsequent return for each ticker."""
    return signals.compute_sentiment_impact(sentiment_lead_pairs(spark, data_dir))


def abnormal_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier returns relative to recent volatility and flag those with a news volume spike."""
    gold = market(spark, data_dir)
    return signals.detect_abnormal_moves(gold.returns, gold.news_volume)


def news_volume_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's news volume with its signed and absolute returns."""
    gold = market(spark, data_dir)
    return signals.compute_news_return_correlation(gold.returns, gold.news_volume)


def movers_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each day's top movers with volatility, news volume, sentiment and the strongest headline."""
    gold = market(spark, data_dir)
    return signals.enrich_movers_with_news(
        gold.returns, gold.news_volume, gold.headlines
    )
