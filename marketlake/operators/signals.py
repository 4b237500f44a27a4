"""Signals that relate news to price movements.

Every input has at most one row per ticker and day, or a capped number of headlines, so each
ticker's data fits in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    min_by,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    when,
)

from marketlake.functions.labels import correlation_strength
from marketlake.functions.stats import pearson_correlation, varies
from marketlake.operators.news import average_sentiment
from marketlake.operators.prices import ticker_date_window, top_movers, with_volatility

MIN_OBSERVATIONS = 3
VOLATILITY_EPSILON = 1e-6


def build_sentiment_lead_pairs(sentiment_daily: DataFrame) -> DataFrame:
    """Pair each day's sentiment with the return on the ticker's next day with news.

    Incomplete pairs are dropped after pairing, so a null return is never replaced by a later one.
    """
    return sentiment_daily.select(
        "ticker",
        "date",
        "avg_sentiment",
        "headline_count",
        lead("date").over(ticker_date_window()).alias("next_date"),
        lead("return_pct").over(ticker_date_window()).alias("next_return_pct"),
    ).filter("avg_sentiment IS NOT NULL AND next_return_pct IS NOT NULL")


def compute_sentiment_impact(lead_pairs: DataFrame) -> DataFrame:
    """Compute each ticker's correlation and linear regression of the next return on sentiment."""
    sentiment = col("avg_sentiment").cast("double")
    next_return = col("next_return_pct")
    slope = when(
        varies(sentiment) & varies(next_return), regr_slope(next_return, sentiment)
    ).otherwise(0.0)
    return (
        lead_pairs.groupBy("ticker")
        .agg(
            count("*").alias("pairs"),
            pearson_correlation(sentiment, next_return).alias("correlation"),
            slope.alias("slope"),
            (avg(next_return) - slope * avg(sentiment)).alias("intercept"),
        )
        .filter(col("pairs") >= MIN_OBSERVATIONS)
        .withColumn("strength", correlation_strength(col("correlation")))
    )


def detect_abnormal_moves(
    returns: DataFrame,
    news_volume: DataFrame,
    z_threshold: float = 3.0,
    lookback_days: int = 30,
    spike_factor: int = 3,
) -> DataFrame:
    """Find returns beyond ``z_threshold`` times the prior volatility and add the day's news volume.

    ``news_spike`` is true when the headline count exceeds ``spike_factor`` times its daily mean
    over the lookback window.
    """
    moves = (
        with_volatility(returns)
        .withColumn("prior_volatility", lag("volatility").over(ticker_date_window()))
        .withColumn("z_score", try_divide("return_pct", "prior_volatility"))
        .filter(
            (col("prior_volatility") > VOLATILITY_EPSILON)
            & (F.abs("z_score") > z_threshold)
        )
        .select("date", "ticker", "return_pct", "prior_volatility", "z_score")
    )

    # Union moves with news so that two window frames can replace a range join.
    timeline = moves.unionByName(news_volume, allowMissingColumns=True)
    date_window = Window.partitionBy("ticker").orderBy(unix_date("date"))
    headline_sum = F.sum("headline_count")
    is_spike = (
        col("headline_count") * lookback_days > col("prior_headlines") * spike_factor
    )
    return (
        timeline.select(
            *moves.columns,
            headline_sum.over(date_window.rangeBetween(0, 0)).alias("headline_count"),
            headline_sum.over(date_window.rangeBetween(-lookback_days, -1)).alias(
                "prior_headlines"
            ),
        )
        .filter("z_score IS NOT NULL")
        .fillna({"headline_count": 0, "prior_headlines": 0})
        .withColumn("news_spike", is_spike)
    )


def compute_news_return_correlation(
    returns: DataFrame, news_volume: DataFrame
) -> DataFrame:
    """Correlate each ticker's daily headline count with its returns and absolute returns.

    Only dates from the ticker's first to last news are included. Days without news in that range
    count as 0.
    """
    news_date_ranges = news_volume.groupBy("ticker").agg(
        F.min("date").alias("first_news"), F.max("date").alias("last_news")
    )
    headline_count = coalesce("headline_count", lit(0))
    return (
        returns.join(news_date_ranges, "ticker")
        .filter("date BETWEEN first_news AND last_news")
        .join(news_volume, ["ticker", "date"], "left")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            count("headline_count").alias("news_days"),
            F.round(pearson_correlation(headline_count, "return_pct"), 4).alias(
                "return_correlation"
            ),
            F.round(pearson_correlation(headline_count, F.abs("return_pct")), 4).alias(
                "size_correlation"
            ),
        )
        .filter(col("days") >= MIN_OBSERVATIONS)
    )


def enrich_movers_with_news(
    returns: DataFrame, news_volume: DataFrame, headlines: DataFrame
) -> DataFrame:
    """Return daily top movers with volatility, news volume, sentiment and strongest headline."""
    top_headline = min_by("headline", struct(-F.abs("sentiment"), "recency"))
    news_summary = (
        headlines.filter("sentiment IS NOT NULL")
        .groupBy("date", "ticker")
        .agg(average_sentiment(), top_headline.alias("top_headline"))
    )
    movers = top_movers(with_volatility(returns).drop("sample_size"))
    return (
        movers.join(news_volume, ["date", "ticker"], "left")
        .join(news_summary, ["date", "ticker"], "left")
        .select(*movers.columns, "headline_count", "avg_sentiment", "top_headline")
        .fillna({"headline_count": 0})
    )
