"""News volume, headline feeds, daily sentiment and word frequencies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lower, when

from marketlake.functions.dates import in_date_range
from marketlake.functions.labels import TONES, sentiment_label
from marketlake.functions.stats import exact_mean
from marketlake.functions.text import matches
from marketlake.operators.ranking import (
    clamp_limit,
    latest_n_per_group,
    top_per_group,
    top_n_rows,
)
from marketlake.operators.records import is_news, get_news_records
from marketlake.schemas import SCORE

HEADLINES_PER_TICKER = 2_000
MAX_FEED_LENGTH = 500
WORD_CLOUD_SIZE = 60

# Words too common to be informative in a word cloud.
STOP_WORDS = """
    about after all amid and are before but can could doesn't don't for from get gets got had has
    have how into it's its more most new not now off one only other out over per said say says
    should some such than that the their them then there these they this those top two via was
    were what when where which who whom why will with would you your
""".split()


def news_volume(silver: DataFrame) -> DataFrame:
    """Count the news records for each date and ticker, without any cap."""
    return (
        get_news_records(silver)
        .groupBy("date", "ticker")
        .agg(count("*").alias("headline_count"))
    )


def compute_news_totals(daily_counts: DataFrame) -> DataFrame:
    """Sum each ticker's daily news counts into ``news_rows``."""
    return daily_counts.groupBy("ticker").agg(
        F.sum("headline_count").alias("news_rows")
    )


def get_distinct_headlines(silver: DataFrame) -> DataFrame:
    """Return the distinct headline texts, so that each is scored only once."""
    return (
        silver.filter(is_news())
        .filter("headline IS NOT NULL")
        .select("headline")
        .distinct()
    )


def recency_order() -> list[Column | str]:
    """Return the sort order for serving a ticker's headlines, newest first."""
    return [desc("date"), "headline", "source", "url"]


def get_latest_headlines(
    silver: DataFrame, per_ticker: int = HEADLINES_PER_TICKER
) -> DataFrame:
    """Return each ticker's latest headlines, without scores; ``recency`` is 1 for the newest."""
    headlines = get_news_records(silver).filter("headline IS NOT NULL")
    order = recency_order()
    latest = latest_n_per_group(
        headlines, ["ticker"], col("date"), order, per_ticker, "recency"
    )
    return latest.select("ticker", "recency", "date", "headline", "url", "source")


def count_of_tone(tone: str) -> Column:
    """Return an aggregate counting the headlines with a sentiment label, as ``<tone>_count``."""
    return count_if(col("sentiment_label") == tone).alias(f"{tone}_count")


def average_sentiment() -> Column:
    """Return an aggregate for the mean score to four decimal places, null if nothing is scored."""
    return exact_mean("sentiment").cast(SCORE).alias("avg_sentiment")


def aggregate_daily_sentiment(headlines: DataFrame) -> DataFrame:
    """Compute the mean sentiment and counts of served headlines for each date and ticker."""
    return headlines.groupBy("date", "ticker").agg(
        average_sentiment(),
        count("*").alias("headline_count"),
        count_of_tone("positive"),
        count_of_tone("negative"),
    )


def sentiment_daily(headlines: DataFrame, returns: DataFrame) -> DataFrame:
    """Left join the result of :func:`aggregate_daily_sentiment` to same-day returns."""
    return aggregate_daily_sentiment(headlines).join(
        returns, ["date", "ticker"], "left"
    )


def count_headlines_by_sentiment(headlines: DataFrame) -> DataFrame:
    """Count each ticker's positive, neutral and negative headlines."""
    return headlines.groupBy("ticker").agg(*map(count_of_tone, TONES))


def get_headline_feed(
    headlines: DataFrame,
    limit: int = 50,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Return each ticker's latest headlines within an inclusive date range."""
    in_range = headlines.filter(in_date_range(col("date"), start, end))
    feed = top_per_group(
        in_range,
        ["ticker"],
        ["recency"],
        clamp_limit(limit, MAX_FEED_LENGTH),
        "position",
    )
    return feed.select(
        "ticker", "position", *headlines.drop("ticker", "recency").columns
    )


def search_headlines(
    headlines: DataFrame,
    tone: str | None = None,
    query: str = "",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Filter headlines by sentiment label, date range and case-insensitive substring.

    If a headline's stored label is not in ``TONES``, its label is derived from its score.
    """
    filtered = headlines.filter(in_date_range(col("date"), start, end))
    if search_term := query.strip().lower():
        filtered = filtered.filter(lower("headline").contains(search_term))
    if tone:
        label = col("sentiment_label")
        resolved = when(label.isin(*TONES), label).otherwise(
            sentiment_label(col("sentiment"))
        )
        filtered = filtered.filter(resolved == tone)
    return filtered


def count_words(headlines: DataFrame, *keys: str) -> DataFrame:
    """Count each word of three or more characters per group of ``keys``, excluding stop words."""
    word = explode(matches(lower("headline"), "[a-z']{3,}")).alias("word")
    return (
        headlines.select(*keys, word)
        .filter(~col("word").isin(STOP_WORDS))
        .groupBy(*keys, "word")
        .agg(count("*").alias("occurrences"))
    )


def get_top_headline_terms(
    headlines: DataFrame, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words in the given headlines."""
    ranked = top_n_rows(count_words(headlines), [desc("occurrences"), "word"], limit)
    return ranked.select("word", "rank", "occurrences")
