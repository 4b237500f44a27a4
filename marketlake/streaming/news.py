"""Streaming jobs that update news tables from feed responses and Silver records.

Both tables hold counts, so a replayed batch would be double-counted. Storing the batch id with
each merge prevents that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, try_divide

from marketlake.operators.records import get_news_records
from marketlake.operators.sentiment import with_sentiment
from marketlake.plans.lake import Lake
from marketlake.schemas import SCORE
from marketlake.sources.feeds import build_feed_records, parse_feeds
from marketlake.sources.merge_table import MergeTable
from marketlake.streaming.runner import (
    MONTH_PARTITION_EXPR,
    observe_failures,
    aggregate_into_table,
)

_OBSERVATION_ORDER = ("first_seen", "payload_id", "position")
_STORY_FIELDS = ("ticker", "date", "source", "headline", "url")
_SENTIMENT_COUNT_COLUMNS = (
    "headline_count",
    "positive_count",
    "negative_count",
    "scored_count",
)


def follow_stories(
    lake: Lake, payloads: DataFrame, watchlist: DataFrame, every: str | None = None
) -> MergeTable:
    """Deduplicate polled stories, keeping the first version, last-seen time and poll count."""

    def build_observations(parsed: DataFrame) -> DataFrame:
        records = build_feed_records(parsed, watchlist)
        records = records.selectExpr(
            "*", "fetched_at AS first_seen", "fetched_at AS last_seen"
        )
        deduplicated_df = _aggregate_stories(
            records.withColumn("polls", lit(1)), "payload_id"
        )
        return deduplicated_df.withColumn("polls", lit(1))

    # A story's id contains its date, so the daily partition can be derived from the key.
    partition_expr = "replace(regexp_extract(external_id, '[|]([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '-')"
    stream = observe_failures(parse_feeds(payloads))
    key_columns = ["external_id"]
    return aggregate_into_table(
        lake,
        "stories",
        stream,
        build_observations,
        _aggregate_stories,
        key_columns,
        partition_expr,
        every,
    )


def follow_tone(
    lake: Lake, silver: DataFrame, lexicon: DataFrame, every: str | None = None
) -> MergeTable:
    """Incrementally update daily headline counts and sentiment for each ticker.

    The exact sum and count of the scores are stored alongside the mean, so merges are lossless.
    """

    def build_sentiment_counts(records: DataFrame) -> DataFrame:
        headline_counts = records.groupBy("headline", "date", "ticker").agg(
            count("*").alias("copies")
        )
        return with_sentiment(headline_counts, lexicon).selectExpr(
            "date",
            "ticker",
            "copies AS headline_count",
            "IF(sentiment_label = 'positive', copies, 0) AS positive_count",
            "IF(sentiment_label = 'negative', copies, 0) AS negative_count",
            "IF(sentiment IS NULL, 0, copies) AS scored_count",
            "copies * sentiment AS score_total",
        )

    stream = get_news_records(silver)
    key_columns = ["date", "ticker"]
    return aggregate_into_table(
        lake,
        "news_tone",
        stream,
        build_sentiment_counts,
        _aggregate_sentiment,
        key_columns,
        MONTH_PARTITION_EXPR,
        every,
    )


def _aggregate_stories(sightings: DataFrame, *within: str) -> DataFrame:
    return (
        sightings.groupBy("external_id", *within)
        .agg(
            F.min(struct(*_OBSERVATION_ORDER, *_STORY_FIELDS)).alias("first"),
            F.max("last_seen").alias("last_seen"),
            F.sum("polls").alias("polls"),
        )
        .select("external_id", "first.*", "last_seen", "polls")
        .select(
            "external_id", *_STORY_FIELDS, *_OBSERVATION_ORDER, "last_seen", "polls"
        )
    )


def _aggregate_sentiment(tallies: DataFrame) -> DataFrame:
    score_total = F.sum("score_total").cast("decimal(18,4)")
    return tallies.groupBy("date", "ticker").agg(
        try_divide(score_total, F.sum("scored_count"))
        .cast(SCORE)
        .alias("avg_sentiment"),
        *(F.sum(name).alias(name) for name in _SENTIMENT_COUNT_COLUMNS),
        score_total.alias("score_total"),
    )
