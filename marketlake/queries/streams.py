"""Backfills that replay a stored table through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries.inputs import lexicon, create_scratch_lake, table
from marketlake.sources.dataset import Dataset
from marketlake.streaming.news import follow_stories, follow_tone
from marketlake.streaming.prices import follow_candles, follow_charts, follow_returns
from marketlake.streaming.runner import replay
from marketlake.streaming.silver import stream_bronze_lines


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver incrementally from Bronze lines, which may arrive out of order."""
    lake = create_scratch_lake(spark)
    stream_bronze_lines(lake, _replay_table(spark, data_dir, "bronze_lines"))
    return lake.silver.read()


def stream_live_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of candle responses into daily coin prices."""
    payloads = _replay_table(spark, data_dir, "candle_payloads")
    return follow_candles(
        create_scratch_lake(spark), payloads, table(spark, data_dir, "watchlist")
    ).read()


def stream_intraday_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of overlapping chart responses into intraday prices."""
    return follow_charts(
        create_scratch_lake(spark), _replay_table(spark, data_dir, "chart_payloads")
    ).read()


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update returns and rolling volatility incrementally from new, late and corrected bars."""
    return follow_returns(
        create_scratch_lake(spark), _replay_table(spark, data_dir, "silver_records")
    ).read()


def stream_news_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled stories, tracking when each was first and last seen."""
    payloads = _replay_table(spark, data_dir, "feed_payloads")
    stories = follow_stories(
        create_scratch_lake(spark), payloads, table(spark, data_dir, "watchlist")
    )
    return stories.read().drop("payload_id", "position")


def stream_news_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily news volume and sentiment per ticker as records arrive."""
    records = _replay_table(spark, data_dir, "silver_records")
    sentiment = follow_tone(
        create_scratch_lake(spark), records, lexicon(spark, data_dir)
    )
    return sentiment.read().drop("scored_count", "score_total")


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(Dataset(spark, data_dir), name)
