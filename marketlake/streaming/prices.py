"""Streaming jobs that update price tables from poller responses and Silver records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.operators.prices import (
    DAILY_KEY,
    INTRADAY_KEY,
    daily_returns,
    fold_daily,
    fold_intraday,
    price_merge_aggregates,
    with_volatility,
)
from marketlake.operators.records import get_daily_bars, get_intraday_bars
from marketlake.plans.lake import Lake
from marketlake.runtime import materialize
from marketlake.sources import responses
from marketlake.sources.merge_table import MicroBatch, MergeTable
from marketlake.streaming.runner import (
    MONTH_PARTITION_EXPR,
    observe_failures,
    aggregate_into_table,
    run_stream,
)

TICKER_BUCKETS = 4
# Days per partition for each bar interval; shorter intervals use daily partitions. This keeps a
# partition to a few hundred bars per stock, however much history the longer intervals cover.
PARTITION_DAYS = {"15m": 14, "30m": 14, "60m": 56, "1h": 56, "1d": 364}


def follow_candles(
    lake: Lake, payloads: DataFrame, watchlist: DataFrame, every: str | None = None
) -> MergeTable:
    """Merge a stream of candle responses into one bar per coin and day."""

    def build_daily_bars(parsed: DataFrame) -> DataFrame:
        return (
            responses.candle_records(parsed, watchlist)
            .withColumn("date", col("date").cast("date"))
            .withColumnRenamed("fetched_at", "last_fetched_at")
            .filter("date IS NOT NULL")
        )

    def aggregate_candles(candles: DataFrame) -> DataFrame:
        last_fetched_at = F.max("last_fetched_at").alias("last_fetched_at")
        return candles.groupBy(*DAILY_KEY).agg(
            *price_merge_aggregates(), last_fetched_at
        )

    stream = observe_failures(responses.parse_candles(payloads))
    table_name = "live_daily_prices"
    return aggregate_into_table(
        lake,
        table_name,
        stream,
        build_daily_bars,
        aggregate_candles,
        DAILY_KEY,
        MONTH_PARTITION_EXPR,
        every,
    )


def follow_charts(
    lake: Lake, payloads: DataFrame, every: str | None = None
) -> MergeTable:
    """Merge a stream of overlapping chart responses into one row per intraday bar."""

    def build_intraday_bars(parsed: DataFrame) -> DataFrame:
        return get_intraday_bars(responses.chart_records(parsed))

    stream = observe_failures(responses.parse_charts(payloads))
    when_clauses = " ".join(
        f"WHEN '{interval}' THEN {days}" for interval, days in PARTITION_DAYS.items()
    )
    partition_days_expr = f"CASE `interval` {when_clauses} ELSE 1 END"
    time_bucket_expr = f"unix_seconds(ts) div (86400 * {partition_days_expr})"
    return aggregate_into_table(
        lake,
        "intraday_prices",
        stream,
        build_intraday_bars,
        fold_intraday,
        INTRADAY_KEY,
        partition_days_expr,
        every,
        time_bucket_expr,
    )


def follow_returns(
    lake: Lake,
    silver: DataFrame,
    every: str | None = None,
    buckets: int = TICKER_BUCKETS,
) -> MergeTable:
    """Incrementally update daily prices, returns and volatility, and return the returns table.

    A late bar can change a ticker's primary source and therefore all of its returns. Returns are
    recomputed from stored prices for every ticker in a batch, and only changes are written. Both
    tables are partitioned by ticker into ``buckets`` hash buckets, and then by year.
    """

    def compute_returns(prices: DataFrame) -> DataFrame:
        return with_volatility(daily_returns(prices))

    def create_table(
        name: str, template_df: DataFrame, *key_columns: str
    ) -> MergeTable:
        partition_exprs = f"pmod(xxhash64(ticker), {buckets})", "year(date)"
        return MergeTable(
            lake.spark,
            lake.table_path(name),
            template_df.schema,
            key_columns,
            *partition_exprs,
        )

    bars = get_daily_bars(silver)
    prices_table = create_table("daily_prices", fold_daily(bars), *DAILY_KEY)
    returns_table = create_table(
        "daily_returns", compute_returns(prices_table.read()), "date", "ticker"
    )

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        prices_table.upsert(batch_df, fold_daily, batch)
        tickers = materialize(batch_df.select("ticker").distinct())
        returns_table.replace_matching(
            tickers, compute_returns(prices_table.read_matching(tickers)), batch
        )

    run_stream(bars, lake.checkpoint_path("daily_returns"), merge_batch, every)
    return returns_table
