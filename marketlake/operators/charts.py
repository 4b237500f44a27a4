"""Chart series and summary metrics for the symbol page, computed for all tickers in one plan."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    desc,
    explode,
    first,
    format_string,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring,
    try_element_at,
    unix_seconds,
    when,
    year,
)

from marketlake.functions.dates import (
    SECONDS_PER_DAY,
    epoch_to_date,
    date_to_epoch_seconds,
    to_utc_date,
)
from marketlake.functions.labels import bar_direction, sentiment_label
from marketlake.functions.stats import exact_mean, percent_change
from marketlake.operators.news import average_sentiment, get_headline_feed
from marketlake.operators.prices import latest_close, get_recent_prices
from marketlake.operators.ranking import (
    clamp_limit,
    latest_n_per_group,
    rerank_oldest_first,
    top_per_group,
)
from marketlake.operators.skew import join_lookup
from marketlake.runtime import materialize
from marketlake.schemas import PRICE_FIELDS

DAILY_INTERVAL = "1d"
SERVED_INTERVALS = ("1m", "5m", "15m", "1h")
MAX_INTRADAY_BARS = 20_000
MAX_SENTIMENT_DAYS = 2_000
MARKER_LABEL_LENGTH = 40

# Limits on the history loaded by the symbol page.
PAGE_BARS = 8_000
PAGE_HEADLINES = 200
PAGE_TONE_DAYS = 2_000

# Lookback in days for each trailing range. YTD and ALL have no fixed length.
RANGE_DAYS = {"1D": 1, "5D": 5, "1M": 31, "3M": 92, "6M": 183, "1Y": 365, "5Y": 1826}

# Chart ranges available for each bar interval.
INTERVAL_RANGES = {
    "1m": ("1D", "5D"),
    "5m": ("1D", "5D", "1M"),
    "15m": ("1D", "5D", "1M"),
    "1h": ("5D", "1M", "3M", "6M", "YTD", "1Y"),
    "1d": ("1M", "3M", "6M", "YTD", "1Y", "5Y", "ALL"),
}


def price_series(prices: DataFrame, limit: int = 1_000) -> DataFrame:
    """Return each ticker's latest daily bars across sources; ``position`` 1 is the oldest."""
    latest = get_recent_prices(prices, limit).withColumnRenamed("recency", "position")
    return rerank_oldest_first(latest, ["ticker"], "position").select(
        "ticker", "position", "date", "source", *PRICE_FIELDS, "volume"
    )


def intraday_series(intraday: DataFrame, limit: int = 5_000) -> DataFrame:
    """Return the latest bars per ticker and served interval; ``position`` 1 is the oldest."""
    series_key = ["ticker", "interval"]
    day = to_utc_date(col("ts"))
    limit = clamp_limit(limit, MAX_INTRADAY_BARS)
    latest = latest_n_per_group(
        _filter_served_intervals(intraday),
        series_key,
        day,
        [desc("ts")],
        limit,
        "position",
    )
    return rerank_oldest_first(latest, series_key, "position").select(
        *series_key, "position", "ts", "date", *PRICE_FIELDS, "volume"
    )


def get_sentiment_series(sentiment_daily: DataFrame, days: int = 365) -> DataFrame:
    """Return sentiment for each ticker's latest days with news; ``position`` 1 is the oldest."""
    days = clamp_limit(days, MAX_SENTIMENT_DAYS)
    latest = top_per_group(
        sentiment_daily, ["ticker"], [desc("date")], days, "position"
    )
    return rerank_oldest_first(latest, ["ticker"], "position").select(
        "position", *sentiment_daily.columns
    )


def available_intervals(intraday: DataFrame) -> DataFrame:
    """List each ticker's served intervals that have enough bars to plot a line."""
    plottable_intervals = (
        when(count_if(col("interval") == interval) > 1, interval)
        for interval in SERVED_INTERVALS
    )
    return intraday.groupBy("ticker").agg(
        array_compact(array(*plottable_intervals)).alias("intervals")
    )


def get_trailing_range_bars(prices: DataFrame, range_name: str = "1Y") -> DataFrame:
    """Return daily bars and their direction for a range ending at each ticker's latest bar."""
    if range_name not in (*RANGE_DAYS, "YTD", "ALL"):
        raise ValueError(f"unknown range {range_name!r}")
    bars = _daily_with_epoch_times(prices).filter(_is_in_range(lit(range_name)))
    return _with_direction(bars, "ticker", "date", "source")


def intraday_range_bars(intraday: DataFrame) -> DataFrame:
    """Return intraday bars and their direction for every chart range of each served interval."""
    bars = _explode_chart_ranges(_intraday_with_epoch_times(intraday))
    return _with_direction(bars, "ticker", "interval", "range_name", "ts")


def range_stats(prices: DataFrame, intraday: DataFrame) -> DataFrame:
    """Compute change, high, low and bar count for each series and range with at least two bars."""
    columns = ["ticker", "interval", "time", "last_time", "high", "low", "close"]
    source_window = Window.partitionBy("ticker", "time").orderBy("source")
    daily = _daily_with_epoch_times(prices).withColumns(
        {"interval": lit(DAILY_INTERVAL), "close": first("close").over(source_window)}
    )
    bars = daily.select(columns).unionByName(
        _intraday_with_epoch_times(intraday).select(columns)
    )
    change = percent_change(min_by("close", "time"), max_by("close", "time"))
    return (
        _explode_chart_ranges(bars)
        .groupBy("ticker", "interval", "range_name")
        .agg(
            F.count("*").alias("bars"),
            change.alias("change_pct"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .filter("bars >= 2")
    )


def build_news_markers(bars: DataFrame, headlines: DataFrame) -> DataFrame:
    """Build a labeled sentiment marker for each day that has both a visible bar and news."""
    count = F.count("*")
    mean = exact_mean("sentiment")
    truncated_headline = F.min(substring("headline", 1, MARKER_LABEL_LENGTH))
    label = when(count == 1, truncated_headline).otherwise(
        format_string("%d news", count)
    )
    markers = headlines.groupBy("ticker", "date").agg(
        count.alias("headline_count"),
        average_sentiment(),
        when(mean.isNull(), "unscored").otherwise(sentiment_label(mean)).alias("tone"),
        label.alias("label"),
    )
    return markers.join(bars, ["ticker", "date"], "left_semi")


def build_symbol_summary(
    prices: DataFrame,
    headlines: DataFrame,
    max_bars: int = PAGE_BARS,
    max_headlines: int = PAGE_HEADLINES,
) -> DataFrame:
    """Summarize the bars and headlines loaded by the symbol page for each ticker with prices."""
    first_close = min_by("close", struct("date", "source"))
    price_stats = (
        get_recent_prices(prices, max_bars)
        .groupBy("ticker")
        .agg(
            latest_close().alias("last_close"),
            percent_change(first_close, latest_close()).alias("total_return_pct"),
            F.count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            sort_array(collect_set("source")).alias("sources"),
        )
    )
    news_stats = (
        headlines.filter(f"recency <= {max_headlines}")
        .groupBy("ticker")
        .agg(F.count("*").alias("headlines"), average_sentiment())
    )
    return price_stats.join(news_stats, "ticker", "left").fillna({"headlines": 0})


def build_symbol_records(
    prices: DataFrame,
    headlines: DataFrame,
    sentiment_daily: DataFrame,
    intraday: DataFrame,
    news_start: dt.date | str | None = None,
    news_end: dt.date | str | None = None,
) -> DataFrame:
    """Build one row per ticker with all of its symbol page data as arrays, which may be empty.

    ``bars`` and ``tone_days`` hold the latest rows, oldest first. ``headlines`` holds the latest
    rows in the date range, newest first. Limits are applied before the arrays are collected.
    """

    def collect_series(name: str, series: DataFrame) -> DataFrame:
        entry = struct(*series.drop("ticker", "position").columns).alias("entry")
        sorted_entries = sort_array(collect_list(struct("position", entry)))["entry"]
        return series.groupBy("ticker").agg(sorted_entries.alias(name))

    parts = (
        collect_series("bars", price_series(prices, PAGE_BARS)),
        collect_series(
            "headlines",
            get_headline_feed(headlines, PAGE_HEADLINES, news_start, news_end),
        ),
        collect_series(
            "tone_days", get_sentiment_series(sentiment_daily, PAGE_TONE_DAYS)
        ),
        available_intervals(intraday),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    array_columns = (
        coalesce(first(name, ignorenulls=True), array()).alias(name)
        for name in combined.drop("ticker").columns
    )
    return combined.groupBy("ticker").agg(*array_columns)


def _filter_served_intervals(intraday: DataFrame) -> DataFrame:
    return intraday.filter(col("interval").isin(*SERVED_INTERVALS))


def _daily_with_epoch_times(prices: DataFrame) -> DataFrame:
    """Add ``time`` and the per-ticker ``last_time`` to daily bars, in epoch seconds."""
    bars = prices.withColumn("time", date_to_epoch_seconds(col("date")))
    return bars.withColumn(
        "last_time", F.max("time").over(Window.partitionBy("ticker"))
    )


def _intraday_with_epoch_times(intraday: DataFrame) -> DataFrame:
    """Return served bars with ``time`` and the per-series ``last_time``, in epoch seconds."""
    series_key = ["ticker", "interval"]
    bars = _filter_served_intervals(intraday).withColumn("time", unix_seconds("ts"))
    last_times = materialize(
        bars.groupBy(series_key).agg(F.max("time").alias("last_time"))
    )
    return join_lookup(bars, last_times, series_key, "time")


def _explode_chart_ranges(bars: DataFrame) -> DataFrame:
    """Explode each bar into one row per ``range_name`` of its interval that contains it."""
    range_names = _map_lookup(
        {interval: list(names) for interval, names in INTERVAL_RANGES.items()},
        "interval",
    )
    return bars.withColumn("range_name", explode(range_names)).filter(
        _is_in_range(col("range_name"))
    )


def _with_direction(bars: DataFrame, *key: str) -> DataFrame:
    direction = bar_direction(col("open"), col("close")).alias("direction")
    return bars.select(*key, *PRICE_FIELDS, "volume", direction).fillna({"volume": 0})


def _is_in_range(range_name: Column) -> Column:
    time = col("time")
    last_time = col("last_time")
    return (
        when(range_name == "ALL", True)
        .when(
            range_name == "YTD",
            year(epoch_to_date(time)) == year(epoch_to_date(last_time)),
        )
        .otherwise(
            last_time - time <= _map_lookup(RANGE_DAYS, range_name) * SECONDS_PER_DAY
        )
    )


def _map_lookup(mapping: dict, key: Column | str) -> Column:
    map_literal = create_map(
        *(lit(part) for entry in mapping.items() for part in entry)
    )
    return try_element_at(map_literal, key)
