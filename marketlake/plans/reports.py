"""Build the DataFrames for each dashboard page from the lake's stored layers.

Each function returns DataFrames keyed by name, so most computation runs only for those the caller uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketlake.errors import LakeError
from marketlake.functions.text import normalize_tickers
from marketlake.operators import (
    catalog,
    charts,
    comparison,
    inventory,
    monitoring,
    news,
    signals,
)
from marketlake.plans.lake import Lake
from marketlake.plans.market import StoredMarket
from marketlake.runtime import create_local_dataframe
from marketlake.schemas import INT, LONG, TEXT, struct_of
from marketlake.sources.bronze import preview_records

Page = dict[str, DataFrame]


def build_market_page(lake: Lake, search: str = "") -> Page:
    """Build the warehouse coverage views and list the symbols containing ``search``."""
    market = StoredMarket(lake.gold)
    symbols = catalog.build_symbol_catalog(market.prices, market.news_volume)
    return {
        "overview": catalog.warehouse_overview(market.prices),
        "tables": inventory.table_coverage(lake.gold.tables()),
        "sources": catalog.source_mix(market.prices),
        "symbols": catalog.roll_up_symbols(symbols),
        "matches": catalog.symbol_search(market.prices, search),
        "best_covered": catalog.top_tickers_by_bar_count(market.prices),
        "most_reported": catalog.top_tickers_by_news_count(
            market.prices, market.news_volume
        ),
    }


def build_symbol_page(
    lake: Lake,
    tickers: Iterable[str],
    range_name: str = "1Y",
    sentiment: str | None = None,
    search_text: str = "",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> Page:
    """Build charts, statistics and news for ``tickers``. The last four arguments filter the headline feed."""
    market = StoredMarket(lake.gold, tickers)
    bars = charts.get_trailing_range_bars(market.prices, range_name)
    matching_headlines = news.search_headlines(
        market.headlines, sentiment, search_text, start, end
    )
    return {
        "summary": charts.build_symbol_summary(market.prices, market.headlines),
        "prices": charts.price_series(market.prices, charts.PAGE_BARS),
        "range_bars": bars,
        "range_stats": charts.range_stats(market.prices, market.intraday),
        "intervals": charts.available_intervals(market.intraday),
        "intraday": charts.intraday_series(market.intraday),
        "intraday_range_bars": charts.intraday_range_bars(market.intraday),
        "markers": charts.build_news_markers(bars, market.headlines),
        "tones": news.count_headlines_by_sentiment(market.headlines),
        "headlines": news.get_headline_feed(matching_headlines, charts.PAGE_HEADLINES),
        "sentiment": charts.get_sentiment_series(
            market.sentiment_daily, charts.PAGE_TONE_DAYS
        ),
        "impact": signals.compute_sentiment_impact(
            signals.build_sentiment_lead_pairs(market.sentiment_daily)
        ),
    }


def build_comparison_page(lake: Lake, tickers: Iterable[str]) -> Page:
    """Build the views that compare two or more tickers."""
    tickers = normalize_tickers(tickers)
    if len(tickers) < comparison.MIN_TICKERS:
        raise LakeError(f"a comparison takes at least {comparison.MIN_TICKERS} tickers")
    requested = create_local_dataframe(
        lake.spark,
        [(0, position, ticker) for position, ticker in enumerate(tickers, start=1)],
        struct_of(request_id=LONG, position=INT, ticker=TEXT),
    )
    market = StoredMarket(lake.gold, tickers)
    metrics = comparison.ticker_metrics(
        market.prices, market.returns, market.news_volume
    )
    recent_returns = market.recent_returns
    views = {
        "metrics": comparison.join_ticker_metrics(requested, metrics),
        "profiles": comparison.profile_scores(metrics),
        "correlations": comparison.compute_correlation_matrix(
            requested, recent_returns
        ),
        "histogram": comparison.compute_return_histogram(requested, recent_returns),
        "density": comparison.compute_return_density(requested, recent_returns),
        "bubbles": comparison.get_return_volume_points(
            requested, recent_returns, market.prices
        ),
        "words": comparison.get_top_terms_per_request(requested, market.headlines),
    }
    return {name: view.drop("request_id") for name, view in views.items()}


def build_layers_page(lake: Lake) -> Page:
    """Build the views of Bronze and Silver storage and of past run metrics."""
    return {
        "bronze": inventory.bronze_sizes(lake.bronze.files()),
        "bronze_preview": preview_records(lake.bronze.opening_lines()),
        "silver": inventory.silver_inventory(lake.silver.read(), lake.silver.files()),
        "runs": monitoring.compute_daily_totals(lake.metrics.read()),
        "readings": monitoring.get_latest_daily_readings(lake.metrics.read()),
    }
