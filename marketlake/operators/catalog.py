"""Warehouse catalog queries: symbols, sources, coverage and table pagination."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    when,
    zeroifnull,
)

from marketlake.functions.dates import to_utc_date, in_date_range
from marketlake.functions.labels import asset_kind
from marketlake.operators.news import compute_news_totals
from marketlake.operators.prices import compute_source_coverage
from marketlake.operators.ranking import clamp_limit, top_n_rows
from marketlake.schemas import GoldTable

MAX_PAGE_ROWS = 500


def build_symbol_catalog(prices_df: DataFrame, news_volume_df: DataFrame) -> DataFrame:
    """Return coverage and latest close per ticker and price source, with the ticker's news count."""
    coverage_df = compute_source_coverage(prices_df).withColumnRenamed(
        "price_rows", "ohlcv_rows"
    )
    return _with_news_count(coverage_df, news_volume_df)


def roll_up_symbols(catalog_df: DataFrame) -> DataFrame:
    """Aggregate to one row per ticker, taking attributes from its alphabetically first source."""
    return catalog_df.groupBy("ticker").agg(
        F.min("source").alias("source"),
        asset_kind(F.min("source")).alias("asset_kind"),
        F.sum("ohlcv_rows").alias("ohlcv_rows"),
        F.max("news_rows").alias("news_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by("latest_close", "source").alias("latest_close"),
    )


def symbol_search(prices_df: DataFrame, query: str, limit: int = 60) -> DataFrame:
    """Return the first ``limit`` priced tickers containing ``query``, with the total match count."""
    matches_df = (
        prices_df.filter(col("ticker").contains(query.strip().upper()))
        .groupBy("ticker")
        .agg(count("*").alias("ohlcv_rows"))
    )
    return top_n_rows(matches_df, ["ticker"], limit, "position").select(
        "ticker",
        "position",
        "ohlcv_rows",
        _row_count(matches_df).alias("total_matches"),
    )


def warehouse_overview(prices_df: DataFrame) -> DataFrame:
    """Return one row with exact ticker and trading day counts and the date range."""
    return prices_df.agg(
        count_distinct("ticker").alias("tickers"),
        count_distinct("date").alias("trading_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def source_mix(prices_df: DataFrame, top_n: int = 12) -> DataFrame:
    """Return the top price sources by row count, each with its share of the top-N total."""
    sources_df = prices_df.groupBy("source").agg(
        count("*").alias("price_rows"), count_distinct("ticker").alias("tickers")
    )
    share = col("price_rows") / F.sum("price_rows").over(Window.partitionBy()) * 100
    return top_n_rows(sources_df, [desc("price_rows"), "source"], top_n).select(
        "source", "rank", "price_rows", "tickers", share.alias("share_pct")
    )


def top_tickers_by_bar_count(prices_df: DataFrame, top_n: int = 40) -> DataFrame:
    """Return the tickers with the most bars across all sources, as candidates for polling."""
    counts_df = prices_df.groupBy("ticker").agg(count("*").alias("price_rows"))
    ranked_df = top_n_rows(counts_df, [desc("price_rows"), "ticker"], top_n)
    return ranked_df.select("ticker", "rank", "price_rows")


def top_tickers_by_news_count(
    prices_df: DataFrame, news_volume_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top tickers by news count among those with price data."""
    counts_df = _with_news_count(prices_df.select("ticker").distinct(), news_volume_df)
    ranked_df = top_n_rows(counts_df, [desc("news_rows"), "ticker"], top_n)
    return ranked_df.select("ticker", "rank", "news_rows")


def paginate_table(
    rows: DataFrame,
    table: GoldTable,
    limit: int = 50,
    offset: int = 0,
    column: str | None = None,
    value: str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Return one page of a Gold table in its fixed sort order, with the total filtered row count.

    ``value`` is matched as a case-insensitive substring of ``column``, with ``_`` and ``%`` as
    wildcards. Unknown columns and malformed dates are ignored.

    Row counts grouped by the leading sort column (usually the date) give the total and identify
    the sections that overlap the page. Only those sections are ranked, however large the offset.
    """
    filtered_df = rows.filter(in_date_range(col("date"), start, end))
    if value and column in rows.columns:
        pattern = "%" + value.replace("\\", "\\\\") + "%"
        filtered_df = filtered_df.filter(col(column).cast("string").ilike(pattern))

    offset = max(offset, 0)
    page_end = offset + clamp_limit(limit, MAX_PAGE_ROWS)
    leading_key = table.page_order[0]
    section = (
        to_utc_date(col("ts")) if leading_key == "-ts" else col(leading_key.lstrip("-"))
    )
    section_window = Window.orderBy(
        desc("section") if leading_key.startswith("-") else "section"
    )
    sections_df = filtered_df.groupBy(section.alias("section")).count()
    sections_df = sections_df.withColumn(
        "before", F.sum("count").over(section_window) - col("count")
    )
    overlaps_page = (col("before") + col("count") > offset) & (col("before") < page_end)
    total_rows, skipped_rows, page_sections = sections_df.agg(
        F.sum("count"),
        zeroifnull(F.min(when(overlaps_page, col("before")))),
        collect_list(when(overlaps_page, col("section"))),
    ).first()

    # Use the remaining columns as tie-breakers so that pages neither overlap nor skip rows.
    sort_cols = [
        desc(name[1:]) if name.startswith("-") else name for name in table.page_order
    ]
    sort_cols += table.key or rows.columns
    ranked_df = top_n_rows(
        filtered_df.filter(section.isin(page_sections)),
        sort_cols,
        page_end - skipped_rows if page_sections else 0,
    )
    position = (col("rank").cast("long") + skipped_rows).alias("position")
    page_df = ranked_df.select(
        position, *rows.columns, lit(total_rows).cast("long").alias("total")
    )
    return page_df.filter(col("position") > offset)


def _with_news_count(symbols_df: DataFrame, news_volume_df: DataFrame) -> DataFrame:
    return symbols_df.join(
        compute_news_totals(news_volume_df), "ticker", "left"
    ).fillna({"news_rows": 0})


def _row_count(rows: DataFrame) -> Column:
    return rows.select(count("*")).scalar()
