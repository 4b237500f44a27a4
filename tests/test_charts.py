"""Tests for the symbol page's time series and the ranking and pagination used to limit them."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, desc

from marketlake.operators import charts
from marketlake.operators.catalog import paginate_table
from marketlake.operators.ranking import latest_n_per_group, top_per_group
from marketlake.plans.market import DerivedMarket
from marketlake.queries import charts as queries
from marketlake.schemas import get_gold_table
from tests.brute_force import group_records
from tests.support import (
    DAY,
    NOON,
    UTC,
    assert_rows,
    make_bar,
    make_df,
    make_input_table,
    rows,
    run_sql,
)

SECOND = dt.timedelta(seconds=1)


def make_intraday_bar(start, interval, close, **fields):
    intraday_fields = {
        "source_type": "intraday",
        "ts": start.isoformat(),
        "interval": interval,
    }
    return make_bar("A", start.date(), close, **intraday_fields, **fields)


def make_market(spark, *records):
    return DerivedMarket(make_input_table(spark, "silver_records", records))


def test_range_includes_bar_at_cutoff_and_excludes_earlier_bars(spark):
    cutoff = NOON - dt.timedelta(1)
    year_start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    minute_bars = [
        make_intraday_bar(cutoff - SECOND, "1m", 1.0),
        make_intraday_bar(cutoff, "1m", 2.0, open=2.0, volume=7),
    ]
    hourly_bars = [
        make_intraday_bar(year_start - SECOND, "1h", 4.0),
        make_intraday_bar(year_start, "1h", 5.0, open=6.0),
    ]
    latest_bars = [
        make_intraday_bar(NOON, interval, 3.0) for interval in ("1m", "1h", "2m")
    ]
    bars_df = charts.intraday_range_bars(
        make_market(spark, *minute_bars, *hourly_bars, *latest_bars).intraday
    )
    columns = ("range_name", "close", "volume", "direction")
    assert rows(bars_df.filter("range_name IN ('1D', 'YTD')"), *columns) == [
        ("1D", 2, 7, "up"),
        ("1D", 3, 0, "down"),
        ("YTD", 3, 0, "down"),
        ("YTD", 5, 0, "down"),
    ]
    hourly_counts = dict(
        rows(bars_df.filter("`interval` = '1h'").groupBy("range_name").count())
    )
    assert hourly_counts == {"5D": 1, "1M": 1, "3M": 1, "6M": 3, "YTD": 2, "1Y": 3}


def test_range_stats_match_hand_computed_values(spark):
    market = make_market(
        spark,
        make_bar("A", "2024-12-31", 5.0, high=99.0, low=1.0),
        make_bar("A", "2025-05-30", 10.0, "early", low=9.0),
        make_bar("A", "2025-05-30", 50.0, "late", high=51.0),
        make_bar("A", DAY, 12.0),
    )
    stats_df = charts.range_stats(market.prices, market.intraday).drop(
        "ticker", "interval"
    )
    short_range_stats = [(name, 3, 20, 51, 9) for name in ("1M", "3M", "YTD")]
    assert_rows(
        stats_df,
        short_range_stats
        + [(name, 4, 140, 99, 1) for name in ("6M", "1Y", "5Y", "ALL")],
    )


def test_symbol_page_matches_source_tables(spark, data_dir):
    def load_by_ticker(query_name, sort_key):
        columns, sql_rows = run_sql(data_dir, query_name)
        records = sorted(
            (dict(zip(columns, row, strict=True)) for row in sql_rows), key=sort_key
        )
        return {
            ticker: group
            for (ticker,), group in group_records(records, "ticker").items()
        }

    def to_page_entries(records):
        return [
            {k: v for k, v in row.items() if k not in ("ticker", "recency")}
            for row in records
        ]

    bars = load_by_ticker(
        "daily_prices", lambda row: (-row["date"].toordinal(), row["source"])
    )
    news = load_by_ticker("news_headlines", lambda row: row["recency"])
    daily_sentiment = load_by_ticker("news_sentiment_daily", lambda row: row["date"])
    intervals = load_by_ticker("available_intervals", lambda row: row["ticker"])
    pages = queries.symbol_page(spark, data_dir).toArrow().to_pylist()
    assert sorted(page["ticker"] for page in pages) == sorted(
        {*bars, *news, *intervals}
    )
    for page in pages:
        ticker = page["ticker"]
        news_in_range = [
            r
            for r in news.get(ticker, [])
            if "2025-01-01" <= str(r["date"]) <= "2025-06-20"
        ]
        assert page["bars"] == to_page_entries(bars.get(ticker, [])[:8_000][::-1])
        assert page["headlines"] == to_page_entries(news_in_range[:200])
        assert page["tone_days"] == to_page_entries(
            daily_sentiment.get(ticker, [])[-2_000:]
        )
        assert page["intervals"] == (
            intervals[ticker][0]["intervals"] if ticker in intervals else []
        )


def test_symbol_page_filters_by_ticker_without_date_range(spark, sample_dir):
    page_df = queries.symbol_page(spark, sample_dir, [" zorb"], None, None)
    assert rows(page_df.selectExpr("ticker", "size(headlines)")) == [("ZORB", 200)]


@pytest.mark.parametrize(("threshold", "rows_per_task"), [("10m", 1_000), ("-1", 5)])
def test_latest_n_per_group_matches_top_per_group(
    spark, configure, threshold, rows_per_task
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    records = [("flood", n // 40, n) for n in range(90)] + [
        ("daily", n, n) for n in range(30)
    ]
    df = make_df(
        spark, "key string, day int, n int", [*records, ("rare", 0, 0)]
    ).repartition(3)
    order_by = [desc("day"), "n"]
    latest_df = latest_n_per_group(
        df, ["key"], col("day"), order_by, 12, rows_per_task=rows_per_task
    )
    assert rows(latest_df) == rows(top_per_group(df, ["key"], order_by, 12))


@pytest.mark.parametrize("offset", [0, 2_990, 2_998, 3_000])
def test_deep_pagination_ranks_only_dates_on_requested_page(spark, capsys, offset):
    sorted_rows = [
        (DAY - dt.timedelta(days_ago), ticker, 1)
        for days_ago in range(1_000)
        for ticker in "ABC"
    ]
    df = make_df(
        spark, "date date, ticker string, headline_count int", sorted_rows[::-1]
    )
    page_df = paginate_table(
        df.repartition(3), get_gold_table("news_volume_per_coin"), 4, offset
    )
    numbered_rows = [
        (position, *row, 3_000) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert rows(page_df) == numbered_rows[offset : offset + 4]
    page_df.explain()
    assert f"limit={offset + 4}" not in capsys.readouterr().out or offset == 0
