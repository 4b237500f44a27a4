"""Tests for hand-computed cases and options that the predefined queries leave at their defaults."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from marketlake.errors import UnknownTableError
from marketlake.operators import catalog, charts, comparison, news
from marketlake.operators.prices import QUANTILES
from marketlake.operators.sentiment import with_sentiment
from marketlake.plans.market import DerivedMarket
from marketlake.queries import catalog as catalog_queries
from marketlake.queries import inputs, prices, quality
from marketlake.schemas import GOLD_TABLES
from tests.brute_force import group_records
from tests.support import (
    DAY,
    make_bar,
    make_df,
    make_input_table,
    rows,
    get_sql_rows,
    read_records,
)

# Synthetic headlines and their valence sums before normalization ("gains" = 2, "falls" = -1.5).
EXPECTED_VALENCE_SUMS = {
    "it gains": 2,
    "it GAINS": 2.733,
    "IT GAINS": 2,
    "very falls": -1.793,
    "slightly a b gains": 2 - 0.9 * 0.293,
    "not a b c gains": 2,
    "isn't very gains": 2.293 * -0.74,
    "not not gains": 2 * 0.74**2,
    "gains BUT falls but gains": 1 - 2.25 + 3,
    "falls!!!!!!": -1.5 - 4 * 0.292,
    "nothing known!": 0,
}


@pytest.fixture(scope="module")
def market(spark):
    day_offsets = (0, 1, 31, 32, 180, 181, 400)
    records = [
        make_bar(
            ticker, DAY - dt.timedelta(days_ago), 10.0 + days_ago, f"feed_{ticker}"
        )
        for ticker in "AB"
        for days_ago in day_offsets
    ]
    return DerivedMarket(make_input_table(spark, "silver_records", records))


def test_sentiment_applies_each_scoring_rule(spark, awkward_dir):
    headlines_df = make_df(
        spark,
        "headline string",
        [(text,) for text in [*EXPECTED_VALENCE_SUMS, "", None]],
    )
    scored_df = with_sentiment(headlines_df, inputs.lexicon(spark, awkward_dir))
    expected = {
        text: Decimal(f"{x / math.sqrt(x * x + 15):.4f}")
        for text, x in EXPECTED_VALENCE_SUMS.items()
    }
    assert dict(rows(scored_df, "headline", "sentiment")) == {
        **expected,
        "": None,
        None: None,
    }


def test_average_sentiment_is_rounded_once(spark):
    scores_df = spark.range(20_001).selectExpr(
        "cast(IF(id = 0, 1, 0) AS decimal(6,4)) AS sentiment"
    )
    assert rows(scores_df.agg(news.average_sentiment())) == [(0,)]
    midpoint_df = make_df(
        spark, "sentiment decimal(6,4)", [(Decimal("-0.0001"),), (0,), (None,)]
    )
    assert rows(midpoint_df.agg(news.average_sentiment())) == [(Decimal("-0.0001"),)]


def test_search_matches_literally_and_falls_back_to_sentiment_score(spark):
    headlines_df = make_df(
        spark,
        "date date, headline string, sentiment double, sentiment_label string",
        [
            (DAY, "Up 5%", 0.2, None),
            (DAY, "Up 5x", 0.2, "positive"),
            (DAY, "up 5%!", 0.15, "?"),
        ],
    )
    matches_df = news.search_headlines(
        headlines_df, "positive", " UP 5% ", start="soon", end=DAY
    )
    assert rows(matches_df, "headline") == [("Up 5%",)]


@pytest.mark.parametrize(
    ("name", "bars"), [("1D", 2), ("1M", 3), ("YTD", 5), ("1Y", 6), ("ALL", 7)]
)
def test_trailing_ranges_include_start_date(market, name, bars):
    assert charts.get_trailing_range_bars(market.prices, name).count() == 2 * bars


def test_pagination_clamps_limit_and_ignores_invalid_filters(market):
    def get_page(**options):
        page_df = catalog.paginate_table(
            market.prices, GOLD_TABLES["daily_prices"], **options
        )
        return rows(page_df, "position", "ticker", "total")

    assert get_page(limit=0, column="nope", value="x", start="2025-02-30") == [
        (1, "A", 14)
    ]
    assert get_page(limit=9_999, offset=12) == [(13, "A", 14), (14, "B", 14)]
    assert get_page(column="source", value="E%_b", start="2025-06-30") == [(1, "B", 1)]
    assert get_page(column="close", value="410\\") == []


def test_pagination_rejects_non_gold_tables(spark, awkward_dir):
    with pytest.raises(UnknownTableError):
        catalog_queries.table_page(spark, awkward_dir, "silver_records")


def test_return_volume_points_can_be_limited_to_latest(spark, market):
    request_df = make_df(spark, "request_id long, ticker string", [(1, "A"), (1, "B")])
    args = (request_df, market.recent_returns, market.prices)
    latest_df = comparison.get_return_volume_points(*args, limit=1, newest=True)
    assert rows(latest_df, "ticker", "date", "volume", "direction") == [
        ("A", DAY, 0, "loss")
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    kind_by_suffix = {"etf": "ETF", "stock": "Stock"}
    kind_by_ticker = {
        ticker: kind_by_suffix.get(source.rpartition("_")[2], "Crypto")
        for ticker, source, *_ in get_sql_rows(data_dir, "primary_source")
    }
    groups = {}
    for day, ticker, return_pct in sorted(
        get_sql_rows(data_dir, "daily_returns"), key=lambda row: row[2]
    ):
        groups.setdefault((kind_by_ticker[ticker], day.year), []).append(return_pct)

    actual = rows(prices.return_quantiles_approx(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(g)) for key, g in groups.items()
    )
    for kind, year, count, *estimates in actual:
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            rank_bounds = (
                math.floor((quantile - 0.002) * count),
                math.ceil((quantile + 0.002) * count) + 1,
            )
            low, high = (
                groups[kind, year][min(max(rank, 1), count) - 1] for rank in rank_bounds
            )
            assert low <= estimate <= high


def test_approx_coverage_counts_are_within_tolerance(spark, data_dir):
    records = read_records(data_dir, "silver_records")
    groups = {
        ("type", *key): group
        for key, group in group_records(records, "source_type").items()
    }
    groups["all", "all"] = records
    actual = rows(quality.lake_coverage_approx(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(g)) for key, g in groups.items()
    )
    for scope, source_type, _, *estimates in actual:
        group = groups[scope, source_type]
        distinct_values = (
            {row[name] for row in group} for name in ("ticker", "date", "external_id")
        )
        assert estimates == pytest.approx(
            [len(values - {None}) for values in distinct_values], rel=0.03
        )
