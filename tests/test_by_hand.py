"""Hand-computed test cases for reports that are otherwise only checked against reference SQL."""

import datetime as dt
import math
from decimal import Decimal

from marketlake.operators import charts, comparison, prices, signals
from tests.support import DAY, assert_rows, make_bar, make_df, make_input_table

RETURNS_SCHEMA = "date date, ticker string, return_pct double"
NEWS_VOLUME_SCHEMA = "date date, ticker string, headline_count long"


def day(offset):
    return DAY + dt.timedelta(offset)


def make_returns_df(spark, **returns):
    records = [
        (day(n), t, float(value)) for t in returns for n, value in enumerate(returns[t])
    ]
    return make_df(spark, RETURNS_SCHEMA, records)


def news(spark, counts):
    return make_df(
        spark,
        NEWS_VOLUME_SCHEMA,
        [(day(offset), "A", count) for offset, count in counts.items()],
    )


def make_request_df(spark):
    return make_df(
        spark,
        "request_id long, position int, ticker string",
        [(1, 1, "A"), (1, 2, "B")],
    )


def test_news_marker_labels_use_unrounded_mean_sentiment(spark):
    bars_df = make_df(
        spark, "ticker string, date date", [("A", day(n)) for n in (0, 0, 1, 3)]
    )
    scores = (Decimal("0.15"), Decimal("0.15"), Decimal("0.1501"), None)
    records = [("A", day(0), "story", score) for score in scores]
    records += [("A", day(1), "é" * 41, None), ("A", day(2), "no bar", Decimal(1))]
    headlines_df = make_df(
        spark, "ticker string, date date, headline string, sentiment dec(6,4)", records
    )
    expected = [
        ("A", day(0), 4, Decimal("0.15"), "positive", "4 news"),
        ("A", day(1), 1, None, "unscored", "é" * 40),
    ]
    assert_rows(charts.build_news_markers(bars_df, headlines_df), expected)


def test_abnormal_moves_use_preceding_days_as_baseline(spark):
    returns_df = make_returns_df(
        spark, A=[-1, 0, 1, -4], B=[-2, 0, 2, 6], C=[0, 0, 0, 9]
    )
    events_df = signals.detect_abnormal_moves(
        returns_df, news(spark, {-28: 500, -27: 10, 2: 9, 3: 2})
    )
    assert_rows(events_df, [(day(3), "A", -4, 1, -4, 2, 19, True)])


def test_news_return_correlation_spans_first_to_last_news_date(spark):
    # Headline counts (1, 0, 2) are paired with returns (1, -1, 3) and absolute returns (1, 1, 3).
    returns_df = make_returns_df(spark, A=[50, 1, -1, 3, 50])
    result_df = signals.compute_news_return_correlation(
        returns_df, news(spark, {1: 1, 3: 2})
    )
    assert_rows(result_df, [("A", 3, 2, 1, round(math.sqrt(3) / 2, 4))])


def test_source_deviation_uses_overlapping_dates_with_valid_close(spark):
    primary = [
        make_bar("A", day(n), close, "main")
        for n, close in enumerate([10.0, 20.0, 0.0, 5.0])
    ]
    secondary = [
        make_bar("A", day(n), c, "other")
        for n, c in {0: 11.0, 1: 14.0, 2: 1.0, 9: 1.0}.items()
    ]
    bars_df = prices.daily_prices(
        make_input_table(spark, "silver_records", primary + secondary)
    )
    assert_rows(
        prices.compute_source_deviation(bars_df), [("A", "other", "main", 2, 1, 20, 30)]
    )


def test_last_write_wins_without_merging_columns(spark):
    versions = [
        make_bar("A", DAY, 9.0, open=9.0, volume=9, ingested_at="1"),
        make_bar("A", DAY, 2.0, open=math.nan, volume=2, ingested_at="2"),
        make_bar("A", DAY, 1.0, open=1.0, volume=1, ingested_at="2"),
        make_bar("A", DAY, 7.0),
    ]
    latest_df = prices.get_last_written_prices(
        make_input_table(spark, "silver_records", versions)
    )
    assert_rows(latest_df, [(DAY, "A", "vault_stock", None, None, None, 2, 2, 4)])


def test_histogram_bins_span_all_returns_in_request(spark):
    bins_df = comparison.compute_return_histogram(
        make_request_df(spark), make_returns_df(spark, A=[-10, -9.5, 0], B=[9, 10])
    )
    nonempty_bins = [("A", 0, 2), ("A", 10, 1), ("B", 19, 2)]
    assert_rows(
        bins_df.filter("return_count > 0"),
        [(1, *entry, -10, 10, 1) for entry in nonempty_bins],
    )
    assert bins_df.count() == 40


def test_density_is_scaled_by_return_count_and_range(spark):
    density_df = comparison.compute_return_density(
        make_request_df(spark), make_returns_df(spark, A=[-12, 0, 12], B=[0])
    )
    peak = 1 / math.sqrt(2 * math.pi)
    expected = [
        (1, "A", 30, 0, 3 * 2 * peak / 12),
        (1, "A", 60, 12, 3 * 2 * peak / 12 * math.exp(-0.5)),
        (1, "B", 30, 0, 2 * peak),
        (1, "B", 60, 12, 2 * peak * math.exp(-72)),
    ]
    assert_rows(density_df.filter("point IN (30, 60)"), expected)
