"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from marketlake.operators.prices import daily_prices
from marketlake.operators.records import prefilter_date_range
from marketlake.queries.index import all_queries
from marketlake.queries.inputs import silver
from tests.support import DAY, make_bar, make_input_table

QUERIES = all_queries()
REPORT_MODULES = ("prices", "news", "catalog", "charts", "comparison")
TILED_QUERIES = (
    "top_correlated_peers",
    "correlated_pairs_approx",
    "correlation_clusters",
)
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(REPORT_MODULES) and name not in TILED_QUERIES
]


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_operators(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_equi_joins_and_built_in_functions(
    spark, sample_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_text
    )


def test_volatility_uses_one_column_pruned_scan_and_two_shuffles(
    spark, sample_dir, plan
):
    plan_text = plan(QUERIES["rolling_volatility_7d"](spark, sample_dir))
    assert (
        count_operators("Scan", plan_text),
        count_operators("Exchange", plan_text),
    ) == (1, 2)
    assert (
        "struct<source:string,source_type:string,ticker:string,date:string,close:double>"
        in plan_text
    )


def test_ticker_metrics_scan_bars_once_and_news_once(spark, sample_dir, capsys):
    metrics_df = QUERIES["ticker_metrics"](spark, sample_dir)
    # Execute the query first, since Spark only reuses exchanges at runtime.
    metrics_df.collect()
    metrics_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2


def test_top_movers_applies_partial_window_limit_before_shuffle(
    spark, sample_dir, plan
):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(QUERIES["top_movers"](spark, sample_dir))
    )


def test_scoring_headlines_adds_no_shuffle(spark, sample_dir, plan):
    assert (
        count_operators(
            "Exchange", plan(QUERIES["headline_sentiment"](spark, sample_dir))
        )
        == 1
    )


def test_symbol_search_filter_is_pushed_down(spark, sample_dir, plan):
    assert "StringContains(ticker,D)" in plan(
        QUERIES["symbol_search"](spark, sample_dir)
    )


def test_silver_partitions_are_pruned_by_source_type_and_date(spark, lake, plan):
    lake.silver.write(
        make_input_table(spark, "silver_records", [make_bar("A", DAY, 1.0)])
    )
    partition_filters = re.search(
        "PartitionFilters: .*", plan(daily_prices(lake.silver.read(DAY)))
    )[0]
    assert "source_type" in partition_filters and str(DAY) in partition_filters


@pytest.mark.parametrize("name", ["news_headlines", "intraday_series"])
def test_long_series_are_filtered_by_date_before_single_ranking_window(
    spark, sample_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, sample_dir))
    (window_match,) = re.finditer(r"row_number\(\) windowspecdefinition", plan_text)
    plan_segment = plan_text[plan_text.index(">= _oldest") : window_match.start()]
    assert count_operators("Exchange", plan_segment) == 1


def test_valid_date_bounds_are_pushed_down(spark, sample_dir, plan):
    filtered_df = prefilter_date_range(
        silver(spark, sample_dir), "2025-01-01", "not a date"
    )
    pushed_filters = re.search("PushedFilters: .*", plan(daily_prices(filtered_df)))[0]
    assert (
        "GreaterThanOrEqual(date,2025-01-01)" in pushed_filters
        and "LessThanOrEqual(date" not in pushed_filters
    )
