"""Ticker comparison views, computed in batch for a table of requests.

Each view first aggregates a ticker's history into a bounded summary, once, regardless of how many
requests include it. The summaries are then fetched with a salted join, since popular tickers can
skew the join key. The number of rows per request is bounded by the ticker limit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from marketlake.functions.parsing import evaluate_once
from marketlake.functions.stats import clamp, pearson_correlation, varies
from marketlake.functions.text import parse_ticker_list
from marketlake.operators.news import WORD_CLOUD_SIZE, compute_news_totals, count_words
from marketlake.operators.prices import RECENT_DAYS, latest_close, get_recent_prices
from marketlake.operators.ranking import top_per_group
from marketlake.operators.skew import salted_lookup

MIN_TICKERS = 2
MAX_TICKERS = 6
MIN_DENSITY = 1e-300

# For each axis of the radar chart: the metric it shows and the values that map to 0 and to 1.
PROFILE_AXES = {
    "return_score": ("mean_return", -5, 5),
    "volatility_score": ("volatility", 0, 5),
    "news_score": ("total_news", 0, 100),
    "price_score": ("latest_close", 0, 500),
}


def explode_requested_tickers(
    requests: DataFrame, max_tickers: int = MAX_TICKERS
) -> DataFrame:
    """Explode each valid request into one row per ticker, with its 1-based ``position``."""
    return (
        _validate_requests(requests, max_tickers)
        .filter("reason IS NULL")
        .select("request_id", posexplode("symbols").alias("index", "ticker"))
        .selectExpr("request_id", "index + 1 AS position", "ticker")
    )


def get_rejected_requests(
    requests: DataFrame, max_tickers: int = MAX_TICKERS
) -> DataFrame:
    """Return requests with too few or too many distinct tickers, with the rejection reason."""
    rejected = _validate_requests(requests, max_tickers).filter("reason IS NOT NULL")
    return rejected.select("request_id", "tickers", "ticker_count", "reason")


def ticker_metrics(
    prices: DataFrame, returns: DataFrame, news_volume: DataFrame
) -> DataFrame:
    """Compute full-history metrics for every ticker that has prices or news.

    The three summaries are unioned and aggregated. A join would push an extra filter down into
    ``returns``, preventing reuse of the scan and shuffle of the prices they are derived from.
    """
    closes = prices.groupBy("ticker").agg(latest_close().alias("latest_close"))
    return_stats = returns.groupBy("ticker").agg(
        avg("return_pct").alias("mean_return"),
        stddev_samp("return_pct").alias("volatility"),
    )
    news = compute_news_totals(news_volume).select("ticker", "news_rows")
    known_tickers = closes.unionByName(news, allowMissingColumns=True).withColumn(
        "listed", lit(True)
    )
    combined = known_tickers.unionByName(return_stats, allowMissingColumns=True)
    return (
        combined.groupBy("ticker")
        .agg(*(F.max(name).alias(name) for name in combined.drop("ticker").columns))
        .filter("listed")
        .withColumn("total_news", zeroifnull("news_rows"))
        .select("ticker", "mean_return", "volatility", "latest_close", "total_news")
    )


def profile_scores(metrics: DataFrame) -> DataFrame:
    """Scale metrics to 0..1 for every ticker with prices, treating a missing metric as 0."""
    scores = (
        clamp((coalesce(metric, lit(0)) - low) / (high - low), 0.0, 1.0).alias(axis)
        for axis, (metric, low, high) in PROFILE_AXES.items()
    )
    return metrics.filter("latest_close IS NOT NULL").select("ticker", *scores)


def join_ticker_metrics(requested: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join metrics to the requested tickers. Unknown tickers get nulls and a news count of 0."""
    return (
        _join_on_ticker(requested, metrics, "left")
        .select("request_id", "position", *metrics.columns)
        .fillna({"total_news": 0})
    )


def compute_correlation_matrix(
    requested: DataFrame, recent_returns: DataFrame
) -> DataFrame:
    """Compute each request's symmetric correlation matrix over each pair's overlapping dates.

    An undefined correlation is 0, even on the diagonal. One triangle is computed and mirrored.
    """
    returns_by_date = map_from_entries(
        sort_array(collect_list(struct("date", "return_pct")))
    )
    series = recent_returns.groupBy("ticker").agg(returns_by_date.alias("returns"))
    pairs = (
        _join_on_ticker(requested, series)
        .groupBy("request_id")
        .agg(collect_list(struct("ticker", "returns")).alias("lineup"))
        .selectExpr("request_id", "lineup", "explode(lineup) AS a")
        .selectExpr(
            "request_id", "a", "explode(filter(lineup, b -> b.ticker >= a.ticker)) AS b"
        )
    )
    upper_triangle = (
        pairs.selectExpr("*", "a.ticker AS one", "b.ticker AS other")
        .selectExpr("*", "explode(a.returns) AS (date, x)")
        .withColumn("y", try_element_at("b.returns", "date"))
        .withColumn("x", when(isnotnull("y"), col("x")))
        .groupBy("request_id", "one", "other")
        .agg(
            F.count("y").alias("shared_days"),
            F.round(pearson_correlation("x", "y"), 4).alias("correlation"),
        )
    )
    return (
        upper_triangle.withColumn(
            "ticker_a", explode(array_distinct(array("one", "other")))
        )
        .withColumn("ticker_b", expr("IF(ticker_a = one, other, one)"))
        .select("request_id", "ticker_a", "ticker_b", "shared_days", "correlation")
    )


def compute_return_histogram(
    requested: DataFrame, recent_returns: DataFrame, bins: int = 20
) -> DataFrame:
    """Count each ticker's returns in equal-width bins spanning all returns in its request."""
    series = recent_returns.groupBy("ticker").agg(
        collect_list("return_pct").alias("returns")
    )
    low = col("range_low")
    high = col("range_high")
    bin_indices = transform(
        "returns",
        lambda x: least(floor((x - low) / (high - low) * bins), lit(bins - 1)),
    )
    return (
        _join_on_ticker(requested, series)
        .withColumn("range_low", F.min(array_min("returns")).over(_request_window()))
        .withColumn("range_high", F.max(array_max("returns")).over(_request_window()))
        .filter(low < high)
        .withColumn("binned", bin_indices)
        .withColumn("bin", expr(f"explode(sequence(0, {bins - 1}))"))
        .selectExpr(
            "request_id",
            "ticker",
            "bin",
            "bigint(size(binned) - size(array_remove(binned, bin))) AS return_count",
            "range_low",
            "range_high",
            f"(range_high - range_low) / {bins} AS bin_width",
        )
    )


def compute_return_density(
    requested: DataFrame, recent_returns: DataFrame, steps: int = 60
) -> DataFrame:
    """Evaluate each ticker's fitted normal PDF on its request's grid, scaled to overlay a histogram.

    A single return uses a standard deviation of 1. Multiple returns with zero variance yield nulls.
    """
    stddev = when(F.count("*") == 1, 1.0).when(
        varies("return_pct"), stddev_samp("return_pct")
    )
    return_stats = recent_returns.groupBy("ticker").agg(
        F.count("*").alias("returns"),
        avg("return_pct").alias("mean"),
        stddev.alias("deviation"),
        F.min("return_pct").alias("least"),
        F.max("return_pct").alias("greatest"),
    )
    low = F.min("least").over(_request_window())
    extent = F.max("greatest").over(_request_window()) - low
    z = try_divide(col("x") - col("mean"), "deviation")
    normal_pdf = try_divide(
        exp(-0.5 * z * z), col("deviation") * math.sqrt(2 * math.pi)
    )
    density = expr("returns * greatest(span / 12, 0.5D)") * normal_pdf
    return (
        _join_on_ticker(requested, return_stats)
        .withColumns({"low": low, "span": when(extent == 0, 1.0).otherwise(extent)})
        .withColumn("point", expr(f"explode(sequence(0, {steps}))"))
        .withColumn("x", expr(f"low + point * (span / {steps})"))
        .withColumn("density", when(density < MIN_DENSITY, 0.0).otherwise(density))
        .select("request_id", "ticker", "point", "x", "density")
    )


def get_return_volume_points(
    requested: DataFrame,
    recent_returns: DataFrame,
    prices: DataFrame,
    limit: int = 200,
    newest: bool = False,
    max_bars: int = RECENT_DAYS,
) -> DataFrame:
    """Join recent returns with the daily close and volume for each request's bubble chart.

    Keeps the oldest ``limit`` points per request, or the latest if ``newest`` is set.
    """
    quotes = (
        get_recent_prices(prices, max_bars)
        .groupBy("ticker", "date")
        .agg(*(min_by(name, "recency").alias(name) for name in ("close", "volume")))
    )
    points = _join_on_ticker(requested, recent_returns.join(quotes, ["ticker", "date"]))
    order = [desc("date") if newest else "date", "ticker"]
    return top_per_group(points, ["request_id"], order, limit).selectExpr(
        "request_id",
        "ticker",
        "date",
        "return_pct",
        "close",
        "coalesce(volume, 0) AS volume",
        "IF(return_pct >= 0, 'gain', 'loss') AS direction",
    )


def get_top_terms_per_request(
    requested: DataFrame, headlines: DataFrame, top_n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words in the served headlines of each request's tickers."""
    counts = (
        _join_on_ticker(requested, count_words(headlines, "ticker"))
        .repartition("request_id")
        .groupBy("request_id", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    ranked = top_per_group(counts, ["request_id"], [desc("occurrences"), "word"], top_n)
    return ranked.select("request_id", "word", "rank", "occurrences")


def _validate_requests(requests: DataFrame, max_tickers: int) -> DataFrame:
    count = col("ticker_count")
    symbols = parse_ticker_list(coalesce("tickers", lit("")))
    return (
        requests.withColumn("symbols", evaluate_once(symbols))
        .withColumn("ticker_count", size("symbols"))
        .withColumn(
            "reason",
            when(count < MIN_TICKERS, "too_few").when(count > max_tickers, "too_many"),
        )
    )


def _join_on_ticker(
    requested: DataFrame, per_ticker: DataFrame, how: str = "inner"
) -> DataFrame:
    return salted_lookup(requested, per_ticker, ["ticker"], "request_id", how)


def _request_window() -> WindowSpec:
    return Window.partitionBy("request_id")
