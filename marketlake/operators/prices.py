"""Price bars, returns, top movers and volatility.

Records are first aggregated to one bar per ticker, day and source, with partial aggregation before
the shuffle. A ticker's row count is then bounded by its days and sources, regardless of how many
records it had, which makes it safe to partition windows by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    try_sum,
    unix_date,
    when,
    year,
)

from marketlake.functions.labels import asset_kind
from marketlake.functions.stats import percent_change
from marketlake.operators.ranking import top_per_group
from marketlake.operators.records import get_daily_bars, get_intraday_bars
from marketlake.schemas import PRICE_FIELDS

DAILY_KEY = ("date", "ticker", "source")
INTRADAY_KEY = ("ticker", "ts", "interval")
RECENT_DAYS = 90
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def price_merge_aggregates() -> list[Column]:
    """Return aggregates that merge records of one bar: min of ``low``, max of the other prices.

    They are commutative and associative, so streaming jobs can apply them incrementally.
    """
    return [
        (F.min if name == "low" else F.max)(name).alias(name) for name in PRICE_FIELDS
    ]


def fold_daily(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per date, ticker and source, summing volumes."""
    return bars.groupBy(*DAILY_KEY).agg(
        *price_merge_aggregates(), try_sum("volume").alias("volume")
    )


def fold_intraday(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker, start time and interval.

    Refetches overlap, so volume is the maximum rather than the sum.
    """
    return bars.groupBy(*INTRADAY_KEY).agg(
        F.max("date").alias("date"),
        *price_merge_aggregates(),
        F.max("volume").alias("volume"),
    )


def daily_prices(silver: DataFrame) -> DataFrame:
    """Return daily bars from Silver, one per date, ticker and source."""
    return fold_daily(get_daily_bars(silver))


def intraday_prices(silver: DataFrame) -> DataFrame:
    """Return intraday bars from Silver, one per ticker, start time and interval."""
    return fold_intraday(get_intraday_bars(silver))


def get_last_written_prices(silver: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each daily bar, with its version count."""
    version = struct("ingested_at", "close", "open", "high", "low", "volume")
    return (
        get_daily_bars(silver)
        .groupBy("ticker", "date", "source")
        .agg(F.max(version).alias("last"), count("*").alias("versions"))
        .select(
            *DAILY_KEY,
            *(f"last.{name}" for name in PRICE_FIELDS),
            "last.volume",
            "versions",
        )
    )


def compute_source_coverage(prices: DataFrame) -> DataFrame:
    """Compute the day count, date range and latest close for each ticker and source."""
    return prices.groupBy("ticker", "source").agg(
        count("*").alias("price_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("close", "date").alias("latest_close"),
    )


def select_primary_sources(prices: DataFrame) -> DataFrame:
    """Select each ticker's source with the most days, breaking ties by ascending source name."""
    coverage = struct("source", "price_rows", "first_date", "last_date")
    return (
        compute_source_coverage(prices)
        .groupBy("ticker")
        .agg(
            _primary_source_value(coverage).alias("best"),
            count("*").alias("source_count"),
        )
        .select("ticker", "best.*", "source_count")
    )


def get_primary_series(prices: DataFrame) -> DataFrame:
    """Return each ticker's primary-source bars, with ``previous_close`` and ``return_pct``."""
    return (
        _with_previous_close_and_primary_source(prices)
        .filter("source = primary_source")
        .withColumn("return_pct", percent_change(col("previous_close"), col("close")))
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute close-to-close percent returns where the previous close exists and is nonzero."""
    returns = get_primary_series(prices).filter("return_pct IS NOT NULL")
    return returns.select("date", "ticker", "return_pct")


def recent_returns(returns: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Select each ticker's latest returns; ``recency`` is 1 for the newest."""
    recent = top_per_group(returns, ["ticker"], [desc("date")], days, "recency")
    return recent.select("ticker", "date", "recency", "return_pct")


def get_recent_prices(prices: DataFrame, bars: int = RECENT_DAYS) -> DataFrame:
    """Select each ticker's latest bars across all sources; ``recency`` is 1 for the newest."""
    return top_per_group(prices, ["ticker"], [desc("date"), "source"], bars, "recency")


def latest_close() -> Column:
    """Return an aggregate for the latest date's close, breaking ties by ascending source name."""
    return min_by("close", struct(-unix_date("date"), "source"))


def with_volatility(
    returns: DataFrame, rows: int = 7, min_samples: int = 3
) -> DataFrame:
    """Add the sample standard deviation and sample size of the last ``rows`` returns.

    Both are null until a ticker has ``min_samples`` returns.
    """
    window = ticker_date_window().rowsBetween(1 - rows, Window.currentRow)
    size = least(row_number().over(ticker_date_window()), lit(rows))
    return returns.withColumns(
        {
            "volatility": when(
                size >= min_samples, stddev_samp("return_pct").over(window)
            ),
            "sample_size": when(size >= min_samples, size),
        }
    )


def rolling_volatility(
    returns: DataFrame, rows: int = 7, min_samples: int = 3
) -> DataFrame:
    """Compute the rolling standard deviation of returns, in percent and not annualised."""
    return (
        with_volatility(returns, rows, min_samples)
        .filter("sample_size IS NOT NULL")
        .select("date", "ticker", "volatility", "sample_size")
    )


def top_movers(returns: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each day's highest returns as ``gain`` and lowest as ``loss``, regardless of sign.

    Both rankings share one pass and one shuffle. Date and direction are encoded in one integer key,
    which Spark can sort by without reading the rows. Extra columns of ``returns`` are preserved.
    """
    exploded = returns.selectExpr(
        "*", "explode(array(true, false)) AS gain"
    ).selectExpr(
        "*",
        "2 * unix_date(date) + int(gain) AS board",
        "IF(gain, -1, 1) * return_pct AS standing",
    )
    return top_per_group(exploded, ["board"], ["standing", "ticker"], limit).selectExpr(
        "date",
        "IF(gain, 'gain', 'loss') AS direction",
        "rank",
        *returns.drop("date").columns,
    )


def compute_source_deviation(prices: DataFrame) -> DataFrame:
    """Compute how far each secondary source's closes deviate from the ticker's primary source."""
    day_window = Window.partitionBy("ticker", "date")
    primary_close = F.max(expr("IF(source = primary_source, close, NULL)")).over(
        day_window
    )
    deviation_pct = F.abs(percent_change(col("primary_close"), col("close")))
    return (
        _with_previous_close_and_primary_source(prices)
        .withColumn("primary_close", primary_close)
        .filter("source <> primary_source")
        .groupBy("ticker", "source", "primary_source")
        .agg(
            count(deviation_pct).alias("shared_days"),
            count_if(isnull("primary_close")).alias("extra_days"),
            avg(deviation_pct).alias("mean_gap_pct"),
            F.max(deviation_pct).alias("max_gap_pct"),
        )
    )


def estimate_return_quantiles(prices: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns for each asset kind and year.

    There are only a few, very large groups, so each task shuffles a mergeable sketch instead of its
    rows. An estimate's relative rank error is at most about ``1 / accuracy``.
    """
    estimates = percentile_approx("return_pct", list(QUANTILES.values()), accuracy)
    return (
        get_primary_series(prices)
        .filter("return_pct IS NOT NULL")
        .groupBy(
            asset_kind(col("source")).alias("asset_kind"), year("date").alias("year")
        )
        .agg(
            count("*").alias("return_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def _with_previous_close_and_primary_source(prices: DataFrame) -> DataFrame:
    """Add the source's ``previous_close`` and the ticker's ``primary_source`` to each bar.

    Both windows share one shuffle and one sort. Windows added by callers also reuse the shuffle.
    """
    series_window = Window.partitionBy("ticker", "source").orderBy("date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        prices.repartition("ticker")
        .select(
            "*",
            lag("close").over(series_window).alias("previous_close"),
            count("*").over(full_window).alias("price_rows"),
        )
        .withColumn(
            "primary_source",
            _primary_source_value("source").over(Window.partitionBy("ticker")),
        )
    )


def _primary_source_value(value: Column | str) -> Column:
    return min_by(value, struct(-col("price_rows"), "source"))
