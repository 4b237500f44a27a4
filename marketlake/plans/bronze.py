"""Loaders that ingest archives and polled responses into Bronze.

Each loader overwrites only the feed and date partitions it produces, so reruns are safe.
A polled source must therefore be given all responses for a day, not just the new ones.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp

from marketlake.errors import NoInputError
from marketlake.functions.dates import to_utc_date
from marketlake.functions.identity import unique_ingest_timestamp
from marketlake.operators.dedup import keep_first_polled
from marketlake.plans.lake import Lake
from marketlake.runtime import cached, materialize, run_concurrently, scratch_scope
from marketlake.sources import archives, feeds, metrics, responses
from marketlake.sources.archives import Archive, PackedArchive
from marketlake.sources.dataset import Dataset
from marketlake.sources.lookups import default_watchlist
from marketlake.sources.metrics import MetricSample

log = logging.getLogger(__name__)

POLLED_SOURCES = ("candles", "charts", "feeds")
SOURCES = ("stocks", "coins", *POLLED_SOURCES)


@dataclass(frozen=True)
class RawInputs:
    """Inputs to a Bronze run. Sources set to ``None`` are skipped.

    If ``recent_records`` or ``recent_files`` is set, only the most recent stock files are loaded.
    """

    stocks: Archive | None = None
    coins: Archive | None = None
    candles: DataFrame | None = None
    charts: DataFrame | None = None
    feeds: DataFrame | None = None
    watchlist: DataFrame | None = None
    only_tickers: Sequence[str] | None = None
    only_coins: Sequence[str] | None = None
    recent_records: int | None = None
    recent_files: int | None = None

    @classmethod
    def from_dataset(
        cls, dataset: Dataset, sources: Iterable[str] = SOURCES
    ) -> RawInputs:
        """Build inputs for the named sources from a dataset's tables."""
        readers = {
            "stocks": lambda: PackedArchive.of_stocks(dataset.to_decode("stock_files")),
            "coins": lambda: PackedArchive.of_coins(dataset.to_decode("coin_files")),
            "candles": lambda: dataset.to_decode("candle_payloads"),
            "charts": lambda: dataset.to_decode("chart_payloads"),
            "feeds": lambda: dataset.to_decode("feed_payloads"),
        }
        inputs = {source: readers[source]() for source in sources}
        if inputs.keys() & {"candles", "feeds"} and dataset.has("watchlist"):
            inputs["watchlist"] = dataset.table("watchlist")
        return cls(**inputs)


@dataclass(frozen=True)
class LoadResult:
    """The result of a Bronze load.

    ``rows`` includes the lineage fields and is valid only while its scratch data exists.
    It may be ``None`` for a polled source loaded with ``keep_rows=False``.
    """

    feed: str
    days: set[dt.date]
    records: int
    failed_responses: int
    seconds: float
    rows: DataFrame | None


@scratch_scope()
def build_bronze(lake: Lake, inputs: RawInputs, day: dt.date) -> list[LoadResult]:
    """Run the loaders for all given sources concurrently.

    Archives use ``day`` as their ingest date. Polled records use their UTC fetch date.
    """
    stock_loader = (ingest_stocks, inputs.stocks, day, inputs.only_tickers)
    if inputs.recent_records or inputs.recent_files:
        budget = inputs.recent_records or archives.DEFAULT_RECORD_BUDGET
        limits = (budget, inputs.recent_files, inputs.only_tickers)
        stock_loader = (ingest_recent_stocks, inputs.stocks, day, *limits)
    loaders = [
        stock_loader,
        (ingest_coin_bars, inputs.coins, day, inputs.only_coins),
        (ingest_coin_news, inputs.coins, day, inputs.only_coins),
        *_build_poll_loaders(lake, inputs),
    ]
    jobs = {
        load: partial(load, lake, source, *arguments)
        for load, source, *arguments in loaders
        if source is not None
    }
    if not jobs:
        raise NoInputError("no source was given")
    return list(run_concurrently(lake.spark, jobs).values())


@scratch_scope()
def land_polls(lake: Lake, inputs: RawInputs, days: Collection[dt.date]) -> None:
    """Ingest the responses fetched on ``days``. A feed with no new records only logs a warning."""

    def run_loader(
        load: Callable[..., LoadResult], payloads: DataFrame, *lookups: DataFrame
    ) -> None:
        try:
            load(
                lake,
                payloads.filter(to_utc_date(col("fetched_at")).isin(list(days))),
                *lookups,
            )
        except NoInputError as error:
            log.warning("%s", error)

    loaders = [
        loader for loader in _build_poll_loaders(lake, inputs) if loader[1] is not None
    ]
    run_concurrently(
        lake.spark, {loader[0]: partial(run_loader, *loader) for loader in loaders}
    )


def ingest_stocks(
    lake: Lake, archive: Archive, day: dt.date, tickers: Iterable[str] | None = None
) -> LoadResult:
    """Ingest the stock and ETF archive into the ``stocks`` feed, optionally filtered by ticker."""
    return _ingest_archive(
        lake, "stocks", archives.read_stock_records(archive, tickers), day
    )


def ingest_recent_stocks(
    lake: Lake,
    archive: Archive,
    day: dt.date,
    budget: int = archives.DEFAULT_RECORD_BUDGET,
    file_count: int | None = None,
    tickers: Iterable[str] | None = None,
) -> LoadResult:
    """Ingest only the most recent files in the stock archive, up to ``budget`` records."""
    records = materialize(
        archives.read_recent_stock_records(archive, budget, file_count, tickers)
    )
    return replace(_ingest_archive(lake, "stocks", records, day), rows=records)


def ingest_coin_bars(
    lake: Lake, archive: Archive, day: dt.date, coins: Iterable[str] | None = None
) -> LoadResult:
    """Ingest prices from the coin archive into the ``crypto_bulk`` feed."""
    records = archives.coin_bar_records(archives.read_coin_rows(archive, coins))
    return _ingest_archive(lake, "crypto_bulk", records, day)


def ingest_coin_news(
    lake: Lake, archive: Archive, day: dt.date, coins: Iterable[str] | None = None
) -> LoadResult:
    """Ingest headlines from the coin archive into the ``crypto_news`` feed."""
    records = archives.coin_news_records(archives.read_coin_rows(archive, coins))
    return _ingest_archive(lake, "crypto_news", records, day)


def ingest_candles(
    lake: Lake, payloads: DataFrame, watchlist: DataFrame, keep_rows: bool = True
) -> LoadResult:
    """Ingest polled coin candles into the ``crypto_live`` feed."""
    extract_records = partial(responses.candle_records, watchlist=watchlist)
    parsed = responses.parse_candles(payloads)
    return _ingest_responses(lake, "crypto_live", parsed, extract_records, keep_rows)


def ingest_charts(
    lake: Lake, payloads: DataFrame, keep_rows: bool = True
) -> LoadResult:
    """Ingest polled intraday charts into the ``intraday`` feed."""
    parsed = responses.parse_charts(payloads)
    return _ingest_responses(
        lake, "intraday", parsed, responses.chart_records, keep_rows
    )


def ingest_feeds(
    lake: Lake, payloads: DataFrame, watchlist: DataFrame, keep_rows: bool = True
) -> LoadResult:
    """Ingest polled RSS and Atom items into the ``news_rss`` feed, deduplicated per ingest date."""

    def extract_unique_records(parsed: DataFrame) -> DataFrame:
        records = _with_ingest_date(feeds.build_feed_records(parsed, watchlist))
        return keep_first_polled(records, ["external_id", "ingest_date"])

    return _ingest_responses(
        lake, "news_rss", feeds.parse_feeds(payloads), extract_unique_records, keep_rows
    )


def _build_poll_loaders(lake: Lake, inputs: RawInputs) -> list[tuple]:
    """Return a ``(loader, payloads, *lookups)`` tuple for each polled source."""
    watchlist = (
        default_watchlist(lake.spark) if inputs.watchlist is None else inputs.watchlist
    )
    return [
        (partial(ingest_candles, keep_rows=False), inputs.candles, watchlist),
        (partial(ingest_charts, keep_rows=False), inputs.charts),
        (partial(ingest_feeds, keep_rows=False), inputs.feeds, watchlist),
    ]


def _ingest_archive(
    lake: Lake, feed: str, records: DataFrame, day: dt.date
) -> LoadResult:
    started = time.monotonic()
    timestamped = records.withColumn(
        "ingested_at", unique_ingest_timestamp(current_timestamp())
    )
    count = lake.bronze.write_day(feed, day, timestamped)
    rows = lake.bronze.read_day(feed, day, timestamped.schema)
    days = {day} if count else set()
    return _report_load(
        lake, LoadResult(feed, days, count, 0, time.monotonic() - started, rows)
    )


def _ingest_responses(
    lake: Lake,
    feed: str,
    parsed: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
    keep_rows: bool,
) -> LoadResult:
    """Write records from parsed responses to Bronze and quarantine the failed responses.

    ``ingested_at`` is derived from the fetch time, so the latest poll is the latest version.
    """
    started = time.monotonic()
    with cached(parsed):
        poll_stats = _with_ingest_date(parsed).agg(
            collect_set("ingest_date"), F.count("problem")
        )
        polled_days, failure_count = poll_stats.first()
        records = _with_ingest_date(extract_records(parsed))
        timestamped = records.withColumn(
            "ingested_at", unique_ingest_timestamp(col("fetched_at"))
        )
        rows, days, count = lake.bronze.write(
            feed, timestamped.drop("fetched_at"), polled_days, keep_rows
        )
        failed = _with_ingest_date(responses.failed_responses(parsed))
        lake.daily_quarantine(f"responses/{feed}").replace(failed, polled_days)
    if not days:
        raise NoInputError(f"no record for {feed}; {failure_count} responses failed")
    seconds = time.monotonic() - started
    return _report_load(
        lake, LoadResult(feed, days, count, failure_count, seconds, rows)
    )


def _with_ingest_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ingest_date", to_utc_date(col("fetched_at")))


def _report_load(lake: Lake, result: LoadResult) -> LoadResult:
    log.info("%s: %d records in %.1f s", result.feed, result.records, result.seconds)
    if result.failed_responses:
        path = lake.quarantine_path(f"responses/{result.feed}")
        log.warning(
            "%s: %d responses failed, see %s",
            result.feed,
            result.failed_responses,
            path,
        )
    metric_values = {
        metrics.BRONZE_RECORDS: result.records,
        metrics.BRONZE_FAILED_RESPONSES: result.failed_responses,
        metrics.BRONZE_SECONDS: result.seconds,
    }
    samples = (
        MetricSample(name, value, "source", result.feed)
        for name, value in metric_values.items()
    )
    lake.metrics.push("bronze", samples)
    return result
