"""Jobs that publish the Gold tables and reconcile their row count metrics."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from marketlake.functions.dates import parse_strict_date
from marketlake.operators.constraints import with_violation
from marketlake.operators.dedup import latest_versions
from marketlake.operators.inventory import row_counts, table_coverage
from marketlake.operators.monitoring import compute_row_count_drift
from marketlake.operators.records import count_by_type_and_date
from marketlake.plans.lake import Lake
from marketlake.plans.market import DerivedMarket, Market
from marketlake.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
    observed,
    run_concurrently,
    scratch_scope,
)
from marketlake.schemas import DATE, LONG, TEXT, get_gold_table, struct_of
from marketlake.sources import metrics
from marketlake.sources.metrics import MetricSample
from marketlake.sources.warehouse import CommitCallback

log = logging.getLogger(__name__)

# Tables in each stage depend only on Silver and on earlier stages.
BUILD_STAGES = (
    ("daily_prices", "news_headlines", "silver_sample"),
    ("daily_returns", "news_volume_per_coin", "intraday_prices"),
    ("top_movers", "rolling_volatility_7d", "news_sentiment_daily"),
)
# Downstream tables read all rows of these before rounding, including rejected rows.
UPSTREAM_TABLES = ("daily_prices", "news_headlines", "daily_returns")
# Any large load has rows that overflow in these tables, and recomputing them for quarantine is expensive.
OVERFLOW_PRONE_TABLES = (
    "intraday_prices",
    "top_movers",
    "rolling_volatility_7d",
    "news_sentiment_daily",
)
# Rows per ticker are bounded by the number of dates or by a limit, so each ticker fits in one task.
PER_TICKER_TABLES = (
    "daily_prices",
    "daily_returns",
    "rolling_volatility_7d",
    "news_headlines",
    "news_volume_per_coin",
    "news_sentiment_daily",
)

LOAD_SUMMARY_SCHEMA = struct_of(
    table_name=TEXT,
    row_count=LONG,
    rejected_count=LONG,
    tickers=LONG,
    first_date=DATE,
    last_date=DATE,
)


class RowCounts(NamedTuple):
    """The number of rows that passed and failed a table's constraints."""

    accepted: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class _StagedTable:
    """A table with its valid rows staged for commit. Invalid ``rows`` have a non-null ``reason``."""

    name: str
    rows: DataFrame
    counts: RowCounts
    switch_over: CommitCallback


@scratch_scope()
def build_gold(
    lake: Lake,
    lexicon: DataFrame | None = None,
    day: dt.date | None = None,
    silver: DataFrame | None = None,
    latest_only: bool = False,
) -> dict[str, RowCounts]:
    """Rebuild all nine Gold tables from all of Silver, or from a single ingest ``day``.

    ``silver`` defaults to the lake's Silver layer. With ``latest_only``, re-ingested records are
    deduplicated to their latest version. If there are no records, Gold is left unchanged.

    Every table is validated and staged before any is committed, so a failure in that expensive
    phase leaves the warehouse consistent. Upstream tables are computed only once.
    """
    started = time.monotonic()
    silver = lake.silver.read() if silver is None else silver
    if day is not None:
        silver = silver.filter(col("partition_date") == day)
    if latest_only:
        silver = materialize(latest_versions(silver))
    bad_date_count = when(
        parse_strict_date(col("date")).isNull(), col("count")
    ).otherwise(0)
    date_counts, totals = materialize_with_metrics(
        count_by_type_and_date(silver),
        records=F.sum("count"),
        bad_dates=F.sum(bad_date_count),
    )
    if not totals["records"]:
        log.warning("Silver has no records to build from; Gold is left as it was")
        return {}

    staged = _stage_all(lake, silver, lexicon, date_counts)
    run_concurrently(
        lake.spark,
        {
            table.name: partial(_quarantine_rejected_rows, lake, table)
            for table in staged
        },
    )
    for table in staged:
        table.switch_over()

    table_counts = {table.name: table.counts for table in staged}
    lake.metrics.push(
        "gold",
        _build_metric_samples(
            table_counts, totals["bad_dates"], time.monotonic() - started
        ),
    )
    return table_counts


@scratch_scope()
def load_table(
    lake: Lake, name: str, rows: DataFrame, updated_at: dt.datetime | None = None
) -> RowCounts:
    """Overwrite one table with the rows that meet its constraints, and quarantine the rest."""
    table = _stage(lake, name, rows, updated_at or dt.datetime.now(dt.UTC))
    _quarantine_rejected_rows(lake, table)
    table.switch_over()
    return table.counts


def build_load_summary(lake: Lake, table_counts: Mapping[str, RowCounts]) -> DataFrame:
    """Return the stored row count, rejected row count and coverage of each loaded table."""
    if not table_counts:
        return create_local_dataframe(lake.spark, [], LOAD_SUMMARY_SCHEMA)
    rejected_counts = create_local_dataframe(
        lake.spark,
        [(name, counts.rejected) for name, counts in table_counts.items()],
        struct_of(table_name=TEXT, rejected_count=LONG),
    )
    coverage = table_coverage({name: lake.gold.read(name) for name in table_counts})
    return (
        rejected_counts.join(coverage, "table_name", "left")
        .select(LOAD_SUMMARY_SCHEMA.names)
        .fillna(0)
    )


def reconcile_counts(lake: Lake, samples: DataFrame | None = None) -> DataFrame:
    """Push each stored table's actual row count and return the drift from the latest samples.

    ``samples`` defaults to the lake's metric samples from before this call.
    """
    samples = lake.metrics.read() if samples is None else samples
    counts = row_counts(lake.gold.tables())
    lake.metrics.push(
        "gold",
        (
            MetricSample(metrics.GOLD_ROWS, count, "table", name)
            for name, count in counts.items()
        ),
    )
    stored_counts = create_local_dataframe(
        lake.spark, counts.items(), struct_of(table_name=TEXT, stored_rows=LONG)
    )
    return compute_row_count_drift(stored_counts, samples)


def _stage_all(
    lake: Lake, silver: DataFrame, lexicon: DataFrame | None, date_counts: DataFrame
) -> list[_StagedTable]:
    now = dt.datetime.now(dt.UTC)

    def stage_table(market: Market, name: str) -> _StagedTable:
        should_materialize = name in (*UPSTREAM_TABLES, *OVERFLOW_PRONE_TABLES)
        return _stage(
            lake,
            name,
            market.table(name),
            now,
            should_materialize,
            by_ticker=name in PER_TICKER_TABLES,
        )

    staged: dict[str, _StagedTable] = {}
    for table_names in BUILD_STAGES:
        precomputed = {
            name: table.rows.drop("reason") for name, table in staged.items()
        }
        market = DerivedMarket(silver, lexicon, precomputed, date_counts)
        staged |= run_concurrently(
            lake.spark,
            {name: partial(stage_table, market, name) for name in table_names},
        )
    return list(staged.values())


def _stage(
    lake: Lake,
    name: str,
    rows: DataFrame,
    updated_at: dt.datetime,
    should_materialize: bool = False,
    by_ticker: bool = False,
) -> _StagedTable:
    """Validate ``rows`` against the table's constraints and stage the valid ones.

    A single shuffle both clusters the output files and co-locates equal keys for validation.
    Range partitioning suits any input, but sampling its bounds runs the last step of ``rows``
    twice. Hash partitioning with ``by_ticker`` avoids that, and needs no shuffle if the input is
    already partitioned by ticker. ``should_materialize`` stores the validated rows for reuse.
    """
    table = get_gold_table(name)
    observation = Observation()
    sort_order = table.storage_order
    partitioned = (
        rows.repartition("ticker")
        if by_ticker
        else rows.repartitionByRange(*sort_order)
    )
    validated = with_violation(partitioned.sortWithinPartitions(*sort_order), table)
    observed_rows = validated.observe(
        observation,
        count_if(isnull("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    if should_materialize:
        validated = observed_rows = materialize(observed_rows)
    commit = lake.gold.stage(name, observed_rows.filter("reason IS NULL"), updated_at)
    return _StagedTable(name, validated, RowCounts(**observed(observation)), commit)


def _quarantine_rejected_rows(lake: Lake, table: _StagedTable) -> None:
    """Write rejected rows to quarantine, rescanning the table only if it has any."""
    rejected = table.rows.filter(isnotnull("reason") & lit(table.counts.rejected > 0))
    lake.quarantine(f"gold/{table.name}", rejected)
    log.info("%s: %d rows accepted, %d set aside", table.name, *table.counts)


def _build_metric_samples(
    table_counts: Mapping[str, RowCounts], bad_dates: int, seconds: float
) -> Iterator[MetricSample]:
    yield MetricSample(metrics.GOLD_SECONDS, seconds)
    yield MetricSample(metrics.GOLD_BAD_DATES, bad_dates)
    for name, counts in table_counts.items():
        yield MetricSample(metrics.GOLD_ROWS, counts.accepted, "table", name)
        yield MetricSample(metrics.GOLD_REJECTED_ROWS, counts.rejected, "table", name)
