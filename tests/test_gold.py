import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from marketlake.operators import prices
from marketlake.plans import gold
from marketlake.plans.lake import Lake
from marketlake.schemas import GOLD_TABLES
from marketlake.sources.filesystem import HadoopFileSystem
from marketlake.sources.metrics import GOLD_ROWS
from tests import brute_force
from tests.awkward_data import FIRST_DAY
from tests.support import (
    DAY,
    make_arrow_table,
    make_bar,
    make_df,
    make_input_table,
    rows,
    run_sql,
    story,
)

RETURNS_SCHEMA = "date date, ticker string, return_pct double"


def expected_silver(data_dir, feeds) -> pa.Table:
    """Build the expected silver table using the brute-force loaders and reference cleaning SQL."""
    ingested = [
        (feed, record)
        for feed in feeds
        for record in brute_force.LOADERS[feed](data_dir)
    ]
    lines = [
        {
            "feed": feed,
            "ingest_date": record.get("ingest_date", DAY),
            "line": json.dumps({**record, "ingested_at": str(index)}, default=str),
        }
        for index, (feed, record) in enumerate(ingested)
    ]
    bronze = make_arrow_table("bronze_lines", lines)
    columns, silver_rows = run_sql(data_dir, "build_silver", bronze_lines=bronze)
    return make_arrow_table(
        "silver_records", (dict(zip(columns, row, strict=True)) for row in silver_rows)
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build gold from a rising stock ingested twice and a falling coin with two fake headlines."""
    days = [f"2021-05-0{day}" for day in range(1, 5)]
    records = [
        make_bar("ACME", day, 101.0 + step, volume=5) for step, day in enumerate(days)
    ] * 2
    records += [
        make_bar("SUN", day, 49_500.0 - 500 * step, "coins")
        for step, day in enumerate(days)
    ]
    records += [
        story("SUN", days[1], "Sun gains"),
        story("SUN", days[1], "Sun is round"),
    ]
    records += [make_bar("HUGE", DAY, 1e10), make_bar("ACME", "someday", 1.0)]
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    lake.silver.write(make_input_table(spark, "silver_records", records))
    gold.build_gold(lake, latest_only=True)
    return lake


def test_gold_tables_match_hand_computed_values(built):
    counts = {name: df.count() for name, df in built.gold.tables().items()}
    assert list(counts.values()) == [8, 6, 12, 2, 1, 2, 1, 0, 11]
    second_day_df = built.gold.read("daily_returns").filter("date = '2021-05-02'")
    assert rows(second_day_df, "return_pct") == [
        (Decimal("-1.010101"),),
        (Decimal("0.990099"),),
    ]
    assert set(rows(built.gold.read("daily_prices"), "volume")) == {(None,), (5,)}
    assert set(rows(built.gold.read("top_movers"), "direction", "close")) == {
        ("gain", None),
        ("loss", None),
    }
    assert rows(built.gold.read("news_sentiment_daily").drop("date", "updated_at")) == [
        ("SUN", Decimal("0.2202"), 2, 1, 0, Decimal("-1.010101"))
    ]


def test_parquet_files_match_declared_schemas(spark, built):
    for name, table in GOLD_TABLES.items():
        assert spark.read.parquet(built.gold.path(name)).schema == table.stored_schema


def test_rejected_rows_are_quarantined_and_counted(spark, built):
    quarantined_df = spark.read.parquet(built.quarantine_path("gold/daily_prices"))
    assert rows(quarantined_df, "ticker", "close", "reason") == [
        ("HUGE", 1e10, "overflow")
    ]
    metrics = rows(built.metrics.read(), "metric", "label_value", "reading")
    assert ("gold_rows_rejected_total", "daily_prices", 1) in metrics
    assert ("gold_unreadable_dates_total", None, 1) in metrics


def test_day_without_records_leaves_gold_unchanged(built):
    files_before = built.gold.read("daily_prices").inputFiles()
    assert (
        rows(gold.build_load_summary(built, gold.build_gold(built, day=FIRST_DAY)))
        == []
    )
    assert built.gold.read("daily_prices").inputFiles() == files_before


def test_quarantine_records_reason_for_each_constraint_violation(spark, lake):
    edge_cases = [
        (DAY, "FITS", 9999.9999994),
        (DAY, "OVER", -9999.9999995),
        (DAY, "NAN", float("nan")),
    ]
    invalid_rows = [(DAY, "TWICE", 1.0), (DAY, "TWICE", 2.0), (DAY, "NULL", None)]
    assert gold.load_table(
        lake, "daily_returns", make_df(spark, RETURNS_SCHEMA, edge_cases + invalid_rows)
    ) == (1, 5)
    assert rows(lake.gold.read("daily_returns"), "ticker") == [("FITS",)]
    quarantined_df = spark.read.parquet(lake.quarantine_path("gold/daily_returns"))
    assert dict(rows(quarantined_df, "ticker", "reason")) == {
        "OVER": "overflow",
        "NAN": "overflow",
        "TWICE": "duplicate_key",
        "NULL": "missing_value",
    }


def test_interrupted_load_leaves_published_rows_readable(spark, lake, monkeypatch):
    def interrupt_publish(*_):
        raise InterruptedError

    gold.load_table(
        lake, "daily_returns", make_df(spark, RETURNS_SCHEMA, [(DAY, "OLD", 1.0)])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish", interrupt_publish)
        gold.load_table(
            lake, "daily_returns", make_df(spark, RETURNS_SCHEMA, [(DAY, "NEW", 1.0)])
        )
    assert rows(lake.gold.read("daily_returns"), "ticker") == [("OLD",)]
    assert len(lake.gold.unused_folders()) == 1


def test_files_are_range_partitioned_and_sorted_by_ticker(spark, lake, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    returns_df = make_df(
        spark, RETURNS_SCHEMA, [(DAY, f"T{n * 37 % 100:02}", 1.0) for n in range(100)]
    )
    gold.load_table(lake, "daily_returns", returns_df)
    files = sorted(lake.gold.read("daily_returns").inputFiles())
    tickers = [
        ticker for file in files for ticker in pq.read_table(file)["ticker"].to_pylist()
    ]
    assert len(files) > 1 and tickers == sorted(tickers)


def test_volatility_is_computed_once_when_rows_are_quarantined(
    spark, lake, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_volatility = prices.rolling_volatility
    counting_udf = udf(
        lambda value: call_count.add(1) or value, "double"
    ).asNondeterministic()

    def spy_rolling_volatility(returns):
        return original_volatility(returns).withColumn(
            "volatility", counting_udf("volatility")
        )

    monkeypatch.setattr(prices, "rolling_volatility", spy_rolling_volatility)
    closes = enumerate([1.0, 2.0, 3.0, 4.0, 1e6], start=1)
    records = [make_bar("A", f"2021-05-0{day}", close) for day, close in closes]
    load_counts = gold.build_gold(
        lake, silver=make_input_table(spark, "silver_records", records)
    )
    assert (load_counts["rolling_volatility_7d"], call_count.value) == ((1, 1), 2)
