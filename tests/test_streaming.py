import datetime as dt
import itertools
import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake.operators import cleaning, dedup
from marketlake.plans.lake import Lake
from marketlake.plans.silver import build_silver
from marketlake.queries import streams
from marketlake.sources.dataset import Dataset
from marketlake.sources.lookups import default_lexicon
from marketlake.sources.merge_table import MergeTable
from marketlake.streaming.news import follow_tone
from marketlake.streaming.prices import follow_charts, follow_returns
from marketlake.streaming.runner import run_stream, read_landing_stream, replay
from marketlake.streaming.silver import stream_bronze_files
from tests import brute_force
from tests.support import (
    DAY,
    add_bronze_file,
    make_arrow_table,
    assert_rows,
    make_bar,
    make_input_table,
    rows,
    story,
)


def compute_extremes(bars, *fields):
    non_null_values = {
        field: [bar[field] for bar in bars if bar[field] is not None]
        for field in fields
    }
    return [
        (min if field == "low" else max)(non_null_values[field], default=None)
        for field in fields
    ]


def count_rows_written(table):
    """Return the total number of rows written by all merges into the table."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.root).rglob("*.parquet")
    )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes Silver records to a landing directory and returns its stream."""
    dataset = Dataset(spark, str(tmp_path))
    file_counter = itertools.count()
    landing_dir = Path(dataset.path("silver_records"))
    landing_dir.mkdir()

    def write_records(*records):
        pq.write_table(
            make_arrow_table("silver_records", records),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        return read_landing_stream(dataset, "silver_records")

    return write_records


@pytest.fixture
def stop_after_upsert(monkeypatch):
    """Provide a helper that runs a stream and fails it between the upsert and checkpoint commit."""
    original_upsert = MergeTable.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(MergeTable, "upsert", upsert_and_fail)
            job(*args)

    return run_with_failure


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, sample_dir, tmp_path
):
    dataset, batches = Dataset(spark, sample_dir), []
    stream_df = replay(dataset, "compare_requests")
    run_stream(
        stream_df, str(tmp_path), lambda batch_df, _: batches.append(rows(batch_df))
    )
    assert len(batches) == 3
    assert sorted(itertools.chain(*batches)) == rows(dataset.table("compare_requests"))


def test_streamed_candles_match_brute_force(spark, data_dir):
    daily_groups = brute_force.group_records(
        brute_force.candles(data_dir), "date", "ticker", "source"
    )
    expected = [
        (
            dt.date.fromisoformat(date),
            *keys,
            *compute_extremes(bars, *brute_force.PRICE_FIELDS, "fetched_at"),
        )
        for (date, *keys), bars in daily_groups.items()
    ]
    assert_rows(streams.stream_live_daily_prices(spark, data_dir), expected)


def test_streamed_charts_match_brute_force(spark, data_dir):
    intraday_groups = brute_force.group_records(
        brute_force.intraday(data_dir), "ticker", "ts", "interval"
    )
    expected = [
        (
            ticker,
            start,
            interval,
            start.date(),
            *compute_extremes(bars, *brute_force.PRICE_FIELDS, "volume"),
        )
        for (ticker, ts, interval), bars in intraday_groups.items()
        for start in [dt.datetime.fromisoformat(ts)]
    ]
    assert_rows(streams.stream_intraday_prices(spark, data_dir), expected)


def test_streamed_stories_match_brute_force(spark, data_dir):
    fields = (
        "external_id",
        "ticker",
        "date",
        "source",
        "headline",
        "url",
        "fetched_at",
    )
    stories_by_id = brute_force.group_records(
        brute_force.load_feed_candidates(data_dir), "external_id"
    )
    expected = [
        (
            *map(records[0].get, fields),
            records[-1]["fetched_at"],
            len({r["payload_id"] for r in records}),
        )
        for records in stories_by_id.values()
    ]
    assert_rows(streams.stream_news_first_seen(spark, data_dir), expected)


def test_stream_logs_failed_response_count(spark, lake, awkward_dir, caplog):
    caplog.set_level("INFO", "marketlake")
    follow_charts(
        lake, replay(Dataset(spark, awkward_dir), "chart_payloads", batches=2)
    )
    assert sum(map(int, re.findall(r"'failed': (\d+)", caplog.text))) == 10


def test_late_bars_change_primary_source_across_restart(lake, land, stop_after_upsert):
    def make_series(ticker, source, **closes):
        return [
            make_bar(ticker, f"2025-06-0{day[1]}", close, source)
            for day, close in closes.items()
        ]

    stream_df = land(
        *make_series("A", "old", d1=10.0, d2=20.0),
        *make_series("B", "old", d1=4.0, d2=5.0),
    )
    returns_df = follow_returns(lake, stream_df).read()
    assert rows(returns_df, "ticker", "return_pct") == [("A", 100), ("B", 25)]

    stream_df = land(*make_series("A", "other", d3=10.0, d4=15.0, d5=3.0))
    stop_after_upsert(follow_returns, lake, stream_df)
    returns_df = (
        follow_returns(lake, stream_df)
        .read()
        .selectExpr("ticker", "day(date)", "return_pct")
    )
    assert rows(returns_df) == [("A", 4, 50), ("A", 5, -80), ("B", 2, 25)]


def test_headlines_are_counted_exactly_once_across_restart(
    spark, lake, land, stop_after_upsert
):
    lexicon = default_lexicon(spark)
    follow_tone(
        lake, land(story("A", DAY, "Shares rally"), story("A", DAY, None)), lexicon
    )
    stream_df = land(*[story("A", DAY, "Shares slump")] * 2)
    stop_after_upsert(follow_tone, lake, stream_df, lexicon)

    sentiment_df = follow_tone(lake, land(make_bar("A", DAY, 1.0)), lexicon).read()
    metric_columns = (
        "avg_sentiment",
        "headline_count",
        "positive_count",
        "negative_count",
    )
    assert rows(sentiment_df, *metric_columns) == [(Decimal("-0.1468"), 4, 1, 2)]


def test_long_running_stream_processes_new_files_until_stopped(spark, lake, land):
    stream_df = land(story("A", DAY, "Shares rally"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            follow_tone, lake, stream_df, default_lexicon(spark), "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        land(story("A", DAY, "Shares slump"))
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert rows(future.result().read(), "headline_count") == [(2,)]


def test_late_file_removes_stored_record_without_rewriting_other_partitions(
    spark, lake
):
    add_file = partial(add_bronze_file, lake)
    lake.silver.write(
        make_input_table(spark, "silver_records", [make_bar("EXPIRED", DAY, 1.0)])
    )
    add_file("stocks/2025-06-29/a.jsonl", make_bar("A", DAY, 1.0))
    add_file(f"crypto_news/ingest_date={DAY}/a.jsonl", story("B", DAY, "Shares rally"))
    stream_bronze_files(lake)
    assert rows(lake.silver.read(), "ticker") == [("A",), ("B",), ("EXPIRED",)]
    unaffected_files = {
        file for file in lake.silver.read().inputFiles() if "06-29" in file
    }

    add_file(
        f"crypto_news/ingest_date={DAY}/b.jsonl",
        story("A", DAY, "shares RALLY", source=None),
    )
    add_file("stocks/2025-06-28/blank.jsonl")
    stream_bronze_files(lake)
    assert rows(lake.silver.read(), "ticker", "close") == [("A", 1.0), ("EXPIRED", 1.0)]
    assert unaffected_files and unaffected_files <= set(lake.silver.read().inputFiles())


def test_new_price_records_do_not_reprocess_news(lake, monkeypatch):
    original, duplicate = (story(ticker, DAY, "Shares rally") for ticker in "AB")
    add_bronze_file(lake, f"crypto_news/{DAY}/a.jsonl", original, duplicate)
    stream_bronze_files(lake)
    news_files = set(lake.silver.read().inputFiles())

    monkeypatch.delattr(cleaning, "near_copies")
    bar_with_dropped_id = make_bar(
        "LOST", DAY, 1.0, external_id=duplicate["external_id"]
    )
    add_bronze_file(
        lake, f"stocks/{DAY}/a.jsonl", make_bar("C", DAY, 2.0), bar_with_dropped_id
    )
    stream_bronze_files(lake)
    assert rows(lake.silver.read(), "ticker") == [("A",), ("C",)]
    assert news_files < set(lake.silver.read().inputFiles())


def test_repeated_chart_poll_writes_no_rows(spark, lake, awkward_dir, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    rows_written = []
    landing_dir = Path(dataset.path("chart_payloads"))
    landing_dir.mkdir()
    for poll_index in range(2):
        (landing_dir / f"{poll_index}.parquet").write_bytes(
            Path(awkward_dir, landing_dir.name).read_bytes()
        )
        rows_written.append(
            count_rows_written(
                follow_charts(lake, read_landing_stream(dataset, "chart_payloads"))
            )
        )
    assert 0 < rows_written[0] == rows_written[1]


def test_coarse_bars_share_partitions_and_new_bars_do_not_rewrite_history(
    spark, lake, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    landing_dir = Path(dataset.path("chart_payloads"))
    landing_dir.mkdir()

    def make_response(interval, days):
        quote = {"close": [1.0] * len(days), "volume": [1] * len(days)}
        chart = {
            "timestamp": [86_400 * day for day in days],
            "indicators": {"quote": [quote]},
        }
        body = json.dumps({"chart": {"result": [chart]}})
        return {"ticker": "A", "bar_interval": interval, "body": body}

    def ingest_responses(file_stem, *responses):
        pq.write_table(
            make_arrow_table("chart_payloads", responses),
            landing_dir / f"{file_stem}.parquet",
        )
        return follow_charts(lake, read_landing_stream(dataset, "chart_payloads"))

    table = ingest_responses(
        "history", make_response("1d", range(370)), make_response("1m", range(367, 370))
    )
    assert (count_rows_written(table), len(table.read().inputFiles())) == (373, 2 + 3)
    table = ingest_responses(
        "today", make_response("1d", range(371)), make_response("1m", range(368, 371))
    )
    assert (count_rows_written(table), table.read().count()) == (373 + 7 + 1, 375)


def test_new_day_does_not_rewrite_returns_for_earlier_years(lake, land):
    tickers = [f"T{i}" for i in range(12)]
    days = [dt.date(year, 1, day) for year in range(2021, 2026) for day in (2, 3)]
    history = [
        make_bar(ticker, day, 10.0 + i)
        for ticker in tickers
        for i, day in enumerate(days)
    ]
    assert count_rows_written(follow_returns(lake, land(*history))) == 12 * 9
    returns_table = follow_returns(
        lake, land(*(make_bar(ticker, DAY, 38.0) for ticker in tickers))
    )
    assert count_rows_written(returns_table) == 12 * 9 + 12 * 3
    assert (
        rows(returns_table.read().filter(f"date = '{DAY}'"), "return_pct")
        == [(100,)] * 12
    )
    assert {folder[-4:] for folder in returns_table.unused_folders()} == {"2025"}


def test_late_duplicate_of_other_source_type_replaces_record_without_shuffling_hashes(
    lake, configure, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    add_bronze_file(lake, f"stocks/{DAY}/a.jsonl", make_bar("A", DAY, 1.0))
    stream_bronze_files(lake)
    add_bronze_file(
        lake,
        f"stocks/{DAY}/b.jsonl",
        make_bar("A", DAY, 2.0, source_type="index_ohlcv"),
    )
    stream_bronze_files(lake)
    assert rows(lake.silver.read(), "source_type", "close") == [("index_ohlcv", 2.0)]
    assert shuffles and not any("dedup_hash" in columns for columns in shuffles)


def test_exact_dedup_only_receives_records_with_duplicates(lake, monkeypatch):
    input_counts = []
    original_exact_dedup = dedup.exact_dedup

    def exact_dedup_spy(records):
        input_counts.append(records.count())
        return original_exact_dedup(records)

    monkeypatch.setattr(dedup, "exact_dedup", exact_dedup_spy)
    for file_stem, tickers in (("a", "ABCDE"), ("b", "EF")):
        add_bronze_file(
            lake,
            f"stocks/{DAY}/{file_stem}.jsonl",
            *(make_bar(t, DAY, 1.0) for t in tickers),
        )
        stream_bronze_files(lake)
    assert rows(lake.silver.read(), "ticker") == [(ticker,) for ticker in "ABCDEF"]
    assert input_counts == [0, 2]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_streaming_matches_batch_for_edge_case_records(
    lake, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    valid_bar = make_bar("A", DAY, 1.0)
    untitled_story = story("A", DAY, None)
    bars_with_nulls = [
        {**make_bar(field, DAY, 1.0), field: None} for field in valid_bar
    ]
    # The malformed lines ({} and "text") are synthetic test inputs.
    add_bronze_file(
        lake,
        f"stocks/{DAY}/a.jsonl",
        valid_bar,
        valid_bar,
        untitled_story,
        *bars_with_nulls,
        {},
        "text",
    )
    add_bronze_file(
        lake, f"stocks/{DAY}/b.jsonl", untitled_story, make_bar("source_type", DAY, 2.0)
    )
    add_bronze_file(lake, "stocks/2025-06-29/a.jsonl", valid_bar)
    stream_bronze_files(lake)

    batch_lake = Lake(lake.spark, f"{lake.root}-at-once")
    batch_lake.bronze = lake.bronze
    build_silver(batch_lake)
    assert rows(lake.silver.read()) == rows(batch_lake.silver.read()) != []
