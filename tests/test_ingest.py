import datetime as dt
import json
import os
from pathlib import Path

import pytest

from marketlake.errors import NoInputError
from marketlake.plans import bronze
from marketlake.queries import ingest
from marketlake.sources import archives
from marketlake.sources.archives import FolderArchive, PackedArchive
from marketlake.sources.bronze import bronze_records
from marketlake.sources.dataset import Dataset
from tests import brute_force
from tests.awkward_data import COIN_FILES, STOCK_FILES
from tests.support import (
    DAY,
    NOON,
    add_bronze_file,
    assert_rows,
    make_bar,
    make_input_table,
    rows,
)

HEADER = "Date,Open,High,Low,Close,Volume,OpenInt\n"


def select_columns(records, columns):
    return [[record[name] for name in columns] for record in records]


def make_stock_archive(spark, **bodies):
    files = [
        {
            "file_path": f"Stocks/{name}.us.txt",
            "modified_at": NOON,
            "body": HEADER + body,
        }
        for name, body in bodies.items()
    ]
    return PackedArchive.of_stocks(make_input_table(spark, "stock_files", files))


@pytest.fixture
def archive_folder(tmp_path):
    for index, (name, body) in enumerate({**STOCK_FILES, **COIN_FILES}.items()):
        path = tmp_path / "raw files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
        os.utime(path, (0, NOON.timestamp() - index % 2))
    return tmp_path / "raw files"


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (ingest.ingest_stock_archive, brute_force.stocks),
        (ingest.ingest_coin_archive_bars, brute_force.coin_bars),
        (ingest.ingest_coin_archive_news, brute_force.coin_news),
        (ingest.ingest_live_candles, brute_force.candles),
        (ingest.ingest_intraday_bars, brute_force.intraday),
        (ingest.ingest_news_feeds, brute_force.feed_news),
        (ingest.feed_items, brute_force.feed_items),
        (ingest.feed_item_dates, brute_force.feed_items),
        (ingest.ticker_attribution, brute_force.mentions),
    ],
)
def test_loader_matches_brute_force(spark, data_dir, query, expected):
    result_df = query(spark, data_dir)
    assert_rows(result_df, select_columns(expected(data_dir), result_df.columns))


def test_recent_archive_respects_each_record_limit(spark, data_dir):
    files = sorted(
        brute_force.stock_files(data_dir), key=lambda file: file["file_path"]
    )
    files.sort(key=lambda file: file["modified_at"], reverse=True)
    records = [
        {**record, "file_rank": rank}
        for rank, file in enumerate(files[:50], start=1)
        for record in brute_force.parse_stock_bars(file)
    ]
    expected = [
        {**record, "budget": limit, "record_no": record_no}
        for limit in (3, 2_000)
        for record_no, record in enumerate(records[:limit], start=1)
    ]
    result_df = ingest.ingest_recent_stock_archive(spark, data_dir, budgets=(3, 2_000))
    assert_rows(result_df, select_columns(expected, result_df.columns))


def test_recent_archive_respects_file_count(spark):
    archive = make_stock_archive(spark, c="d1\n", a="d2\nd1\n", b="")
    recent_df = archives.read_recent_stock_records(archive, file_count=2)
    assert rows(recent_df, "record_no", "ticker", "date") == [
        (1, "A", "d2"),
        (2, "A", "d1"),
    ]
    assert rows(archives.read_recent_stock_records(archive, 5, 2, ["c"]), "ticker") == [
        ("C",)
    ]


@pytest.mark.parametrize("folder", [DAY, f"ingest_date={DAY}"])
def test_reload_overwrites_externally_written_partition(spark, lake, folder):
    add_bronze_file(lake, f"stocks/{folder}/old.jsonl", make_bar("OLD", DAY, 1.0))
    bronze.ingest_stocks(lake, make_stock_archive(spark, new="d1\n"), DAY)
    assert rows(bronze_records(lake.bronze.lines()), "ticker") == [("NEW",)]


def test_attribution_works_with_auto_broadcast_disabled(spark, configure, data_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = ingest.ticker_attribution(spark, data_dir)
    assert_rows(
        result_df, select_columns(brute_force.mentions(data_dir), result_df.columns)
    )


def test_all_feeds_are_partitioned_by_ingest_date(spark, data_dir):
    ingested = [
        {"ingest_date": DAY, "feed": feed, "close": None, **record}
        for feed, loader in brute_force.LOADERS.items()
        for record in loader(data_dir)
    ]
    expected = [
        (
            *key,
            len(group),
            len({record["external_id"] for record in group}),
            len({record["ticker"] for record in group}),
            sum(record["close"] is not None for record in group),
        )
        for key, group in brute_force.group_records(
            ingested, "feed", "ingest_date"
        ).items()
    ]
    assert_rows(ingest.build_bronze(spark, data_dir), expected)


def test_folder_archive_matches_packed_archive(spark, awkward_dir, archive_folder):
    packed = bronze.RawInputs.from_dataset(Dataset(spark, awkward_dir))
    folders = [str(archive_folder / name) for name in ("Stocks", "ETFs", "Missing")]
    stocks = FolderArchive(spark, folders)
    coins = FolderArchive(spark, [str(archive_folder)])

    assert rows(archives.read_stock_records(stocks)) == rows(
        archives.read_stock_records(packed.stocks)
    )
    for transform in (archives.coin_bar_records, archives.coin_news_records):
        folder_df, packed_df = (
            transform(archives.read_coin_rows(archive))
            for archive in (coins, packed.coins)
        )
        assert rows(folder_df) == rows(packed_df)
    folder_df, packed_df = (
        archives.read_recent_stock_records(archive, 5)
        for archive in (stocks, packed.stocks)
    )
    assert rows(folder_df.drop("file_rank")) == rows(packed_df.drop("file_rank"))


def test_ticker_allowlists_filter_files(spark, archive_folder):
    stocks = FolderArchive(
        spark, [str(archive_folder / "Stocks"), str(archive_folder / "ETFs")]
    )
    filtered_df = archives.read_stock_records(stocks, [" etfc ", ""])
    assert set(rows(filtered_df, "ticker", "source")) == {
        ("ETFC", "cryptodatadownload_stock"),
        ("ETFC", "cryptodatadownload_etf"),
    }
    coins_df = archives.read_coin_rows(
        FolderArchive(spark, [str(archive_folder)]), ["é1"]
    )
    assert rows(coins_df, "ticker") == [("É1",)]


def test_source_without_input_raises_no_input_error(spark, lake, tmp_path):
    with pytest.raises(NoInputError):
        bronze.ingest_stocks(
            lake, FolderArchive(spark, [str(tmp_path / "missing")]), DAY
        )
    with pytest.raises(NoInputError):
        bronze.ingest_stocks(
            lake, make_stock_archive(spark, a="d1\n"), DAY, tickers=["B"]
        )
    with pytest.raises(NoInputError):
        bronze.ingest_recent_stocks(lake, make_stock_archive(spark), DAY)
    with pytest.raises(NoInputError):
        bronze.ingest_charts(lake, make_input_table(spark, "chart_payloads", []))
    with pytest.raises(NoInputError, match="1 responses failed"):
        malformed_payloads = [
            {"payload_id": 1, "source": "wire", "fetched_at": NOON, "body": "<rss"}
        ]
        inputs = bronze.RawInputs(
            feeds=make_input_table(spark, "feed_payloads", malformed_payloads)
        )
        bronze.build_bronze(lake, inputs, DAY)


def test_ingest_writes_json_lines_and_rerun_overwrites_only_its_partition(spark, lake):
    def read_partition(day):
        files = Path(lake.bronze.root, "stocks", str(day)).glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    previous_day = DAY - dt.timedelta(1)
    ten_day_csv = "".join(
        f"2016-01-{day:02},25.65,26.34,25.5,{day},310,0\n" for day in range(1, 11)
    )
    for day in (previous_day, DAY):
        assert (
            bronze.ingest_stocks(
                lake, make_stock_archive(spark, acme=ten_day_csv), day
            ).records
            == 10
        )
    assert [record["close"] for record in read_partition(DAY)] == list(range(1, 11))
    assert (
        read_partition(DAY)[0]["external_id"]
        == "ACME|2016-01-01|cryptodatadownload_stock"
    )

    bronze.ingest_stocks(lake, make_stock_archive(spark, acme="2016-02-01,,,,,\n"), DAY)
    assert (len(read_partition(previous_day)), len(read_partition(DAY))) == (10, 1)
    bronze.ingest_stocks(lake, make_stock_archive(spark, acme=""), DAY)
    assert (len(read_partition(previous_day)), len(read_partition(DAY))) == (10, 0)
    counts_df = lake.metrics.read().filter("metric = 'bronze_records_total'")
    assert rows(counts_df, "label_value", "reading") == [
        ("stocks", n) for n in (0, 1, 10, 10)
    ]


def test_candles_get_unique_ingest_timestamps_and_failures_are_quarantined(
    spark, lake, awkward_dir
):
    inputs = bronze.RawInputs.from_dataset(Dataset(spark, awkward_dir))
    ingest_result = bronze.ingest_candles(
        lake, inputs.candles.repartition(3), inputs.watchlist
    )

    timestamps = rows(bronze_records(lake.bronze.lines()), "ingested_at")
    assert not any(
        "payload_id" in line for (line,) in rows(lake.bronze.lines(), "line")
    )
    assert len(set(timestamps)) == ingest_result.records == 8
    assert dt.datetime.fromisoformat(timestamps[-1][0]) == NOON

    quarantined_df = spark.read.parquet(lake.quarantine_path("responses/crypto_live"))
    assert ingest_result.failed_responses == 13
    assert rows(quarantined_df.groupBy("problem").count()) == [
        ("bad_candle", 6),
        ("unreadable", 7),
    ]


def test_failed_responses_report_failure_reason(spark, awkward_dir):
    counts_df = (
        ingest.failed_responses(spark, awkward_dir).groupBy("feed", "problem").count()
    )
    assert rows(counts_df) == [
        ("crypto_live", "bad_candle", 6),
        ("crypto_live", "unreadable", 7),
        ("intraday", "no_result", 2),
        ("intraday", "unreadable", 7),
        ("intraday", "unsupported_interval", 1),
        ("news_rss", "unreadable", 6),
    ]
