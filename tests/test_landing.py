"""Tests for ingesting multiple days of poll responses into Bronze."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from marketlake.errors import NoInputError
from marketlake.plans.bronze import RawInputs, build_bronze
from marketlake.plans.lake import Lake
from marketlake.sources.bronze import bronze_records
from marketlake.sources.filesystem import HadoopFileSystem
from tests.support import DAY, NOON, make_input_table, rows

DAYS = [DAY - dt.timedelta(days_ago) for days_ago in (2, 1, 0)]


def make_chart_response(ticker, days_ago):
    """Build a synthetic chart response containing one bar."""
    chart = {"timestamp": [60], "indicators": {"quote": [{"close": [1.0]}]}}
    body = json.dumps({"chart": {"result": [chart]}})
    fetched_at = NOON - dt.timedelta(days_ago)
    return {
        "ticker": ticker,
        "bar_interval": "1m",
        "fetched_at": fetched_at,
        "body": body,
    }


def ingest_polls(lake, *polls):
    charts_df = make_input_table(lake.spark, "chart_payloads", polls)
    return build_bronze(lake, RawInputs(charts=charts_df), DAY)[0]


def read_bronze_rows(lake):
    return rows(bronze_records(lake.bronze.lines()), "ingest_date", "ticker")


@pytest.mark.parametrize("gzip, suffix", [(False, ".json"), (True, ".gz")])
def test_new_date_partitions_use_single_write(
    spark, tmp_path, monkeypatch, gzip, suffix
):
    lake = Lake(spark, str(tmp_path), gzip_bronze=gzip)
    write_paths = []
    original_write = DataFrameWriter.json

    def spy_write(writer, path, **options):
        write_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "json", spy_write)
    result = ingest_polls(
        lake,
        make_chart_response("A", 2),
        make_chart_response("B", 1),
        make_chart_response("C", 0),
    )
    assert (len(write_paths), result.days, result.records) == (1, set(DAYS), 3)
    root = Path(lake.bronze.root)
    assert {(file.parent, file.suffix) for file in root.rglob("part-*")} == {
        (root / "intraday" / str(day), suffix) for day in DAYS
    }


def test_malformed_polls_ingest_identically_into_new_and_existing_partitions(lake):
    malformed_polls = [
        make_chart_response(None, 1),
        {**make_chart_response("B", 2), "body": None},
        {**make_chart_response("C", 0), "fetched_at": None},
    ]
    lines_per_run = []
    for _ in range(2):
        assert (
            ingest_polls(
                lake,
                make_chart_response("A", 0),
                make_chart_response("A", 0),
                *malformed_polls
            ).records
            == 3
        )
        lines_per_run.append(rows(lake.bronze.lines(), "ingest_date", "line"))
    assert lines_per_run[0] == lines_per_run[1]
    assert read_bronze_rows(lake) == [(DAYS[1], None), (DAY, "A"), (DAY, "A")]


def test_empty_input_raises_and_leaves_no_files(lake):
    with pytest.raises(NoInputError):
        ingest_polls(lake)
    assert not list(Path(lake.bronze.root).glob("*"))


def test_ingestion_interrupted_between_partitions_can_be_retried(lake, monkeypatch):
    polls = [make_chart_response("A", 1), make_chart_response("B", 0)]
    original_move = HadoopFileSystem.move

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "move", move_then_fail)
        ingest_polls(lake, *polls)
    ingest_polls(lake, *polls)
    assert read_bronze_rows(lake) == [(DAYS[1], "A"), (DAY, "B")]
