"""CLI commands that write to the lake."""

from __future__ import annotations

import datetime as dt
from argparse import Namespace
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from marketlake.cli.options import (
    Subparsers,
    Tables,
    add_command,
    parse_iso_date,
    lexicon,
    open_lake,
    watchlist,
)
from marketlake.errors import NoInputError
from marketlake.models import pretrained
from marketlake.operators.news import get_distinct_headlines
from marketlake.plans import gold, silver
from marketlake.plans.bronze import POLLED_SOURCES, SOURCES, RawInputs
from marketlake.plans.refresh import LAYERS, compute_layer_counts, refresh, refresh_days
from marketlake.plans.tone import learn_tone
from marketlake.sources.archives import FolderArchive
from marketlake.sources.dataset import Dataset
from marketlake.streaming.news import follow_stories, follow_tone
from marketlake.streaming.prices import follow_candles, follow_charts, follow_returns
from marketlake.streaming.runner import read_landing_stream
from marketlake.streaming.silver import stream_bronze_files

# Maps each dataset stream to its job function, source table and lookup table loaders.
_DATASET_STREAMS = {
    "candles": (follow_candles, "candle_payloads", [watchlist]),
    "charts": (follow_charts, "chart_payloads", []),
    "stories": (follow_stories, "feed_payloads", [watchlist]),
    "returns": (follow_returns, "silver_records", []),
    "tone": (follow_tone, "silver_records", [lexicon]),
}


def register(subparsers: Subparsers) -> None:
    today = dt.datetime.now(dt.UTC).date()
    parser = add_command(subparsers, "run", _run_pipeline)
    parser.add_argument("--layer", choices=LAYERS, default="all")
    parser.add_argument(
        "--date", type=parse_iso_date, default=today, help="ingest day; today in UTC"
    )
    parser.add_argument(
        "--stocks-folder", action="append", help="folder of *.us.txt; repeatable"
    )
    parser.add_argument(
        "--crypto-folder", action="append", help="folder of coin CSVs; repeatable"
    )
    parser.add_argument(
        "--dataset", help="folder of packed archives, responses and lookups"
    )
    parser.add_argument(
        "--source", action="append", choices=SOURCES, help="load only these"
    )
    parser.add_argument(
        "--skip-stocks", dest="skip", action="append_const", const="stocks"
    )
    parser.add_argument(
        "--skip-crypto", dest="skip", action="append_const", const="coins"
    )
    parser.add_argument(
        "--coins", nargs="+", help="load only these coins of the archive"
    )
    parser.add_argument("--tickers", nargs="+", help="load only these stocks and ETFs")
    parser.add_argument(
        "--tickers-file", type=Path, help="load only the stocks listed, one a line"
    )
    parser.add_argument(
        "--recent-records", type=int, help="load this many of the newest bars"
    )
    parser.add_argument(
        "--recent-files", type=int, help="load this many of the newest stock files"
    )

    parser = add_command(subparsers, "refresh", _refresh_lake)
    parser.add_argument("--layer", choices=LAYERS, default="all")
    parser.add_argument(
        "--date", type=parse_iso_date, nargs="+", default=[today], help="ingest days"
    )
    parser.add_argument(
        "--dataset", required=True, help="folder of responses and lookups"
    )

    parser = add_command(subparsers, "silver", _silver)
    parser.add_argument(
        "--date", type=parse_iso_date, nargs="+", help="ingest days; all by default"
    )
    parser.add_argument(
        "--keep-rejects", action="store_true", help="quarantine removed records"
    )

    parser = add_command(subparsers, "gold", _rebuild_gold)
    parser.add_argument(
        "--date", type=parse_iso_date, help="build from this ingest day alone"
    )
    parser.add_argument("--dataset", help="folder with the sentiment lexicon")
    parser.add_argument(
        "--latest-only", action="store_true", help="count refetched records once"
    )

    add_command(subparsers, "reconcile", _reconcile_row_counts)

    parser = add_command(subparsers, "merge-versions", _upsert_records)
    parser.add_argument(
        "--date", type=parse_iso_date, nargs="+", help="Bronze days; else all of Silver"
    )

    parser = add_command(subparsers, "stream", _run_stream)
    parser.add_argument("job", choices=["silver", *_DATASET_STREAMS])
    parser.add_argument("--dataset", help="folder in whose tables new files land")
    parser.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )

    parser = add_command(subparsers, "learn-tone", _train_tone_model)
    parser.add_argument(
        "--dataset", required=True, help="folder with the labelled headlines"
    )
    parser.add_argument("--hold-out-from", type=parse_iso_date, required=True)

    parser = add_command(subparsers, "score", _score_headlines)
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--onnx", nargs=2, metavar=("MODEL", "TOKENIZER"), help="a model's files"
    )
    model_group.add_argument("--dataset", help="folder with the table sentiment_model")


def _run_pipeline(spark: SparkSession, options: Namespace) -> Tables:
    """Take raw inputs through Bronze, Silver and Gold, or run one of these layers."""
    lake = open_lake(spark, options)
    inputs = (
        _resolve_raw_inputs(spark, options)
        if options.layer in ("bronze", "all")
        else RawInputs()
    )
    load_result = refresh(
        lake, options.date, options.layer, inputs, lexicon(spark, options)
    )
    return {"gold": gold.build_load_summary(lake, load_result)} if load_result else {}


def _refresh_lake(spark: SparkSession, options: Namespace) -> Tables:
    """Ingest polled data for the given dates into an existing lake, clean it and reload Gold."""
    lake = open_lake(spark, options)
    polled_inputs = RawInputs.from_dataset(
        Dataset(spark, options.dataset), POLLED_SOURCES
    )
    refresh_days(
        lake, options.date, options.layer, polled_inputs, lexicon(spark, options)
    )
    return {"layers": compute_layer_counts(lake)}


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Clean Bronze records for the given ingest dates and write them to Silver."""
    silver.build_silver(
        open_lake(spark, options), options.date, keep_rejects=options.keep_rejects
    )


def _rebuild_gold(spark: SparkSession, options: Namespace) -> Tables:
    """Rebuild the Gold tables from Silver."""
    lake = open_lake(spark, options)
    lexicon_df = lexicon(spark, options)
    load_result = gold.build_gold(
        lake, lexicon_df, options.date, latest_only=options.latest_only
    )
    return {"gold": gold.build_load_summary(lake, load_result)}


def _reconcile_row_counts(spark: SparkSession, options: Namespace) -> Tables:
    """Reconcile the monitored row counts with the actual Gold table counts."""
    return {"drift": gold.reconcile_counts(open_lake(spark, options))}


def _upsert_records(spark: SparkSession, options: Namespace) -> None:
    """Upsert records into the latest-version table."""
    lake = open_lake(spark, options)
    if options.date:
        silver.merge_bronze_versions(lake, options.date)
    else:
        silver.merge_silver_versions(lake, lake.silver.read())


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the files that landed since the last run."""
    lake = open_lake(spark, options)
    if options.job == "silver":
        stream_bronze_files(lake, options.every)
        return
    if not options.dataset:
        raise NoInputError(f"the {options.job} stream needs --dataset")
    run_job, table_name, lookup_loaders = _DATASET_STREAMS[options.job]
    stream_df = read_landing_stream(Dataset(spark, options.dataset), table_name)
    run_job(
        lake,
        stream_df,
        *(load(spark, options) for load in lookup_loaders),
        every=options.every,
    )


def _train_tone_model(spark: SparkSession, options: Namespace) -> None:
    """Train the tone classifier and store a predicted tone for every headline in Silver."""
    labelled_df = Dataset(spark, options.dataset).table("labelled_headlines")
    learn_tone(open_lake(spark, options), labelled_df, options.hold_out_from)


def _score_headlines(spark: SparkSession, options: Namespace) -> Tables:
    """Score every headline in Silver with a pretrained sentiment model."""
    if options.onnx:
        model_loader = pretrained.distribute_onnx_model(spark, *options.onnx)
    else:
        models_df = Dataset(spark, options.dataset).table("sentiment_model")
        model_loader = pretrained.get_stored_onnx_loader(models_df)
    headlines_df = get_distinct_headlines(open_lake(spark, options).silver.read())
    return {
        "headline_scores": pretrained.with_model_sentiment(headlines_df, model_loader)
    }


def _resolve_raw_inputs(spark: SparkSession, options: Namespace) -> RawInputs:
    """Resolve the selected sources. An archive folder overrides the dataset's packed archive."""
    sources = [
        name for name in options.source or SOURCES if name not in (options.skip or ())
    ]
    folders = {"stocks": options.stocks_folder, "coins": options.crypto_folder}
    archives = {
        name: FolderArchive(spark, folders[name])
        for name in sources
        if folders.get(name)
    }
    dataset_sources = [
        name for name in sources if options.dataset and name not in archives
    ]
    file_tickers = (
        options.tickers_file and options.tickers_file.read_text().splitlines()
    )
    return replace(
        RawInputs.from_dataset(Dataset(spark, options.dataset), dataset_sources),
        **archives,
        only_tickers=options.tickers or file_tickers,
        only_coins=options.coins,
        recent_records=options.recent_records,
        recent_files=options.recent_files,
    )
