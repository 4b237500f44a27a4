"""Options shared by the CLI commands."""

from __future__ import annotations

import datetime as dt
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.lake import Lake
from marketlake.sources.database import JdbcWarehouse
from marketlake.sources.dataset import Dataset
from marketlake.sources.lookups import default_lexicon, default_watchlist

Tables = Mapping[str, DataFrame]
Handler = Callable[[SparkSession, Namespace], Tables | None]

parse_iso_date = dt.date.fromisoformat


class Subparsers(Protocol):
    """The return type of ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: str | None) -> ArgumentParser: ...


def add_command(
    subparsers: Subparsers, name: str, handler: Handler, on_lake: bool = True
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    general_group = parser.add_argument_group("general options")
    general_group.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    general_group.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark option",
    )
    general_group.add_argument(
        "--output", help="store resulting tables as Parquet in this new folder"
    )
    general_group.add_argument(
        "--rows", type=int, default=20, help="rows to show of each table"
    )
    general_group.add_argument("--log-level", default="INFO")
    if on_lake:
        lake_group = parser.add_argument_group("lake options")
        lake_group.add_argument("--lake", required=True, help="root folder of the lake")
        lake_group.add_argument(
            "--postgres",
            action="store_true",
            help="keep Gold in the database of POSTGRES_*",
        )
    return parser


def open_lake(spark: SparkSession, options: Namespace) -> Lake:
    warehouse = JdbcWarehouse.from_environment(spark) if options.postgres else None
    return Lake(spark, options.lake, warehouse)


def lexicon(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the dataset's sentiment lexicon, falling back to the built-in default."""
    return _load_table_or_default(spark, options, "sentiment_lexicon", default_lexicon)


def watchlist(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the dataset's watchlist, falling back to the built-in default."""
    return _load_table_or_default(spark, options, "watchlist", default_watchlist)


def _load_table_or_default(
    spark: SparkSession,
    options: Namespace,
    name: str,
    default: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    dataset = Dataset(spark, options.dataset)
    return (
        dataset.table(name) if options.dataset and dataset.has(name) else default(spark)
    )
