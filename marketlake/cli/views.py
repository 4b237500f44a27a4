"""CLI commands for queries and reports."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from marketlake.cli.options import Subparsers, Tables, add_command, open_lake
from marketlake.functions.labels import TONES
from marketlake.operators.catalog import paginate_table
from marketlake.operators.charts import DAILY_INTERVAL, INTERVAL_RANGES
from marketlake.plans import reports
from marketlake.queries.index import all_queries
from marketlake.schemas import GOLD_TABLES


def register(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, "market", _show_market)
    parser.add_argument("--search", default="", help="part of a ticker")

    parser = add_command(subparsers, "symbol", _show_symbols)
    parser.add_argument("tickers", nargs="+")
    parser.add_argument(
        "--range", choices=INTERVAL_RANGES[DAILY_INTERVAL], default="1Y"
    )
    parser.add_argument(
        "--tone", choices=TONES, help="show only headlines of this tone"
    )
    parser.add_argument(
        "--text", default="", help="show only headlines that contain this"
    )
    parser.add_argument("--start", help="first date of the headlines, as YYYY-MM-DD")
    parser.add_argument("--end", help="last date of the headlines, as YYYY-MM-DD")

    parser = add_command(subparsers, "compare", _compare_symbols)
    parser.add_argument("tickers", nargs="+")

    add_command(subparsers, "layers", _show_layers)

    parser = add_command(subparsers, "browse", _browse_table)
    parser.add_argument("table", choices=GOLD_TABLES)
    parser.add_argument("--offset", type=int, default=0)
    parser.add_argument(
        "--where", nargs=2, metavar=("COLUMN", "TEXT"), default=(None, None)
    )
    parser.add_argument("--start", help="first date, as YYYY-MM-DD")
    parser.add_argument("--end", help="last date, as YYYY-MM-DD")

    parser = add_command(subparsers, "sql", _run_sql)
    parser.add_argument("statement")

    parser = add_command(subparsers, "query", _run_named_query, on_lake=False)
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument("--dataset", required=True, help="folder of the input tables")


def _show_market(spark: SparkSession, options: Namespace) -> Tables:
    """Show the warehouse's data coverage and search its symbols."""
    return reports.build_market_page(open_lake(spark, options), options.search)


def _show_symbols(spark: SparkSession, options: Namespace) -> Tables:
    """Show prices, metrics and news for the given symbols."""
    filters = (options.tone, options.text, options.start, options.end)
    return reports.build_symbol_page(
        open_lake(spark, options), options.tickers, options.range, *filters
    )


def _compare_symbols(spark: SparkSession, options: Namespace) -> Tables:
    """Compare two or more symbols."""
    return reports.build_comparison_page(open_lake(spark, options), options.tickers)


def _show_layers(spark: SparkSession, options: Namespace) -> Tables:
    """Show a summary of the Bronze and Silver layers and metrics from past runs."""
    return reports.build_layers_page(open_lake(spark, options))


def _browse_table(spark: SparkSession, options: Namespace) -> Tables:
    """Show one page of a Gold table."""
    df = open_lake(spark, options).gold.read(options.table)
    table = GOLD_TABLES[options.table]
    filters = (*options.where, options.start, options.end)
    return {
        table.name: paginate_table(df, table, options.rows, options.offset, *filters)
    }


def _run_sql(spark: SparkSession, options: Namespace) -> Tables:
    """Run Spark SQL over the Gold tables."""
    open_lake(spark, options).gold.register_views()
    return {"result": spark.sql(options.statement)}


def _run_named_query(spark: SparkSession, options: Namespace) -> Tables:
    """Run a predefined query on a dataset."""
    return {options.name: all_queries()[options.name](spark, options.dataset)}
