"""Test helpers for building small tables and comparing results."""

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.queries import plain_sql
from marketlake.runtime import create_local_dataframe
from marketlake.sources.dataset import TABLE_SCHEMAS

UTC = dt.UTC
DAY = dt.date(2025, 6, 30)
NOON = dt.datetime(2025, 6, 30, 12, tzinfo=UTC)


def make_df(spark, ddl, rows):
    return create_local_dataframe(spark, rows, StructType.fromDDL(ddl))


def make_arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_input_table(spark, name, records):
    """Build the named input table from dictionaries; missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_bronze_file(lake, name, *records):
    path = Path(lake.bronze.root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(json.dumps(record, default=str) for record in records) + "\n"
    )


def make_bar(ticker, date, close, source="vault_stock", **fields):
    return {
        "source": source,
        "source_type": "stock_ohlcv",
        "external_id": f"{ticker}|{date}|{source}",
        "ticker": ticker,
        "date": str(date),
        "close": close,
        "partition_date": DAY,
        **fields,
    }


def story(ticker, date, headline, **fields):
    news_fields = {
        "source_type": "crypto_news",
        "external_id": f"{ticker}|{date}|{headline}|wire",
    }
    return {
        **make_bar(ticker, date, None, "wire", headline=headline, **news_fields),
        **fields,
    }


def rows(table, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    if not isinstance(table, pa.Table):
        table = table.select(*columns or "*").toArrow()
    return sort_records(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_records(records):
    normalized = [tuple(map(_normalize_value, record)) for record in records]
    return sorted(normalized, key=lambda record: [_sort_key(value) for value in record])


def assert_rows(table, expected):
    """Assert that the table has exactly the expected rows, ignoring order and floating-point noise."""
    actual = rows(table)
    expected = sort_records(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, name, **table_overrides):
    """Return a reference SQL query's columns and rows; keywords override inputs with Arrow tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if table in table_overrides:
                connection.register(table, table_overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        cursor = connection.execute(plain_sql.statement(name))
        return [column[0] for column in cursor.description], cursor.fetchall()


def get_sql_rows(data_dir, name, **table_overrides):
    return run_sql(data_dir, name, **table_overrides)[1]


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if value is None or value != value:
        return (0 if value is None else 2, 0)
    return (1, float(f"{value:.8g}") if isinstance(value, float) else value)


def _approx_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
