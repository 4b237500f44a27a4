"""Readers for the bulk archives, which hold one CSV file per stock, ETF or coin.

An archive is either folders of files or a packed table with one file per row, which avoids the
small files problem on object stores. Both layouts produce the same records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_csv,
    get,
    lit,
    lower,
    ltrim,
    regexp_extract,
    size,
    split,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from marketlake.errors import NoInputError
from marketlake.functions.identity import external_id
from marketlake.functions.parsing import (
    evaluate_once,
    parse_lenient_double,
    parse_list_literal,
    truncate_to_long,
)
from marketlake.functions.text import normalize_tickers
from marketlake.operators.ranking import top_n_rows
from marketlake.runtime import broadcast_if_small, materialize_with_metrics
from marketlake.schemas import ARCHIVE_NEWS, COIN_BAR, PRICE_FIELDS, STOCK_BAR
from marketlake.sources import providers
from marketlake.sources.filesystem import HadoopFileSystem

ETF_FOLDER = "ETFs"
STOCK_FOLDERS = ("Stocks", ETF_FOLDER)
STOCK_SUFFIX = ".us.txt"
COIN_FILE_PATTERN = r"\A(?=.*\p{Lu})\P{Ll}{1,6}\.csv\z"

# The fields of each file type, in column order. Header rows are skipped, not parsed.
STOCK_FIELDS = ("date", "open", "high", "low", "close", "volume", "open_interest")
COIN_FIELDS = (
    "row_index",
    "date",
    "open",
    "close",
    "high",
    "low",
    "symbol",
    "articles",
)

HEADLINE_ID_LENGTH = 60
DEFAULT_RECORD_BUDGET = 1_000_000
TYPICAL_FILE_RECORDS = 3_000
MIN_RECENT_FILES = 50

# Holds the raw text of a line with too few or too many fields; its fields are still parsed.
_CORRUPT_RECORD_COLUMN = "irregular_line"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}


class Archive(Protocol):
    """A set of CSV files. ``file_filter`` is a predicate on ``file_path`` and ``file_name``."""

    def files(self, file_filter: Column) -> DataFrame:
        """Return one row per file: ``file_path``, ``file_name``, ``modified_at`` and ``body``."""

    def rows(self, file_filter: Column, fields: Sequence[str]) -> DataFrame:
        """Return one row per data line: ``file_path``, ``file_name`` and the fields as strings."""


@dataclass(frozen=True)
class PackedArchive:
    """An archive stored as a table of ``file_path``, ``modified_at`` and ``body``."""

    table: DataFrame

    @classmethod
    def of_stocks(
        cls, table: DataFrame, folders: Sequence[str] = STOCK_FOLDERS
    ) -> PackedArchive:
        folder = regexp_extract("file_path", r"(?s)\A(.*)/", 1)
        return cls(table.filter(folder.isin(*folders)))

    @classmethod
    def of_coins(cls, table: DataFrame) -> PackedArchive:
        return cls(table.withColumnRenamed("file_name", "file_path"))

    def files(self, file_filter: Column) -> DataFrame:
        return _with_file_name(self.table).filter(file_filter)

    def rows(self, file_filter: Column, fields: Sequence[str]) -> DataFrame:
        line = explode(_record_lines(col("body"))).alias("line")
        return _parse_csv_lines(
            self.files(file_filter).select("file_path", "file_name", line), fields
        )


@dataclass(frozen=True)
class FolderArchive:
    """An archive stored as folders of files. Missing folders are skipped."""

    spark: SparkSession
    folders: Sequence[str]

    def files(self, file_filter: Column) -> DataFrame:
        columns = ["modificationTime AS modified_at", "string(content) AS body"]
        return self._load(self.spark.read.format("binaryFile"), columns).filter(
            file_filter
        )

    def rows(self, file_filter: Column, fields: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format("csv").schema(_csv_schema(fields))
        reader = reader.options(header=True, columnPruning=False, **_CSV_OPTIONS)
        return self._load(reader, [*fields, _CORRUPT_RECORD_COLUMN]).filter(file_filter)

    def _load(self, reader: DataFrameReader, columns: Sequence[str]) -> DataFrame:
        """Load the existing folders. Paths come from file metadata, so path filters prune files."""
        existing_folders = list(
            filter(HadoopFileSystem(self.spark).exists, self.folders)
        )
        if not existing_folders:
            raise NoInputError(
                f"none of these folders exists: {', '.join(self.folders)}"
            )
        path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path"
        return _with_file_name(
            reader.load(existing_folders).selectExpr(path_expr, *columns)
        )


def read_stock_records(
    archive: Archive, tickers: Iterable[str] | None = None
) -> DataFrame:
    """Read the stock and ETF files as daily bar records, optionally filtered to ``tickers``."""
    file_filter = _build_file_filter(
        archive, _is_stock_file(), _stock_ticker(), tickers
    )
    return _to_stock_bars(archive.rows(file_filter, STOCK_FIELDS))


def read_recent_stock_records(
    archive: Archive,
    max_records: int = DEFAULT_RECORD_BUDGET,
    file_count: int | None = None,
    tickers: Iterable[str] | None = None,
) -> DataFrame:
    """Read up to ``max_records`` records from the most recently modified files, newest first.

    Records are numbered from a running total of per-file line counts, which avoids a global sort
    of the records. If ``tickers`` is given, only their files are ranked.
    """
    file_count = file_count or max(
        MIN_RECENT_FILES, max_records // TYPICAL_FILE_RECORDS
    )
    candidates = archive.files(
        _build_file_filter(archive, _is_stock_file(), _stock_ticker(), tickers)
    )
    listing = candidates.select("file_path", "modified_at")
    ranked = top_n_rows(
        listing, [desc("modified_at"), "file_path"], file_count, "file_rank"
    )
    selected, metrics = materialize_with_metrics(
        ranked, oldest=unix_micros(F.min("modified_at"))
    )

    # The modification time filter is pushed down to the scan, so older files are not opened.
    recent = candidates.filter(
        col("modified_at") >= timestamp_micros(lit(metrics["oldest"]))
    )
    files = recent.join(broadcast_if_small(selected), "file_path").select(
        "file_path", "file_name", "file_rank", _record_lines(col("body")).alias("lines")
    )
    running_total = F.sum("size").over(Window.orderBy("file_rank"))
    offsets = (
        files.select("file_rank", size("lines").alias("size"))
        .limit(file_count)
        .select("file_rank", (running_total - col("size")).alias("earlier"))
        .filter(col("earlier") < max_records)
    )
    lines = (
        files.join(offsets, "file_rank")
        .selectExpr("*", "posexplode(lines) AS (index, line)")
        .withColumn("record_no", expr("earlier + index + 1"))
        .filter(col("record_no") <= max_records)
    )
    return _to_stock_bars(
        _parse_csv_lines(lines, STOCK_FIELDS), "record_no", "file_rank"
    )


def read_coin_rows(archive: Archive, coins: Iterable[str] | None = None) -> DataFrame:
    """Read the coin files, optionally filtered to ``coins``, and add ticker and source columns."""
    ticker = expr("left(file_name, length(file_name) - length('.csv'))")
    file_filter = _build_file_filter(
        archive, col("file_name").rlike(COIN_FILE_PATTERN), ticker, coins
    )

    # The CSV reader returns null for empty and missing fields, but only a missing date is invalid.
    is_date_missing = col(_CORRUPT_RECORD_COLUMN).rlike(
        r'\A(?:(?:"[^"]*+")++|[^,]*+)\z'
    )
    return archive.rows(file_filter, COIN_FIELDS).withColumns(
        {
            "ticker": ticker,
            "source": concat(lit(providers.COIN_ARCHIVE_PREFIX), lower(ticker)),
            "date": when(is_date_missing, None).otherwise(coalesce("date", lit(""))),
        }
    )


def coin_bar_records(rows: DataFrame) -> DataFrame:
    """Convert :func:`read_coin_rows` output to daily bars. The archive has no volume data."""
    return rows.select(*_bar_columns(COIN_BAR), lit(None).cast("long").alias("volume"))


def coin_news_records(rows: DataFrame) -> DataFrame:
    """Explode the article lists from :func:`read_coin_rows` into one news record per headline."""
    headline_prefix = substring("headline", 1, HEADLINE_ID_LENGTH)
    return rows.withColumn(
        "headline", explode(parse_list_literal(col("articles")))
    ).select(
        "source",
        lit(ARCHIVE_NEWS).alias("source_type"),
        external_id("ticker", "date", headline_prefix, "source").alias("external_id"),
        "ticker",
        "date",
        "headline",
        lit(None).cast("string").alias("url"),
        col("source").alias("publisher"),
    )


def _build_file_filter(
    archive: Archive,
    name_filter: Column,
    ticker: Column,
    allowlist: Iterable[str] | None,
) -> Column:
    """Build the predicate for the files to load, raising :class:`NoInputError` if none match."""
    file_filter = (
        name_filter
        if allowlist is None
        else name_filter & ticker.isin(normalize_tickers(allowlist))
    )
    if archive.files(file_filter).isEmpty():
        raise NoInputError("no file of the archive matches")
    return file_filter


def _is_stock_file() -> Column:
    return col("file_name").endswith(STOCK_SUFFIX)


def _stock_ticker() -> Column:
    return upper(substring_index("file_name", ".", 1))


def _to_stock_bars(rows: DataFrame, *lineage_columns: str) -> DataFrame:
    is_etf = substring_index("file_path", "/", -2).startswith(f"{ETF_FOLDER}/")
    volume = truncate_to_long(parse_lenient_double(col("volume")))
    return rows.withColumns(
        {
            "ticker": _stock_ticker(),
            "source": when(is_etf, providers.ETF_ARCHIVE).otherwise(
                providers.STOCK_ARCHIVE
            ),
            "date": coalesce("date", lit("")),
        }
    ).select(*lineage_columns, *_bar_columns(STOCK_BAR), volume.alias("volume"))


def _bar_columns(source_type: str) -> list[Column | str]:
    return [
        "source",
        lit(source_type).alias("source_type"),
        external_id("ticker", "date", "source").alias("external_id"),
        "ticker",
        "date",
        *(parse_lenient_double(col(name)).alias(name) for name in PRICE_FIELDS),
    ]


def _with_file_name(files: DataFrame) -> DataFrame:
    return files.withColumn("file_name", substring_index("file_path", "/", -1))


def _record_lines(body: Column) -> Column:
    """Split a file body into non-empty lines, skipping the header."""
    after_header = get(split(ltrim(body, lit("\r\n")), "\n", 2), 1)
    return array_remove(split(after_header, r"\r?\n|\r\z"), "")


def _csv_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in (*fields, _CORRUPT_RECORD_COLUMN))


def _parse_csv_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = evaluate_once(from_csv("line", _csv_schema(fields), _CSV_OPTIONS))
    return lines.withColumn("line", parsed).select("*", "line.*").drop("line")
