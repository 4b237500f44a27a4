"""The Bronze and Silver record envelope schema, and the Gold table definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.errors import UnknownTableError

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 8)
RETURN = DecimalType(10, 6)
SCORE = DecimalType(6, 4)

PRICE_FIELDS = ("open", "high", "low", "close")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All record types share this schema; fields that do not apply to a type are null.
ENVELOPE_SCHEMA = struct_of(
    source=TEXT,
    source_type=TEXT,
    external_id=TEXT,
    ticker=TEXT,
    date=TEXT,
    ts=TEXT,
    interval=TEXT,
    **dict.fromkeys(PRICE_FIELDS, DOUBLE),
    volume=LONG,
    headline=TEXT,
    url=TEXT,
    publisher=TEXT,
    ingested_at=TEXT,
)
ENVELOPE_FIELDS = tuple(ENVELOPE_SCHEMA.names)
REQUIRED_FIELDS = ("source", "source_type", "external_id", "date")
SILVER_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, *struct_of(dedup_hash=TEXT, partition_date=DATE)]
)

FEEDS = ("stocks", "crypto_bulk", "crypto_live", "crypto_news", "news_rss", "intraday")

# Values of source_type. Any type other than news or intraday is treated as a daily bar.
STOCK_BAR = "stock_ohlcv"
COIN_BAR = "crypto_ohlcv"
ARCHIVE_NEWS = "crypto_news"
FEED_NEWS = "news"
INTRADAY = "intraday"
NEWS_TYPES = (ARCHIVE_NEWS, FEED_NEWS)


@dataclass(frozen=True)
class GoldTable:
    """A Gold table definition: its schema, constraints and sort order for pagination.

    In ``page_order`` a leading minus means descending. The stored table also has ``updated_at``.
    """

    name: str
    columns: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    page_order: tuple[str, ...] = ("-date", "ticker")

    @property
    def not_null(self) -> tuple[str, ...]:
        return (*self.key, *self.required)

    @property
    def storage_order(self) -> list[str]:
        """The key columns with ticker first, so queries filtered by ticker can skip most files."""
        return sorted(self.key or ("date", "ticker"), key=lambda name: name != "ticker")

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.columns, StructField("updated_at", TIMESTAMP)])


_BAR_COLUMN_TYPES = {**dict.fromkeys(PRICE_FIELDS, PRICE), "volume": LONG}

GOLD_TABLES = {
    table.name: table
    for table in (
        GoldTable(
            "daily_prices",
            struct_of(date=DATE, ticker=TEXT, source=TEXT, **_BAR_COLUMN_TYPES),
            key=("date", "ticker", "source"),
            required=("close",),
        ),
        GoldTable(
            "daily_returns",
            struct_of(date=DATE, ticker=TEXT, return_pct=RETURN),
            key=("date", "ticker"),
            required=("return_pct",),
        ),
        GoldTable(
            "top_movers",
            struct_of(
                date=DATE,
                ticker=TEXT,
                direction=TEXT,
                rank=INT,
                return_pct=RETURN,
                close=PRICE,
            ),
            key=("date", "direction", "rank"),
            required=("ticker", "return_pct"),
            page_order=("-date", "direction", "rank"),
        ),
        GoldTable(
            "rolling_volatility_7d",
            struct_of(
                date=DATE, ticker=TEXT, volatility=DecimalType(12, 8), sample_size=INT
            ),
            key=("date", "ticker"),
            required=(),
        ),
        GoldTable(
            "news_volume_per_coin",
            struct_of(date=DATE, ticker=TEXT, headline_count=INT),
            key=("date", "ticker"),
            required=("headline_count",),
        ),
        GoldTable(
            "news_headlines",
            struct_of(
                date=DATE,
                ticker=TEXT,
                headline=TEXT,
                url=TEXT,
                source=TEXT,
                sentiment=SCORE,
                sentiment_label=TEXT,
            ),
            key=(),
            required=("date", "ticker", "headline"),
        ),
        GoldTable(
            "news_sentiment_daily",
            struct_of(
                date=DATE,
                ticker=TEXT,
                avg_sentiment=SCORE,
                headline_count=INT,
                positive_count=INT,
                negative_count=INT,
                return_pct=DecimalType(12, 6),
            ),
            key=("date", "ticker"),
            required=("headline_count",),
        ),
        GoldTable(
            "intraday_prices",
            struct_of(
                ticker=TEXT, ts=TIMESTAMP, interval=TEXT, date=DATE, **_BAR_COLUMN_TYPES
            ),
            key=("ticker", "ts", "interval"),
            required=("close",),
            page_order=("-ts", "ticker", "interval"),
        ),
        GoldTable(
            "silver_sample",
            struct_of(
                source_type=TEXT,
                source=TEXT,
                external_id=TEXT,
                ticker=TEXT,
                date=DATE,
                **_BAR_COLUMN_TYPES,
                headline=TEXT,
                ingested_at=TEXT,
            ),
            key=(),
            required=("source_type",),
            page_order=("source_type", "-date"),
        ),
    )
}


def get_gold_table(name: str) -> GoldTable:
    """Return the named Gold table definition, or raise :class:`UnknownTableError`."""
    if name not in GOLD_TABLES:
        raise UnknownTableError(f"{name!r} is not one of {', '.join(GOLD_TABLES)}")
    return GOLD_TABLES[name]
