"""Parsers for the raw JSON responses from the price pollers: coin candles and intraday charts.

Decoding has two steps. ``parse_*`` returns one row per response and records any error in
``problem``, so a malformed response is reported instead of failing the batch. ``*_records`` then
explodes the parsed data into records. Both steps are stateless and work in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    nullifzero,
    regexp_extract,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    upper,
    when,
)

from marketlake.functions.dates import (
    epoch_to_date,
    to_epoch_seconds,
    epoch_to_iso_string,
)
from marketlake.functions.identity import external_id
from marketlake.functions.parsing import (
    evaluate_once,
    finite_or_null,
    truncate_to_long,
    with_parsed_json,
)
from marketlake.functions.text import clean_ticker
from marketlake.schemas import COIN_BAR, INTRADAY, PRICE_FIELDS
from marketlake.sources import providers

BAR_INTERVALS = ("1m", "2m", "5m", "15m", "30m", "60m", "1h", "1d")

_CANDLE_FIELD_COUNT = 1 + len(PRICE_FIELDS)
_QUOTE_FIELDS = (*PRICE_FIELDS, "volume")

# Read values as strings, since one mistyped value would make Spark drop a whole numeric array.
_QUOTE_SCHEMA = ", ".join(f"{name}: array<string>" for name in _QUOTE_FIELDS)
_CHART_SCHEMA = f"""struct<chart: struct<result: array<struct<
    timestamp: array<string>, indicators: struct<quote: array<struct<{_QUOTE_SCHEMA}>>>
>>>>"""


def parse_candles(payloads: DataFrame) -> DataFrame:
    """Parse each response's ``candles``, stopping at the first without five leading numbers."""
    first_invalid_position = array_position(transform("candles", isnull), True).cast(
        "int"
    )
    # Elements are read as strings. Add a space after each quote so that a JSON string cannot be
    # mistaken for an array.
    body = replace("body", lit('"'), lit('" '))
    return (
        with_parsed_json(payloads, "elements", body, "array<string>")
        .withColumn("candles", evaluate_once(transform("elements", _parse_candle)))
        .withColumn("first_bad", first_invalid_position)
        .selectExpr(
            "payload_id",
            "fetched_at",
            "coin_id",
            "IF(first_bad > 0, slice(candles, 1, first_bad - 1), candles) AS candles",
            "CASE WHEN candles IS NULL THEN 'unreadable' "
            "WHEN first_bad > 0 THEN 'bad_candle' END AS problem",
        )
    )


def candle_records(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one daily bar record per candle.

    Coins missing from the watchlist use their uppercased coin id as the ticker.

    The join runs before the explode. The rebalance hint leaves a plain shuffle on both sides of
    the join, so Spark can split skewed partitions (frequently polled coins) if it cannot broadcast.
    """
    coin_tickers = (
        watchlist.groupBy("coin_id")
        .agg(F.min("ticker").alias("ticker"))
        .hint("rebalance")
    )
    candle_date = epoch_to_date(to_epoch_seconds(col("candle")[0], per_second=1_000))
    return (
        parsed.join(coin_tickers, "coin_id", "left")
        .withColumn("ticker", coalesce("ticker", upper("coin_id")))
        .selectExpr(
            "payload_id",
            "fetched_at",
            "ticker",
            "posexplode(candles) AS (index, candle)",
        )
        .withColumns(
            {"date": candle_date.cast("string"), "source": lit(providers.LIVE_CANDLES)}
        )
        .select(
            *_lineage_columns(),
            "source",
            lit(COIN_BAR).alias("source_type"),
            external_id("ticker", "date", "source").alias("external_id"),
            "ticker",
            "date",
            *(
                col("candle")[i].alias(name)
                for i, name in enumerate(PRICE_FIELDS, start=1)
            ),
            lit(None).cast("long").alias("volume"),
        )
    )


def parse_charts(payloads: DataFrame) -> DataFrame:
    """Parse the bar timestamps (``starts``) and ``quote`` arrays of each response's first result."""
    is_supported = col("bar_interval").isin(*BAR_INTERVALS)
    response = col("answer")
    result = get(response["chart"]["result"], 0)
    failure_reason = (
        when(~is_supported, "unsupported_interval")
        .when(response.isNull(), "unreadable")
        .when(result.isNull(), "no_result")
    )
    return with_parsed_json(
        payloads, "answer", when(is_supported, col("body")), _CHART_SCHEMA
    ).select(
        "payload_id",
        "fetched_at",
        clean_ticker(col("ticker")).alias("ticker"),
        col("bar_interval").alias("interval"),
        result["timestamp"].alias("starts"),
        get(result["indicators"]["quote"], 0).alias("quote"),
        failure_reason.alias("problem"),
    )


def chart_records(parsed: DataFrame) -> DataFrame:
    """Return one intraday record per bar with a timestamp and close. Zero volume becomes null."""
    quote_columns = {
        name: finite_or_null(expr(f"try_cast(get(quote.{name}, index) AS double)"))
        for name in _QUOTE_FIELDS
    }
    return (
        parsed.selectExpr("*", "posexplode(starts) AS (index, start)")
        .withColumns(
            {
                "start": to_epoch_seconds(col("start").try_cast("double")),
                **quote_columns,
            }
        )
        .filter("start IS NOT NULL AND close IS NOT NULL")
        .withColumn("ts", epoch_to_iso_string(col("start")))
        .select(
            *_lineage_columns(),
            concat(lit(providers.INTRADAY_PREFIX), "interval").alias("source"),
            lit(INTRADAY).alias("source_type"),
            external_id("ticker", "ts", "interval").alias("external_id"),
            "ticker",
            substring_index("ts", "T", 1).alias("date"),
            "ts",
            "interval",
            *PRICE_FIELDS,
            nullifzero(truncate_to_long(col("volume"))).alias("volume"),
        )
    )


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that could not be fully parsed, with the failure reason."""
    return parsed.filter("problem IS NOT NULL").select(
        "payload_id", "fetched_at", "problem"
    )


def _parse_candle(element: Column) -> Column:
    """Parse the five leading numbers of a compact JSON array string, or return null."""
    numbers = regexp_extract(
        element, rf"\A\[((?:-?\d[\d.eE+-]*[,\]]){{{_CANDLE_FIELD_COUNT}}})", 1
    )
    values = split(rtrim(numbers, lit(",]")), ",").try_cast("array<double>")
    return when(numbers != "", values)


def _lineage_columns() -> list[Column | str]:
    return ["payload_id", (col("index") + 1).alias("position"), "fetched_at"]
