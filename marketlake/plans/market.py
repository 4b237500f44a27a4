"""The nine Gold tables as DataFrames, derived from Silver on demand or read from the warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import DecimalType

from marketlake.errors import NoInputError
from marketlake.functions.text import normalize_tickers
from marketlake.operators import news, prices
from marketlake.operators.records import silver_sample
from marketlake.operators.sentiment import with_sentiment
from marketlake.runtime import materialize
from marketlake.schemas import SCORE, get_gold_table
from marketlake.sources.lookups import default_lexicon
from marketlake.sources.warehouse import Warehouse

# Tables in which each date's rows depend only on that date's records.
SAME_DAY_TABLES = ("daily_prices", "news_volume_per_coin")


class Market(ABC):
    """Common interface to the Gold tables that reports read, whether derived or stored."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a Gold table by name, with prices and returns as doubles."""

    @property
    def prices(self) -> DataFrame:
        return self.table("daily_prices")

    @property
    def returns(self) -> DataFrame:
        return self.table("daily_returns")

    @property
    def recent_returns(self) -> DataFrame:
        return prices.recent_returns(self.returns)

    @property
    def intraday(self) -> DataFrame:
        return self.table("intraday_prices")

    @property
    def news_volume(self) -> DataFrame:
        return self.table("news_volume_per_coin")

    @property
    def headlines(self) -> DataFrame:
        return self.table("news_headlines")

    @property
    def sentiment_daily(self) -> DataFrame:
        return self.table("news_sentiment_daily")


class DerivedMarket(Market):
    """Gold tables derived lazily from Silver. Tables in ``precomputed`` are used as is.

    Passing Silver's materialized ``date_counts`` lets ``silver_sample`` skip most of its scan.
    """

    def __init__(
        self,
        silver: DataFrame,
        lexicon: DataFrame | None = None,
        precomputed: Mapping[str, DataFrame] | None = None,
        date_counts: DataFrame | None = None,
    ) -> None:
        self._silver = silver
        self._lexicon = lexicon
        self._tables = dict(precomputed or {})
        self._derivations = {
            "daily_prices": lambda: prices.daily_prices(silver),
            "daily_returns": lambda: prices.daily_returns(self.prices),
            "top_movers": lambda: prices.top_movers(self.returns),
            "rolling_volatility_7d": lambda: prices.rolling_volatility(self.returns),
            "news_volume_per_coin": lambda: news.news_volume(silver),
            "news_headlines": self._scored_headlines,
            "news_sentiment_daily": lambda: news.sentiment_daily(
                self.headlines, self.returns
            ),
            "intraday_prices": lambda: prices.intraday_prices(silver),
            "silver_sample": lambda: silver_sample(silver, counts=date_counts),
        }

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._derivations[get_gold_table(name).name]()
        return self._tables[name]

    def storing(self, *names: str) -> DerivedMarket:
        """Return a copy with the named tables materialized, for reports that reuse them."""
        materialized = {name: materialize(self.table(name)) for name in names}
        return DerivedMarket(self._silver, self._lexicon, self._tables | materialized)

    def _scored_headlines(self) -> DataFrame:
        """Select the latest headlines, then score sentiment for those only."""
        spark = self._silver.sparkSession
        lexicon = default_lexicon(spark) if self._lexicon is None else self._lexicon
        return with_sentiment(news.get_latest_headlines(self._silver), lexicon)


class StoredMarket(Market):
    """Published Gold tables. The optional ``tickers`` filter is pushed down to every scan."""

    def __init__(
        self, warehouse: Warehouse, tickers: Iterable[str] | None = None
    ) -> None:
        self._warehouse = warehouse
        self._tickers = None if tickers is None else normalize_tickers(tickers)

    def table(self, name: str) -> DataFrame:
        if not self._warehouse.exists(name):
            raise NoInputError(f"the Gold table {name} has not been published yet")
        rows = self._warehouse.read(name).drop("updated_at")
        if self._tickers is not None:
            rows = rows.filter(col("ticker").isin(self._tickers))
        if name == "news_headlines":
            recency_window = Window.partitionBy("ticker").orderBy(*news.recency_order())
            rows = rows.withColumn("recency", row_number().over(recency_window))
        decimal_columns = [
            column.name
            for column in get_gold_table(name).columns
            if isinstance(column.dataType, DecimalType) and column.dataType != SCORE
        ]
        return rows.withColumns(
            {col_name: col(col_name).cast("double") for col_name in decimal_columns}
        )
