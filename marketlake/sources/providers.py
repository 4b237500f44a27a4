"""Data provider identifiers for the ``source`` column. Stored ids and reports depend on them."""

STOCK_ARCHIVE = "cryptodatadownload_stock"
ETF_ARCHIVE = "cryptodatadownload_etf"
COIN_ARCHIVE_PREFIX = "cryptodatadownload_"
LIVE_CANDLES = "coingecko"
INTRADAY_PREFIX = "yahoo_"
