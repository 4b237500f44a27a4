"""Small default watchlist and sentiment lexicon, for runs that do not supply their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.runtime import create_local_dataframe
from marketlake.sources.dataset import TABLE_SCHEMAS

# Widely traded coins: ticker -> (candle provider id or None if not polled, headline aliases).
DEFAULT_COINS = {
    "ADA": ("cardano", ["cardano", "ada"]),
    "AVAX": ("avalanche-2", ["avalanche", "avax"]),
    "BTC": ("bitcoin", ["bitcoin", "btc"]),
    "DOGE": (None, ["dogecoin", "doge"]),
    "ETH": ("ethereum", ["ethereum", "ether", "eth"]),
    "LTC": ("litecoin", ["litecoin", "ltc"]),
    "MATIC": (None, ["polygon", "matic"]),
    "SHIB": (None, ["shiba"]),
    "SOL": ("solana", ["solana", "sol"]),
    "UNI": (None, ["uniswap"]),
}

# A starter lexicon of market terms, keyed by term type and weight.
LEXICON_TERMS = {
    (
        "valence",
        2.8,
    ): "boom booms breakthrough excellent soar soared soars surge surged surges "
    "thrive thrives triumph",
    (
        "valence",
        1.9,
    ): "approval approved beat beats bullish gain gained gains growth jump jumped "
    "jumps optimism optimistic profit profitable profits rallied rallies rally strong success "
    "upbeat upgrade upgraded win wins",
    (
        "valence",
        1.1,
    ): "advance advances climb climbed climbs confidence improve improved improves "
    "rebound rebounds recover recovers recovery relief resilient rise rises rose stable support",
    (
        "valence",
        -1.1,
    ): "concern concerns decline declined declines delay delayed dip dips doubt "
    "risk risky slip slips slowdown uncertain uncertainty volatile",
    (
        "valence",
        -1.9,
    ): "ban banned bearish downgrade downgraded drop dropped drops fall falls fear "
    "fears fell lawsuit layoffs loss losses miss missed misses probe selloff slump slumps tumble "
    "tumbles warning warns weak",
    (
        "valence",
        -2.8,
    ): "bankrupt bankruptcy collapse collapsed collapses crash crashed crashes "
    "crisis default fraud hack hacked panic plunge plunged plunges scam",
    (
        "booster",
        0.293,
    ): "deeply extremely hugely massively sharply significantly strongly very",
    ("booster", -0.293): "barely marginally mildly modestly partly slightly somewhat",
    (
        "negator",
        -0.74,
    ): "can't cannot didn't doesn't hardly isn't never no not without won't",
}


def default_watchlist(spark: SparkSession) -> DataFrame:
    rows = [
        (ticker, "coin", coin_id, aliases)
        for ticker, (coin_id, aliases) in DEFAULT_COINS.items()
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["watchlist"])


def default_lexicon(spark: SparkSession) -> DataFrame:
    rows = [
        (term, kind, weight)
        for (kind, weight), terms in LEXICON_TERMS.items()
        for term in terms.split()
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["sentiment_lexicon"])
