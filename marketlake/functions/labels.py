"""Categorical labels used in reports and charts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

TONES = ("positive", "neutral", "negative")
TONE_THRESHOLD = Decimal("0.15")


def sentiment_label(score: Column, threshold: Decimal = TONE_THRESHOLD) -> Column:
    """Map a score to a sentiment label. Nulls and scores exactly at the threshold are neutral."""
    return (
        when(score > lit(threshold), "positive")
        .when(score < lit(-threshold), "negative")
        .otherwise("neutral")
    )


def asset_kind(source: Column) -> Column:
    """Classify an asset as ETF, Stock or Crypto by the suffix of its price source."""
    return (
        when(source.endswith("_etf"), "ETF")
        .when(source.endswith("_stock"), "Stock")
        .otherwise("Crypto")
    )


def bar_direction(open_price: Column, close_price: Column) -> Column:
    """Return ``up`` if a bar closes at or above its open, otherwise ``down``."""
    return when(close_price >= open_price, "up").otherwise("down")


def correlation_strength(correlation: Column) -> Column:
    """Classify a correlation as none, weak or moderate by its absolute value."""
    magnitude = F.abs(correlation)
    return (
        when(magnitude < 0.1, "none")
        .when(magnitude < 0.3, "weak")
        .otherwise("moderate")
    )
