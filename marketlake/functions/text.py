"""Trimming and tokenization for headlines and user input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode letters, digits and underscore; Java's \w matches only ASCII.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return ltrim(text, lit(WHITESPACE_CHARS)) != ""


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return matches(lower(text), f"{WORD_CHAR_PATTERN}+")


def shingle_hashes(tokens: Column, shingle_size: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` tokens.

    Texts shorter than one shingle fall back to unigrams. Pass a precomputed token column, because
    the expression is evaluated once per shingle.
    """
    n_tokens = size(tokens)
    shingles = transform(
        sequence(lit(1), n_tokens - (shingle_size - 1)),
        lambda start: xxhash64(F.slice(tokens, start, shingle_size)),
    )
    unigrams = transform(tokens, lambda token: xxhash64(token))
    return sort_array(
        array_distinct(when(n_tokens >= shingle_size, shingles).otherwise(unigrams))
    )


def clean_ticker(text: Column) -> Column:
    """Normalize a ticker to its stored form: trimmed and uppercase."""
    return upper(strip(text))


def parse_ticker_list(text: Column) -> Column:
    """Parse a comma-separated list into normalized, distinct, non-empty tickers, in input order."""
    return array_distinct(array_remove(transform(split(text, ","), clean_ticker), ""))


def normalize_tickers(tickers: Iterable[str]) -> list[str]:
    """Normalize and deduplicate ticker arguments in the same way as :func:`parse_ticker_list`."""
    return list(
        dict.fromkeys(filter(None, (ticker.strip().upper() for ticker in tickers)))
    )
