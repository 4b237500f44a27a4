"""Attribute headlines to the tickers they mention.

Testing every watchlist alias against every title would require a cross join. Instead, both are
tokenized into words and single non-word characters, and each title's n-grams are equi-joined to
the aliases. The cost scales with the amount of text rather than the size of the watchlist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    lit,
    lower,
    md5,
    size,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from marketlake.functions.parsing import evaluate_once
from marketlake.functions.text import WORD_CHAR_PATTERN, clean_ticker, matches
from marketlake.operators.skew import join_lookup, salted_lookup
from marketlake.runtime import is_broadcastable, materialize

# Many symbols are ordinary words, so an equity matches only directly after one of these prefixes.
EQUITY_PREFIXES = ("$", "(")


def attribute_tickers(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per distinct item and ticker mentioned in its ``title``.

    Items that already have a ``ticker`` come from a ticker-specific feed and keep only that ticker.
    Other items are dropped if they have no mentions. If the watchlist is small enough to broadcast,
    ``items`` is scanned once and shuffled only after matching.
    """
    aliases_df = _build_ticker_aliases(watchlist)
    has_ticker = col("ticker").isNotNull()
    is_mention = expr("symbol IS NOT NULL AND (is_marked OR NOT follows_word)")
    if is_broadcastable(watchlist):
        phrases_df = _explode_candidate_phrases(
            items, when(~has_ticker, col("title")), aliases_df
        )
        matched_df = phrases_df.join(broadcast(aliases_df), "name", "left").filter(
            has_ticker | is_mention
        )
    else:
        # Shuffle phrases with a title hash instead of the title; deduplicate titles across polls.
        untagged_df = items.filter(~has_ticker).withColumn(
            "digest", unhex(md5("title"))
        )
        titles_df = untagged_df.select("digest", "title").distinct()
        phrases_df = (
            _explode_candidate_phrases(titles_df, col("title"), aliases_df)
            .drop("title")
            .dropna()
        )
        alias_matches_df = salted_lookup(
            materialize(phrases_df), aliases_df, ["name"], "digest"
        ).filter(is_mention)
        mentions_df = materialize(
            alias_matches_df.select("digest", "symbol").distinct()
        )
        hashed_df = untagged_df.withColumn("item", xxhash64(*items.columns))
        matched_df = join_lookup(
            hashed_df, mentions_df, ["digest"], "item"
        ).unionByName(items.filter(has_ticker), allowMissingColumns=True)
    ticker = coalesce(clean_ticker(col("ticker")), "symbol")
    return matched_df.withColumn("ticker", ticker).select(items.columns).distinct()


def _explode_candidate_phrases(
    rows: DataFrame, text: Column, aliases_df: DataFrame
) -> DataFrame:
    """Explode each row into its candidate alias phrases, or a single null ``name`` if it has none.

    A candidate must match an alias's token count and prefix (any word, or a specific non-word
    character). Few such combinations exist, so spaces and most punctuation never start a phrase.
    """
    prefix_lengths = aliases_df.groupBy("opening").agg(
        collect_set("piece_count")
    ).collect() or [("", [1])]
    lengths_map = create_map(*(lit(value) for row in prefix_lengths for value in row))

    def build_phrases_at(token: Column, start: Column) -> Column:
        def ends_at_boundary(length: Column) -> Column:
            return (start + length <= size("pieces")) & ~_is_word(start + length)

        def build_phrase(length: Column) -> Column:
            name = array_join(F.slice("pieces", start + 1, length), "")
            return struct(name.alias("name"), _is_word(start - 1).alias("follows_word"))

        return transform(
            F.filter(
                try_element_at(lengths_map, _phrase_prefix(token)), ends_at_boundary
            ),
            build_phrase,
        )

    phrases = flatten(array_compact(transform("pieces", build_phrases_at)))
    tokenized_df = rows.withColumn("pieces", evaluate_once(_pieces(lower(text))))
    return tokenized_df.select(*rows.columns, inline_outer(phrases))


def _build_ticker_aliases(watchlist: DataFrame) -> DataFrame:
    """Return every lowercase alias that counts as a mention of a ``symbol``."""
    aliases = F.filter("aliases", lambda alias: alias != "")
    coin_aliases = when(size(aliases) > 0, aliases).otherwise(array("ticker"))
    equity_aliases = array(
        *(concat(lit(prefix), "ticker") for prefix in EQUITY_PREFIXES)
    )
    is_equity = col("kind") == "equity"
    ticker_aliases = when(col("kind") == "coin", coin_aliases).when(
        is_equity, equity_aliases
    )
    tokens = _pieces(col("name"))
    return (
        watchlist.select(
            col("ticker").alias("symbol"),
            is_equity.alias("is_marked"),
            explode(ticker_aliases).alias("name"),
        )
        .withColumn("name", lower("name"))
        .withColumns(
            {"opening": _phrase_prefix(get(tokens, 0)), "piece_count": size(tokens)}
        )
    )


def _pieces(text: Column) -> Column:
    return matches(text, f"(?s){WORD_CHAR_PATTERN}+|.")


def _phrase_prefix(token: Column) -> Column:
    return when(token.rlike(WORD_CHAR_PATTERN), "").otherwise(coalesce(token, lit("")))


def _is_word(index: Column) -> Column:
    return coalesce(get("pieces", index), lit("")).rlike(WORD_CHAR_PATTERN)
