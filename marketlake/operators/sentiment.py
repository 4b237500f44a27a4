"""Rule-based headline sentiment scoring using a lexicon table.

The rules and their constants are those of Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text", ICWSM 2014. The lexicon has one row for each
lower-case ``term``, with a ``weight`` whose meaning depends on its ``kind``:

* ``valence``: the sentiment of the word itself, from -4 to 4;
* ``booster``: the intensity added to a subsequent word, negative to dampen it;
* ``negator``: the multiplier applied to a subsequent word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    regexp_count,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from marketlake.functions.labels import sentiment_label
from marketlake.functions.text import matches
from marketlake.runtime import broadcast_if_small
from marketlake.schemas import SCORE

TOKEN_PATTERN = r"[\p{L}\p{N}']+"
CONTRAST_WORD = "but"
CAPITALS_EMPHASIS = 0.733
BOOSTER_DECAY_FACTORS = (1.0, 0.95, 0.9)
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
NORMALISATION_ALPHA = 15

_LEXICON_FIELDS = ("term", "kind", "weight")
_LOWER_CASE_PATTERN = r"\p{Ll}"


def with_sentiment(
    rows: DataFrame, lexicon: DataFrame, text: str = "headline"
) -> DataFrame:
    """Add ``sentiment`` (-1 to 1, null for empty text) and ``sentiment_label`` columns.

    ``rows`` must be distinct, because token scores are grouped by all input columns. If the
    lexicon is small enough to broadcast and ``rows`` is already partitioned on some of its
    columns, scoring runs in generated code without a shuffle.
    """
    headline, total = col(text), col("_total")
    exclamations = least(regexp_count(headline, lit("!")), lit(MAX_EXCLAMATIONS))
    score = when(
        headline != "", (total / sqrt(total * total + NORMALISATION_ALPHA)).cast(SCORE)
    )
    return (
        _tokenize_with_context(rows, broadcast_if_small(lexicon), headline)
        .groupBy(*rows.columns)
        .agg(F.round(zeroifnull(F.sum(_adjusted_valence())), 9).alias("_total"))
        .withColumn(
            "_total", total + signum(total) * EXCLAMATION_EMPHASIS * exclamations
        )
        .select(*rows.columns, score.alias("sentiment"))
        .withColumn("sentiment_label", sentiment_label(col("sentiment")))
    )


def _tokenize_with_context(
    rows: DataFrame, lexicon: DataFrame, headline: Column
) -> DataFrame:
    """Return one row per valence token, with lexicon entries for it and the preceding tokens.

    The ``_kind`` and ``_weight`` columns are suffixed with the offset, 0 being the token itself.
    The first token of each text is always retained so that no input row is dropped.
    """

    def join_lexicon(df: DataFrame, offset: int) -> DataFrame:
        entries = lexicon.selectExpr(
            *(f"{name} AS _{name}{offset}" for name in _LEXICON_FIELDS)
        )
        return df.join(
            entries, expr(f"get(_terms, _at - {offset}) = _term{offset}"), "left"
        )

    tokenized = rows.select(
        "*",
        matches(headline, TOKEN_PATTERN).alias("_tokens"),
        headline.rlike(_LOWER_CASE_PATTERN).alias("_calm"),
    )
    tokens = (
        tokenized.selectExpr(
            "*", "split(lower(array_join(_tokens, ' ')), ' ') AS _terms"
        )
        .selectExpr(
            "*", f"array_position(_terms, '{CONTRAST_WORD}') - 1 AS _contrast_at"
        )
        .selectExpr("*", "posexplode_outer(_tokens) AS (_at, _token)")
    )
    valence_tokens = join_lexicon(tokens, 0).filter(
        "_kind0 = 'valence' OR coalesce(_at, 0) = 0"
    )
    return reduce(
        join_lexicon, range(1, len(BOOSTER_DECAY_FACTORS) + 1), valence_tokens
    )


def _adjusted_valence() -> Column:
    """Return a token's valence, adjusted for capitalisation, boosters, negation and contrast."""
    has_caps_emphasis = col("_calm") & ~col("_token").rlike(_LOWER_CASE_PATTERN)
    emphasis = when(has_caps_emphasis, CAPITALS_EMPHASIS).otherwise(0.0)
    negation = lit(1.0)
    for offset, decay in enumerate(BOOSTER_DECAY_FACTORS, start=1):
        emphasis += expr(f"IF(_kind{offset} = 'booster', _weight{offset}, 0)") * decay
        negation *= expr(f"IF(_kind{offset} = 'negator', _weight{offset}, 1)")
    contrast = expr(
        f"CASE WHEN _contrast_at IN (-1, _at) THEN 1D WHEN _at < _contrast_at"
        f" THEN {BEFORE_CONTRAST_WEIGHT} ELSE {AFTER_CONTRAST_WEIGHT} END"
    )
    weight = expr("IF(_kind0 = 'valence', _weight0, NULL)")
    return (weight + signum(weight) * emphasis) * negation * contrast
