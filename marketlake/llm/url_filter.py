"""Allowing and blocking URLs by rules on host and path, with built-in functions and no join.

A URL can only fit the rules that are spelled as one of its host's suffixes followed by one of its
path's prefixes. These spellings over the whole corpus are the universe of a Bloom filter cascade,
which then tells exactly, row by row, which of them are rules.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from marketlake.llm.bloom_cascade import BloomCascade
from marketlake.llm.frames import text_or_empty
from marketlake.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# A cascade takes under 8 bytes for each rule, even over a trillion keys.
RULES_PER_CASCADE = 1_000_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = "struct<length: int, blocks: boolean, key: string>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z in lower case, and
    the path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, a ``path`` that is empty or begins with a slash, and a ``verdict``. A
    rule fits its host and all subdomains where the URL's path starts with its own. The longest rule
    wins, and of equally long ones a blocking one. With no fitting rule, ``rule`` is null and the
    verdict is ``default``. Rules without a host or a known verdict are ignored, and a null path is
    empty. Every row is judged by itself, so repeated rows stay repeated.

    A list of more than ``rules_per_cascade`` rules is applied in several passes, which bounds what
    a task has to hold.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, part)
        for part in (1, 2)
    )
    judged = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            "rule": lit(None).cast(_RULE_MATCH_TYPE),
        }
    )
    listed = materialize(_normalize_rules(rules))
    passes = math.ceil(listed.count() / rules_per_cascade)
    for number in range(passes):
        share = listed.filter(pmod(xxhash64("key"), lit(passes)) == number)
        judged = _with_best_rule(materialize(judged) if number else judged, share)
    verdict = when(col("rule.blocks"), BLOCK).when(~col("rule.blocks"), ALLOW)
    return judged.withColumns(
        {"rule": col("rule.key"), "verdict": verdict.otherwise(default)}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = text_or_empty("path")
    return rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(_ascii_lower(col("host")), path).alias("key"),
        size(split("host", r"\.")).alias("labels"),
        length(path).alias("path_length"),
        (col("verdict") == BLOCK).alias("blocks"),
    )


def _with_best_rule(judged: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace every row's ``rule`` by a better fit from ``rules``, if there is one."""
    label_counts, path_lengths = rules.agg(
        sort_array(collect_set("labels")), sort_array(collect_set("path_length"))
    ).first()
    suffixes = array(
        *(substring_index("host", ".", -labels) for labels in label_counts)
    )
    prefixes = array_distinct(transform(lit(path_lengths), lambda n: left("path", n)))
    keys = flatten(
        transform(
            suffixes, lambda host: transform(prefixes, lambda path: concat(host, path))
        )
    )
    is_rule = BloomCascade.of(rules, judged.select(explode(keys).alias("key")))
    blocks = BloomCascade.of(rules.filter("blocks"), rules)
    fits = transform(
        F.filter(keys, is_rule.contains),
        lambda key: struct(length(key), blocks.contains(key), key).cast(
            _RULE_MATCH_TYPE
        ),
    )
    return judged.withColumn("rule", greatest("rule", array_max(fits)))
