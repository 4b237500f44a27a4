"""Detect credentials by regex pattern and Shannon entropy, using only built-in Spark functions.

Regex patterns match secrets with a known format. For the rest, every long run of one character
class is a candidate. A sliding window tracks character counts over the candidate, and the span of
its high-entropy windows is reported unless the candidate matches the allow-list.
All processing is row-local, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    instr,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from marketlake.llm.frames import text_or_empty

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``shortest`` characters.

    The group must end where the match ends. With ``whole_match``, the reported span covers the
    full match, e.g. including the variable name of an assignment.
    """

    kind: str
    regex: str
    group: int = 0
    shortest: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its ``window`` size and entropy ``threshold`` in bits per character."""

    alphabet: str
    window: int
    threshold: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal, upper-case and lower-case keys, then short and long Base64 or mixed-case keys.
# The mean entropy of a random window is 3.6, 3.8, 3.8, 4.0 and 4.2 bits respectively.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=32, threshold=3.2),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, threshold=3.5),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, threshold=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, threshold=3.7
    ),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, threshold=4.0
    ),
)

# Known false positives: single-case words and paths, camelCase names, numbers, UUIDs, placeholders
# and sequential characters.
ALLOW_LIST = (
    "^[A-Z]?[a-z/_-]+$",
    "^[A-Z/_-]+$",
    "^(?!.*[A-Z]{2})[A-Za-z/_-]+$",
    "^[0-9/_+-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i:example|placeholder|changeme|redacted)",
    "(?i:abcdefgh|01234567|12345678)",
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Findings are sorted by start, then by pattern order, with entropy findings last. A pattern's
    matches are leftmost and non-overlapping, and the allow-list never suppresses them. A
    high-entropy span is dropped if another finding contains it. Null and empty texts get an empty
    array, and each row is scanned independently, regardless of its id.
    """
    text = text_or_empty()
    allow_regex = "|".join(allow_list) or "(?!)"
    pattern_spans = _concat_spans(
        [
            _find_pattern_spans(text, pattern, rank)
            for rank, pattern in enumerate(patterns)
        ]
    )
    entropy_spans = _concat_spans(
        [
            _find_high_entropy_spans(text, char_class, allow_regex, len(patterns))
            for char_class in classes
        ]
    )
    kinds = lit([*(pattern.kind for pattern in patterns), ENTROPY_KIND])
    spans = _drop_contained_spans(concat(pattern_spans, entropy_spans), len(patterns))
    secrets = transform(
        sort_array(spans),
        lambda span: struct(
            get(kinds, span.rank).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def _make_span(start: Column, end: Column, rank: int) -> Column:
    return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))


def _concat_spans(span_arrays: Sequence[Column]) -> Column:
    return concat(
        array().cast("array<struct<start: int, rank: int, end: int>>"), *span_arrays
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in lambdas."""
    return get(transform(array(value), body), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers by doubling, in ``O(n log n)``."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(numbers: Column) -> Column:
        exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(exponents, numbers.cast("array<int>"), step)

    return _bind_once(values, scan)


def _drop_contained_spans(spans: Column, rank: int) -> Column:
    """Drop spans of the given rank that are contained in another span."""

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span.rank != rank) | (span.end > zeroifnull(get(max_ends, i - 1)))

        return F.filter(sorted_spans, should_keep)

    keyed_spans = transform(
        spans, lambda span: struct(span.start, -span.end, span.alias("span"))
    )
    return _bind_once(
        sort_array(keyed_spans)["span"],
        lambda sorted_spans: _bind_once(
            _prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: drop_contained(sorted_spans, max_ends),
        ),
    )


def _locate_matches(
    text: Column, regex: str, group: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return each captured ``value`` passing ``predicate``, with match ``length`` and ``end``."""
    pattern = lit(regex)

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        matches = regexp_extract_all(text, pattern, 0)
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _prefix_scan(end_deltas, lambda a, b: a + b)
        located_matches = arrays_zip(values, transform(matches, F.length), ends).cast(
            "array<struct<value: string, length: int, end: int>>"
        )
        filtered_matches = F.filter(
            located_matches, lambda match: predicate(match.value)
        )
        return when(exists(values, predicate), filtered_matches).otherwise(array())

    return _bind_once(regexp_extract_all(text, pattern, group), with_offsets)


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        length = match.length if pattern.whole_match else F.length(match.value)
        return _make_span(match.end - length, match.end, rank)

    matches = _locate_matches(
        text, pattern.regex, pattern.group, lambda v: F.length(v) >= pattern.shortest
    )
    return transform(matches, to_span)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_regex: str, rank: int
) -> Column:
    def to_span(candidate: Column) -> Column:
        start = candidate.end - F.length(candidate.value)
        characters = split(candidate.value, "")
        codes = transform(characters, lambda c: instr(lit(char_class.alphabet), c))
        return _bind_once(
            _bind_once(
                codes,
                lambda bound_codes: _scan_entropy_windows(bound_codes, char_class),
            ),
            lambda state: _make_span(start + state.first, start + state.last, rank),
        )

    regex = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    candidates = _locate_matches(
        text, regex, 0, lambda value: ~value.rlike(allow_regex)
    )
    return F.filter(transform(candidates, to_span), lambda span: span.start.isNotNull())


def _scan_entropy_windows(codes: Column, char_class: CharacterClass) -> Column:
    """Find where the ``first`` high-entropy window starts and the ``last`` ends (null if none).

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``count * log2(count)`` over its characters. Each step updates only two counts and their terms.
    """
    mass_terms = lit(
        [count * math.log2(count or 1) for count in range(char_class.window + 2)]
    )
    max_mass = (
        char_class.window * (math.log2(char_class.window) - char_class.threshold) + 1e-9
    )

    def make_state(counts: Column, mass: Column, first: Column, last: Column) -> Column:
        fields = {"counts": counts, "mass": mass, "first": first, "last": last}
        return struct(*(column.alias(name) for name, column in fields.items()))

    def slide_window(state: Column, end: Column) -> Column:
        incoming = get(codes, end - 1)
        outgoing = get(codes, end - 1 - char_class.window)

        def mass_delta(code: Column, count_delta: int) -> Column:
            count = get(state.counts, code)
            return zeroifnull(
                get(mass_terms, count + count_delta) - get(mass_terms, count)
            )

        def update_count(count: Column, code: Column) -> Column:
            return (
                count
                + (code == incoming).cast("int")
                - code.eqNullSafe(outgoing).cast("int")
            )

        def advance_state(mass: Column) -> Column:
            is_high_entropy = (end >= char_class.window) & (mass <= max_mass)
            first = coalesce(
                state.first, when(is_high_entropy, end - char_class.window)
            )
            last = when(is_high_entropy, end).otherwise(state.last)
            return make_state(transform(state.counts, update_count), mass, first, last)

        delta = when(incoming == outgoing, 0.0).otherwise(
            mass_delta(incoming, 1) + mass_delta(outgoing, -1)
        )
        return _bind_once(state.mass + delta, advance_state)

    null_offset = lit(None).cast("int")
    initial_state = make_state(
        array_repeat(lit(0), len(char_class.alphabet) + 1),
        lit(0.0),
        null_offset,
        null_offset,
    )
    return aggregate(sequence(lit(1), size(codes)), initial_state, slide_window)
