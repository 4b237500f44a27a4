"""Lenient parsers for numbers, JSON and list literals. Invalid input yields null, not an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    explode_outer,
    from_json,
    instr,
    json_array_length,
    json_object_keys,
    length,
    lit,
    lpad,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from marketlake.functions.text import matches, strip

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_CORRUPT_RECORD_COLUMN = "flawed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Possessive quantifiers keep matching linear-time and avoid recursion on very long lists.
_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL_PATTERN = (
    rf"(?s)\A\s*+\[\s*+(?:{_QUOTED_STRING_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
)
_LONG_SINGLE_QUOTED_PATTERN = r"'([^']{20,})'"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_CODE_POINT_PATTERN = r"\\x\p{XDigit}{2}|\\u\p{XDigit}{4}|\\U\p{XDigit}{8}"
_SHORT_ESCAPES = {
    r"\\": "\\",
    r"\'": "'",
    r"\"": '"',
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_lenient_double(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding whitespace."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return when(number < 2.0**63, number.try_cast("long"))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream steps reuse its result.

    The optimizer inlines a plain projection into downstream filters and lambdas, which would
    parse the same document several times. A generator acts as an optimization barrier.
    """
    return explode_outer(array(expr))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, yielding null unless it is exactly one JSON value.

    Fields with a type mismatch become null, while syntax errors and trailing text invalidate the
    whole value. ``from_json`` marks the first two as corrupt and ignores the third, so a sentinel
    field is appended to detect trailing text, and the few corrupt records get a second,
    syntax-only check.
    """
    wrapped_json = concat(lit('{"value":'), text, lit(',"reached_end":true}'))
    fields = f"value {schema}, reached_end boolean, {_CORRUPT_RECORD_COLUMN} string"
    document = col(output_col)
    is_well_formed = (
        document[_CORRUPT_RECORD_COLUMN].isNull()
        | json_object_keys(document[_CORRUPT_RECORD_COLUMN]).isNotNull()
    )
    value = when(
        document["reached_end"] & is_well_formed & _is_single_json_value(text),
        document["value"],
    )
    parsed_df = df.withColumn(
        output_col, evaluate_once(from_json(wrapped_json, fields, _STRICT_JSON_OPTIONS))
    )
    return parsed_df.withColumn(output_col, evaluate_once(value))


def parse_list_literal(text: Column) -> Column:
    """Parse a list literal such as ``['one', "it's two",]`` into trimmed, non-empty strings.

    For malformed input, such as a truncated list, fall back to extracting single-quoted
    substrings of at least 20 characters verbatim.
    """
    items = transform(
        matches(text, f"(?s){_QUOTED_STRING_PATTERN}"),
        lambda item: strip(_unescape(substring(item, 2, length(item) - 2))),
    )
    return when(text.rlike(_LIST_LITERAL_PATTERN), array_remove(items, "")).otherwise(
        matches(text, _LONG_SINGLE_QUOTED_PATTERN, 1)
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that text which parses as an object field's value has no trailing fields.

    Trailing fields would be invalid inside an array. Flat objects, such as records, skip this
    extra parse.
    """
    is_flat_object = text.startswith("{") & (instr(text, "}") == length(text))
    return is_flat_object | (json_array_length(concat(lit("["), text, lit("]"))) == 1)


def _unescape(text: Column) -> Column:
    pieces = matches(
        text, rf"(?s)[^\\]++|{_SURROGATE_PAIR_PATTERN}|{_CODE_POINT_PATTERN}|\\."
    )
    decoded = array_join(transform(pieces, _decode_escape), "")
    return when(text.contains("\\"), decoded).otherwise(text)


def _decode_escape(piece: Column) -> Column:
    """Decode one escape sequence, leaving plain text and unknown escapes unchanged."""
    escape_map = create_map(
        *(lit(part) for pair in _SHORT_ESCAPES.items() for part in pair)
    )
    hex_digits = lpad(translate(piece, r"\xuU", ""), 8, "0")
    is_valid_char = hex_digits.rlike(r"(?i)\A(?!0000d[89a-f])00(?:0.|10)")
    return (
        when(~piece.startswith("\\"), piece)
        .when(length(piece) == 2, coalesce(try_element_at(escape_map, piece), piece))
        .when(
            piece.rlike(_SURROGATE_PAIR_PATTERN), decode(unhex(hex_digits), "UTF-16BE")
        )
        .when(
            is_valid_char, decode(unhex(concat(lit("0000FEFF"), hex_digits)), "UTF-32")
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
