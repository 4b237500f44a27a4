"""Date and time helpers, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    timestamp_add,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"

# Inclusive bounds for years 1 to 9999, the range that YYYY-MM-DD can represent.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Matches e.g. "Tue, 5 Mar 2024 23:00:00 -0500"; group 1 captures the date.
_RFC_822_PATTERN = (
    r"(?i)\A(?:mon|tue|wed|thu|fri|sat|sun),\s+(\d\d?\s+[a-z]{3}\s+(?!0000)\d{4})"
    r"\s+(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\s+(?:[+-](?:[01]\d|2[0-3])[0-5]\d|GMT|UTC|Z)\z"
)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly YYYY-MM-DD format; return null otherwise."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid ISO timestamp with second precision and an offset; return null otherwise."""
    return when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ltz")
    )


def to_epoch_seconds(value: Column, per_second: int = 1) -> Column:
    """Convert an epoch value in any unit to whole seconds, or null outside years 1 to 9999."""
    seconds = value / per_second
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), floor(seconds))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_to_iso_string(seconds: Column) -> Column:
    """Format whole epoch seconds as YYYY-MM-DDTHH:MM:SS+00:00."""
    timestamp = timestamp_add(
        "SECOND", seconds, expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    return concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_date(unix_seconds(timestamp))


def date_to_epoch_seconds(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def parse_publication_date(published: Column, fetched_at: Column) -> Column:
    """Return a struct of a feed item's ``date`` string and the parsing ``rule`` that matched.

    The published date is used without time zone conversion. RFC 822 is tried first, then any
    YYYY-MM-DD substring, with the UTC fetch date as the fallback.
    """
    date_text = regexp_replace(
        regexp_extract(published, _RFC_822_PATTERN, 1), r"\s+", " "
    )
    rfc_822_date = when(
        date_text != "", try_to_date(date_text, "d MMM yyyy").cast("string")
    )
    iso_date = regexp_substr(published, lit(r"\d{4}-\d\d-\d\d"))

    def tag_with_rule(date: Column, rule: str) -> Column:
        return when(
            date.isNotNull(), struct(date.alias("date"), lit(rule).alias("rule"))
        )

    return coalesce(
        tag_with_rule(rfc_822_date, "rfc822"),
        tag_with_rule(iso_date, "iso"),
        tag_with_rule(to_utc_date(fetched_at).cast("string"), "fetched"),
    )


def parse_date_arg(value: dt.date | str | None) -> dt.date | None:
    """Parse a user-supplied date; return None if it is missing or not a valid YYYY-MM-DD date."""
    if value is None or isinstance(value, dt.date):
        return value
    try:
        return (
            dt.date.fromisoformat(value)
            if re.fullmatch(_ISO_DATE_PATTERN, value)
            else None
        )
    except ValueError:
        return None


def in_date_range(
    date: Column, start: dt.date | str | None, end: dt.date | str | None
) -> Column:
    """Check whether ``date`` is in an inclusive range, ignoring missing or malformed bounds."""
    condition = lit(True)
    if start_date := parse_date_arg(start):
        condition &= date >= start_date
    if end_date := parse_date_arg(end):
        condition &= date <= end_date
    return condition
