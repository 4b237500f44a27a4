"""Column expressions for record ids, ingest timestamps and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    overlay,
    pmod,
    sha2,
    unix_micros,
    unix_seconds,
)

from marketlake.functions.dates import epoch_to_iso_string


def external_id(*parts: Column | str) -> Column:
    """Build a pipe-delimited natural key, encoding null parts as ``None``."""
    return concat_ws("|", *(coalesce(part, lit("None")) for part in parts))


def record_fingerprint() -> Column:
    """Return a record's SHA-256 deduplication key. A refetched record gets a different key."""
    return sha2(fingerprint_input(), 256)


def fingerprint_input() -> Column:
    """Concatenate a record's source, id and ingest timestamp into a pipe-delimited string."""
    parts = (
        coalesce(name, lit("")) for name in ("source", "external_id", "ingested_at")
    )
    return concat_ws("|", *parts)


def unique_ingest_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as an ISO string that is unique per record within a write.

    Records with the same id and timestamp are treated as duplicates, but a day's candles share an
    id. To keep them distinct, a unique row id is appended after the microseconds. This needs no
    shuffle, and the values still parse and sort as timestamps.
    """
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = concat(
        lit("."),
        lpad(micros.cast("string"), 6, "0"),
        lpad(monotonically_increasing_id().cast("string"), 17, "0"),
    )
    return overlay(epoch_to_iso_string(unix_seconds(timestamp)), fraction, 20, 0)
