"""Parsers for raw RSS and Atom responses.

Spark's XML functions fail on malformed documents or ignore namespaces and depth, so each body is
parsed with the standard library in an Arrow UDF. All later steps use native Spark functions.
"""

from __future__ import annotations

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, lit, substring, when

from marketlake.functions.dates import parse_publication_date
from marketlake.functions.identity import external_id
from marketlake.operators.attribution import attribute_tickers
from marketlake.runtime import limit_arrow_batches, register_module_by_value
from marketlake.schemas import FEED_NEWS

register_module_by_value(__name__)

HEADLINE_ID_LENGTH = 80
PARSE_BATCH_SIZE = 100

_ATOM_NAMESPACE = "{http://www.w3.org/2005/Atom}"
_ITEM_FIELDS = ("title", "link", "published")

FeedItem = tuple[str | None, str | None, str | None]


def parse_feeds(payloads: DataFrame) -> DataFrame:
    """Parse each response into ``items``, dropping untitled ones; set ``problem`` on failure."""
    item_type = ", ".join(f"{name}: string" for name in _ITEM_FIELDS)
    limit_arrow_batches(payloads.sparkSession)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    parse_udf = arrow_udf(
        _read_bodies, f"array<struct<{item_type}>>"
    ).asNondeterministic()
    return payloads.select(
        "payload_id", "fetched_at", "source", "ticker", parse_udf("body").alias("items")
    ).withColumn("problem", when(isnull("items"), "unreadable"))


def explode_feed_items(parsed: DataFrame) -> DataFrame:
    """Return one row per feed item, with its 1-based ``position`` and publication ``date``."""
    response_columns = ["payload_id", "fetched_at", "source", "ticker"]
    return (
        parsed.selectExpr(*response_columns, "posexplode(items) AS (index, item)")
        .withColumn(
            "day", parse_publication_date(col("item.published"), col("fetched_at"))
        )
        .selectExpr(*response_columns, "index + 1 AS position", "item.*", "day.*")
    )


def build_feed_records(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build one news record per item and matched ticker, without deduplicating across polls."""
    headline_prefix = substring("title", 1, HEADLINE_ID_LENGTH)
    return attribute_tickers(explode_feed_items(parsed), watchlist).select(
        "payload_id",
        "position",
        "fetched_at",
        "source",
        lit(FEED_NEWS).alias("source_type"),
        external_id("ticker", "date", headline_prefix, "source").alias("external_id"),
        "ticker",
        "date",
        col("title").alias("headline"),
        col("link").alias("url"),
        col("source").alias("publisher"),
    )


def _read_bodies(bodies: pa.Array) -> pa.Array:
    """Parse bodies in small batches, as Python objects use several times the raw text's memory."""
    result_type = pa.list_(pa.struct([(name, pa.string()) for name in _ITEM_FIELDS]))
    chunks = [pa.array([], result_type)]
    for start in range(0, len(bodies), PARSE_BATCH_SIZE):
        batch = bodies.slice(start, PARSE_BATCH_SIZE)
        chunks.append(
            pa.array(
                [_parse_feed_body(body.as_py() or "") for body in batch], result_type
            )
        )
    return pa.concat_arrays(chunks)


def _parse_feed_body(body: str) -> list[FeedItem] | None:
    try:
        if "<!ENTITY" in body:
            _reject_xml_entities(body)
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, expat.ExpatError, ValueError):
        return None
    items = [_parse_rss_item(item) for item in root.iter("item")]
    items = items or [
        _parse_atom_entry(entry) for entry in root.iter(f"{_ATOM_NAMESPACE}entry")
    ]
    return [item for item in items if item[0]]


def _reject_xml_entities(body: str) -> None:
    """Raise ``ValueError`` on the first entity declaration to prevent XML entity expansion."""

    def reject_entity(name: str, *_: object) -> None:
        raise ValueError(f"the document declares the entity {name}")

    parser = expat.ParserCreate()
    parser.EntityDeclHandler = reject_entity
    parser.Parse(body, True)


def _parse_rss_item(item: ElementTree.Element) -> FeedItem:
    return (
        _text(item, "title"),
        _text(item, "link"),
        _text(item, "pubDate") or _text(item, "date"),
    )


def _parse_atom_entry(entry: ElementTree.Element) -> FeedItem:
    link = entry.find(f"{_ATOM_NAMESPACE}link")
    url = None if link is None else link.get("href") or None
    published = _text(entry, f"{_ATOM_NAMESPACE}updated") or _text(
        entry, f"{_ATOM_NAMESPACE}published"
    )
    return _text(entry, f"{_ATOM_NAMESPACE}title"), url, published


def _text(parent: ElementTree.Element, tag: str) -> str | None:
    return parent.findtext(tag, "").strip() or None
