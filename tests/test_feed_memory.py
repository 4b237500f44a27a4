"""Tests that feed parsing uses bounded Python memory for any number of responses per task."""

import tracemalloc

import pyarrow as pa

from marketlake.runtime import MAX_ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY
from marketlake.sources import feeds
from tests.support import make_input_table, rows

# Synthetic RSS feed.
LONG_TITLE = "word " * 400 + "end"
RSS_BODY = f"<rss><item><title>{LONG_TITLE}</title></item></rss>"


def test_batch_is_not_fully_materialized_as_python_objects():
    bodies = pa.array([RSS_BODY] * 3_001 + [None])
    tracemalloc.start()
    try:
        items = feeds._read_bodies(bodies)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_item = {"title": LONG_TITLE, "link": None, "published": None}
    assert items.to_pylist() == [[expected_item]] * 3_001 + [None]
    assert peak_bytes < bodies.nbytes / 4


def test_parse_feeds_limits_arrow_batch_size(spark, monkeypatch):
    def report_batch_bytes(bodies: pa.Array) -> pa.Array:
        item = {"title": str(bodies.nbytes), "link": "", "published": ""}
        return pa.array([[item]] * len(bodies))

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(feeds, "_read_bodies", report_batch_bytes)
    payloads_df = make_input_table(
        spark, "feed_payloads", [{"body": RSS_BODY}] * 6_000
    ).coalesce(1)
    batch_sizes = rows(feeds.parse_feeds(payloads_df).selectExpr("int(items[0].title)"))
    assert len(batch_sizes) == 6_000 and batch_sizes[-1][0] < 2 * MAX_ARROW_BATCH_BYTES
