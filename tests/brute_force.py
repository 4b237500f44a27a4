"""Slow, single-process statements of what the jobs must produce, for comparison."""

import ast
import csv
import datetime as dt
import io
import itertools
import json
import math
import re
import tokenize
import warnings
from contextlib import suppress
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import UTC, read_records

ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
PRICE_FIELDS = ("open", "high", "low", "close")


def stock_files(data_dir):
    files = read_records(data_dir, "stock_files")
    return [
        f
        for f in files
        if re.fullmatch(r"(Stocks|ETFs)/[^/]*\.us\.txt", f["file_path"])
    ]


def parse_stock_bars(file):
    folder, name = file["file_path"].split("/")
    source = "cryptodatadownload_" + {"Stocks": "stock", "ETFs": "etf"}[folder]
    for date, *prices, volume in _parse_csv_rows(file["body"], 6):
        values = [*map(_parse_number, prices), _to_long(_parse_number(volume))]
        yield _make_daily_bar(
            source, "stock_ohlcv", name.split(".")[0].upper(), date, values
        )


def stocks(data_dir):
    return [
        record for file in stock_files(data_dir) for record in parse_stock_bars(file)
    ]


def coin_bars(data_dir):
    for source, ticker, (_, date, first, last, high, low, _, _) in _read_coin_rows(
        data_dir
    ):
        values = map(_parse_number, (first, high, low, last, None))
        yield _make_daily_bar(source, "crypto_ohlcv", ticker, date, values)


def coin_news(data_dir):
    for source, ticker, (_, date, *_, articles) in _read_coin_rows(data_dir):
        for headline in _parse_headlines(articles or ""):
            yield _make_news_record(
                source, "crypto_news", ticker, date, headline, None, 60
            )


def candles(data_dir):
    watchlist = read_records(data_dir, "watchlist")
    for payload in read_records(data_dir, "candle_payloads"):
        listed = [
            row["ticker"] for row in watchlist if row["coin_id"] == payload["coin_id"]
        ]
        ticker = min(listed, default=payload["coin_id"].upper())
        sound = itertools.takewhile(_is_candle, _parse_json(payload["body"], list))
        for position, candle in enumerate(sound, start=1):
            date = str((EPOCH + dt.timedelta(milliseconds=candle[0])).date())
            record = _make_daily_bar(
                "coingecko", "crypto_ohlcv", ticker, date, [*candle[1:5], None]
            )
            yield {**_get_lineage_fields(payload, position), **record}


def intraday(data_dir):
    for payload in read_records(data_dir, "chart_payloads"):
        size = payload["bar_interval"]
        ticker = payload["ticker"].strip().upper()
        results = _parse_json(payload["body"], dict).get("chart", {}).get("result")
        if not results or size not in "1m 2m 5m 15m 30m 60m 1h 1d".split():
            continue
        quote = results[0]["indicators"]["quote"][0]
        arrays = [
            results[0].get("timestamp"),
            *map(quote.get, (*PRICE_FIELDS, "volume")),
        ]
        slots = itertools.zip_longest(
            *(map(_parse_number, array or ()) for array in arrays)
        )
        for position, (start, *prices, volume) in enumerate(slots, start=1):
            if start is not None and prices[-1] is not None:
                ts = (EPOCH + dt.timedelta(seconds=start)).isoformat()
                values = [*prices, _to_long(volume) or None]
                record = _make_daily_bar(
                    f"yahoo_{size}", "intraday", ticker, ts[:10], values
                )
                own = {
                    "external_id": f"{ticker}|{ts}|{size}",
                    "ts": ts,
                    "interval": size,
                }
                yield {**_get_lineage_fields(payload, position), **record, **own}


def feed_items(data_dir):
    for payload in read_records(data_dir, "feed_payloads"):
        titled = (item for item in _parse_xml_items(payload["body"]) if item[0])
        for position, (title, link, published) in enumerate(titled, start=1):
            date, rule = _parse_item_date(published or "", payload["fetched_at"])
            item = {"title": title, "link": link, "published": published}
            yield {
                **payload,
                **_get_lineage_fields(payload, position),
                **item,
                "date": date,
                "rule": rule,
            }


def mentions(data_dir):
    patterns = {
        row["ticker"]: _compile_mention_pattern(row)
        for row in read_records(data_dir, "watchlist")
    }
    for item in feed_items(data_dir):
        if item["ticker"] is None:
            about = [
                name
                for name, pattern in patterns.items()
                if pattern.search(item["title"])
            ]
        else:
            about = [item["ticker"].strip().upper()]
        yield from ({**item, "ticker": ticker} for ticker in about)


def load_feed_candidates(data_dir):
    """Every news record of every poll, earliest first."""
    order = ("fetched_at", "payload_id", "position")
    for item in sorted(
        mentions(data_dir), key=lambda item: [item[field] for field in order]
    ):
        fields = (item[name] for name in ("ticker", "date", "title", "link"))
        yield {
            **_get_lineage_fields(item, item["position"]),
            **_make_news_record(item["source"], "news", *fields, 80),
        }


def feed_news(data_dir):
    latest_first = reversed(list(load_feed_candidates(data_dir)))
    return list(
        {(row["ingest_date"], row["external_id"]): row for row in latest_first}.values()
    )


LOADERS = {
    "stocks": stocks,
    "crypto_bulk": coin_bars,
    "crypto_news": coin_news,
    "crypto_live": candles,
    "intraday": intraday,
    "news_rss": feed_news,
}


def group_records(records, *key):
    groups = {}
    for record in records:
        groups.setdefault(tuple(record[name] for name in key), []).append(record)
    return groups


def components(links):
    """The sets of nodes that the links connect."""
    group_of = {}
    for a, b in links:
        joined = group_of.get(a, frozenset([a])) | group_of.get(b, frozenset([b]))
        group_of.update(dict.fromkeys(joined, joined))
    return set(group_of.values())


def _make_daily_bar(source, kind, ticker, date, values):
    identity = {
        "source": source,
        "source_type": kind,
        "external_id": f"{ticker}|{date}|{source}",
    }
    numbers = dict(zip((*PRICE_FIELDS, "volume"), values, strict=True))
    return {**identity, "ticker": ticker, "date": date, **numbers}


def _make_news_record(source, kind, ticker, date, headline, url, opening):
    name = f"{ticker}|{date}|{headline[:opening]}|{source}"
    identity = {
        "source": source,
        "source_type": kind,
        "external_id": name,
        "publisher": source,
    }
    return {
        **identity,
        "ticker": ticker,
        "date": date,
        "headline": headline,
        "url": url,
    }


def _get_lineage_fields(payload, position):
    fetched = {
        "fetched_at": payload["fetched_at"],
        "ingest_date": payload["fetched_at"].date(),
    }
    return {"payload_id": payload["payload_id"], "position": position, **fetched}


def _parse_csv_rows(body, width):
    csv.field_size_limit(10**7)
    lines = [line for line in re.split(r"\r?\n", body) if line][1:]
    return [(next(csv.reader([line])) + [None] * width)[:width] for line in lines]


def _read_coin_rows(data_dir):
    for file in read_records(data_dir, "coin_files"):
        stem, _, extension = file["file_name"].rpartition(".")
        if extension == "csv" and len(stem) < 7 and stem.isupper():
            source = f"cryptodatadownload_{stem.lower()}"
            yield from ((source, stem, row) for row in _parse_csv_rows(file["body"], 8))


def _parse_number(text):
    with suppress(TypeError, ValueError):
        return float(text) if math.isfinite(float(text)) else None
    return None


def _to_long(number):
    return int(number) if number is not None and -(2**63) <= number < 2**63 else None


def _parse_headlines(articles):
    with suppress(SyntaxError, tokenize.TokenError), warnings.catch_warnings():
        warnings.simplefilter("ignore")
        tokens = list(tokenize.generate_tokens(io.StringIO(articles).readline))
        shape = "".join(
            "s" if token.type == tokenize.STRING else token.string for token in tokens
        )
        if re.fullmatch(r"\[(s,)*s?\]", shape):
            texts = (
                ast.literal_eval(t.string) for t in tokens if t.type == tokenize.STRING
            )
            return [text.strip() for text in texts if text.strip()]
    return re.findall("'([^']{20,})'", articles)


def _parse_json(body, kind):
    with suppress(TypeError, ValueError):
        if isinstance(value := json.loads(body), kind):
            return value
    return kind()


def _is_candle(element):
    return (
        isinstance(element, list)
        and sum(type(v) in (int, float) for v in element[:5]) == 5
    )


def _parse_xml_items(body):
    try:
        document = minidom.parseString(body or "")
    except ExpatError:
        return []
    if document.doctype and document.doctype.entities.length:
        return []

    def children(parent, name):
        wanted = (parent.namespaceURI, name)
        return [
            node
            for node in parent.childNodes
            if (node.namespaceURI, node.localName) == wanted
        ]

    def text(parent, *names):
        firsts = (node for name in names for node in children(parent, name)[:1])
        texts = (
            "".join(part.data for part in node.childNodes).strip() for node in firsts
        )
        return next(filter(None, texts), None)

    def address(entry):
        return (
            next((link.getAttribute("href") for link in children(entry, "link")), None)
            or None
        )

    return [
        (text(item, "title"), text(item, "link"), text(item, "pubDate", "date"))
        for item in document.getElementsByTagNameNS(None, "item")
    ] or [
        (text(entry, "title"), address(entry), text(entry, "updated", "published"))
        for entry in document.getElementsByTagNameNS(ATOM_NAMESPACE, "entry")
    ]


def _parse_item_date(published, fetched_at):
    with suppress(ValueError):
        numeric = re.sub(r"(?i) (GMT|UTC|Z)$", " +0000", published)
        return (
            str(dt.datetime.strptime(numeric, "%a, %d %b %Y %H:%M:%S %z").date()),
            "rfc822",
        )
    runs = re.findall(r"\d{4}-\d\d-\d\d", published)
    return (runs[0], "iso") if runs else (str(fetched_at.date()), "fetched")


def _compile_mention_pattern(row):
    aliases = "|".join(map(re.escape, filter(None, row["aliases"] or ())))
    ticker = re.escape(row["ticker"])
    starts = {"coin": rf"(?<!\w)(?:{aliases or ticker})", "equity": f"[$(]{ticker}"}
    return re.compile(starts.get(row["kind"], "(?!)") + r"(?!\w)", re.IGNORECASE)
