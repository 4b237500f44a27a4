"""A small test dataset in which nearly every row is an edge case.

All tickers, headlines, URLs and deliberately malformed documents are synthetic.
"""

import datetime as dt
import json
import random

import pyarrow.parquet as pq

from tests.support import DAY, NOON, make_arrow_table, make_bar, story

FIRST_DAY = dt.date(2025, 6, 16)
NAN, INFINITY = float("nan"), float("inf")

LEXICON = [
    ("gains", "valence", 2.0),
    ("falls", "valence", -1.5),
    ("échec", "valence", -3.1),
    ("flat", "valence", 0.0),
    ("404", "valence", -1.0),
    ("very", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("not", "negator", -0.74),
    ("isn't", "negator", -0.74),
]
WATCHLIST = [
    ("SUN", "coin", "sunna", ["sunna", "sun"]),
    ("SUNC", "coin", "sunna", ["sunna cash", "sunna-c"]),
    ("ECU", "coin", None, ["écu", ""]),
    ("BARE", "coin", "bare", None),
    ("NONE", "coin", None, [""]),
    ("PLUS", "coin", None, ["+one+", None]),
    ("ABC", "equity", None, None),
    ("ABC-B", "equity", None, ["ignored"]),
    ("BOND", "bond", None, ["bond"]),
]
WORDS = "gains GAINS falls Échec flat 404 very slightly not isn't but BUT after the d'or x_y !"
LONG_STORY = " ".join(f"word{index}" for index in range(30))


def write_edge_case_dataset(output_dir):
    rng = random.Random(7)
    tables = {
        "silver_records": [
            *_make_daily_bars(rng),
            *_make_intraday_bars(),
            *_make_news_records(rng),
        ],
        "bronze_lines": _make_bronze_lines(),
        "stock_files": _make_file_records("file_path", STOCK_FILES),
        "coin_files": _make_file_records("file_name", COIN_FILES),
        "candle_payloads": _make_responses(("coin_id", "body"), CANDLES),
        "chart_payloads": _make_responses(("ticker", "bar_interval", "body"), CHARTS),
        "feed_payloads": _make_responses(("source", "ticker", "body"), FEEDS),
        "watchlist": _to_dicts(("ticker", "kind", "coin_id", "aliases"), WATCHLIST),
        "sentiment_lexicon": _to_dicts(("term", "kind", "weight"), LEXICON),
        "sentiment_model": [],
        "labelled_headlines": _labels(),
        "compare_requests": _make_requests(),
        "metric_samples": _make_metric_samples(),
    }
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    return str(output_dir)


def _to_dicts(fields, records):
    return [dict(zip(fields, record, strict=True)) for record in records]


def _days_ago(days):
    return DAY - dt.timedelta(days)


def _make_daily_bars(rng):
    market_returns = [rng.gauss(0, 0.02) for _ in range(1_100)]
    series = [
        ("AD", "vault_stock", range(1_100), 1),
        ("AD", "feed_a", range(0, 60, 2), 1),
        ("AD", "feed_z", range(-3, 5), 1),
        ("BD", "vault_etf", range(100), 1),
        ("CD", "vault_coin", range(40, 200), -1),
        ("ÉD", "vaultXstock", range(20, 70), 1),
        ("OLD", "vault_stock", range(700, 800), 1),
        ("FLAT", "vault_stock", range(50), 0),
        ("TIE", "feed_b", range(3), 1),
        ("TIE", "feed_a", range(2, 5), -1),
        ("ONE", "vault_stock", range(1), 1),
        ("TWO", "vault_stock", range(2), 1),
        ("", "", range(4), 1),
    ]
    for ticker, source, day_offsets, beta in series:
        close = 100.0
        for offset in reversed(day_offsets):
            close = round(
                close * (1 + beta * (market_returns[offset] + rng.gauss(0, 0.004))), 4
            )
            metadata = {"ingested_at": rng.choice([None, "1", "2"])}
            prices = {
                "open": rng.choice([None, close, 99.0]),
                "high": close + 1,
                "low": 1.0,
            }
            partition_date = rng.choice([FIRST_DAY, DAY])
            volume = rng.choice([None, 0, 5_000_000_000])
            record = make_bar(
                ticker,
                _days_ago(offset),
                close,
                source,
                volume=volume,
                **metadata,
                **prices,
            )
            yield from [{**record, "partition_date": partition_date}] * rng.choice(
                [1, 1, 1, 2]
            )

    closes = [
        1.0,
        0.0,
        0.0,
        2.0,
        -2.0,
        1e-6,
        5.0,
        99_999_999_999.0,
        0.123456785,
        5.0,
        5.0,
        5.0,
    ]
    yield from (
        make_bar("WILD", _days_ago(offset), close)
        for offset, close in enumerate(closes)
    )
    yield make_bar(
        "WILD",
        _days_ago(3),
        2.5,
        open=NAN,
        high=INFINITY,
        low=-INFINITY,
        ingested_at="9",
    )
    yield from (
        make_bar("WILD", _days_ago(20), close) for close in (NAN, INFINITY, None)
    )
    yield make_bar(None, DAY, 1.0)
    yield make_bar("AD", _days_ago(1), 1.0, "index", source_type="index_ohlcv")
    malformed_dates = [
        "",
        "2025-6-3",
        "2025-02-30",
        "0000-01-01",
        " 2025-06-03",
        "2025-06-03T00:00",
        "x",
    ]
    yield from (
        make_bar("AD", date, 1.0) for date in [*malformed_dates, "2025-06-03\n"]
    )


def _make_intraday_bars():
    def build_intraday_record(ticker, ts, interval, close=1.0, date=DAY, **fields):
        intraday_fields = {"source_type": "intraday", "ts": ts, "interval": interval}
        return make_bar(ticker, date, close, "chart", **intraday_fields, **fields)

    for offset in range(5_010):
        yield build_intraday_record(
            "AD",
            (NOON - dt.timedelta(minutes=offset)).isoformat(),
            "1m",
            1.0 + offset % 7,
        )
    for offset in range(0, 400, 5):
        yield build_intraday_record(
            "AD",
            (NOON - dt.timedelta(days=offset)).isoformat(),
            "1h",
            float(offset % 30),
        )
    yield build_intraday_record("BD", "2025-06-30T10:00:00Z", "5m", volume=3, low=0.5)
    yield build_intraday_record(
        "BD", "2025-06-30T12:00:00+02:00", "5m", 2.0, date="bad", volume=4, high=1e11
    )
    yield build_intraday_record("BD", "2025-03-09T02:30:00-00:00", "15m", date="bad")
    yield from (
        build_intraday_record("BD", f"2025-06-30T0{hour}:00:00Z", "60m")
        for hour in range(3)
    )
    yield from (
        build_intraday_record("CD", f"2025-06-2{day}T00:00:00Z", "1d")
        for day in range(3)
    )
    for ts in (
        None,
        "",
        "2025-06-30T10:00:00",
        "2025-06-30 10:00:00Z",
        "2025-06-30T24:00:00Z",
    ):
        yield build_intraday_record("BD", ts, "5m")
    yield build_intraday_record(None, "2025-06-30T10:00:00Z", "5m")
    yield build_intraday_record("BD", "2025-06-30T10:00:00Z", None)


def _make_news_records(rng):
    def generate_headline():
        return " ".join(rng.choices(WORDS.split(), k=rng.randint(1, 9)))

    coverage = [("AD", 2_100, 400), ("BD", 150, 60), ("NEWS", 9, 5), ("FLAT", 9, 9)]
    for ticker, count, span_days in coverage:
        for _ in range(count):
            url = rng.choice([None, "", "https://news.example/1"])
            source_type = rng.choice(["news", "crypto_news"])
            yield story(
                ticker,
                _days_ago(rng.randrange(span_days)),
                generate_headline(),
                url=url,
                source_type=source_type,
            )
    yield from (story("CD", _days_ago(offset), "gains") for offset in range(45, 50))
    yield from (story("WILD", _days_ago(offset), "falls") for offset in range(8))
    edge_case_headlines = [
        None,
        "",
        " ",
        "!!!",
        "GAINS FALLS",
        "📉" * 45,
        "gains!!!!!!",
        "not gains, " * 400,
    ]
    yield from (
        story("ÉD", _days_ago(offset), text)
        for offset, text in enumerate(edge_case_headlines, start=25)
    )
    yield from (story(None, DAY, "gains"), story("AD", "someday", "falls"))


def _make_bronze_lines():
    def build_news_json(record_id, headline, **fields):
        return json.dumps(
            {**story("SUN", DAY, headline, external_id=record_id), **fields},
            default=str,
        )

    bar_json = json.dumps(
        make_bar("AD", DAY, 1.5, ingested_at="1", volume=7), default=str
    )
    words = LONG_STORY.split()
    lines = [
        *[bar_json] * 3,
        bar_json.replace("1.5", "1.25"),
        bar_json.replace('"1"', '"2"').replace("1.5", '"n/a"').replace(": 7", ": 7.5"),
        bar_json.replace('"1"', '"3"')
        .replace("1.5", '"NaN"')
        .replace(": 7", ": " + "9" * 20),
        *[
            "",
            " \t",
            bar_json[:40],
            bar_json + " extra",
            f"[{bar_json}]",
            "null",
            "{'a': 1}",
            "{}",
        ],
        bar_json.replace("vault_stock", r"vault\_stock", 1),
        bar_json.replace('"AD"', r'"AD\ "'),
        build_news_json("a", LONG_STORY, date=None),
        build_news_json("b", LONG_STORY.upper().replace(" ", ", ")),
        build_news_json("b", "a smaller text under the same id", ingested_at="2"),
        build_news_json("b", None, source_type="stock_ohlcv", ingested_at="3"),
        *(
            build_news_json(f"chain{-word_count}", " ".join(words[:word_count]))
            for word_count in (14, 16, 19, 22, 26)
        ),
        build_news_json("edge1", "one two three four five six seven eight"),
        build_news_json("edge2", "one two three four five six seven eight nine"),
        build_news_json("edge3", "one two three four five six seven"),
        *(
            build_news_json(f"short {text}", text)
            for text in ["Écu up", "up écu", "ecu up", "…", "?"]
        ),
        *(
            build_news_json(f"link {text}", text, url="https://news.example/a")
            for text in [None, ""]
        ),
        build_news_json("", LONG_STORY),
        build_news_json("feed", LONG_STORY, source_type="news"),
        build_news_json("hidden", LONG_STORY),
        build_news_json("hidden", LONG_STORY, source_type=None),
        build_news_json("kindless", "kept", source_type=""),
        build_news_json("slash", "kept too", source_type="a/b=c"),
        *(
            build_news_json(f"no {field}", field, **{field: None})
            for field in ("source", "external_id")
        ),
        build_news_json("braces", "{one} and {two}"),
        '{"source":"a"},"x":1',
        '{"source":"a"},"value":{"source":"b"}',
        '{"source":"a"},"reached_end":true}',
        '{"source":"a"}]',
    ]
    partitions = [
        ("crypto_news", DAY, lines),
        ("stocks", FIRST_DAY, lines[2:17]),
        ("stray", DAY, lines),
    ]
    return [
        {
            "feed": feed,
            "ingest_date": ingest_date,
            "file_name": "a.jsonl",
            "line_no": line_no,
            "line": line,
        }
        for feed, ingest_date, partition_lines in partitions
        for line_no, line in enumerate(partition_lines, start=1)
    ]


_STOCK_HEADER = "Date,Open,High,Low,Close,Volume,OpenInt\n"
STOCK_FILES = {
    "Stocks/etfc.us.txt": _STOCK_HEADER
    + "2025-01-02,1,2,0.5,1.5,12.9,0\n\n2025-01-02,1,2,0.5,1.5,12.9,0\n"
    + '"2025-01-03", 1e2 ,"2,5",-.5,+3.,-7.9,0,extra\n,1,1,1,1,1e19\n2025-01-06\n'
    + "01/07/2025,NaN,inf,1d,0x1p3,9223372036854775808\n2025-01-08,1e999,1..2,-,,N/A",
    "ETFs/etfc.us.txt": _STOCK_HEADER.replace("\n", "\r\n")
    + "2025-01-02,1,2,1,2,3\r\n\r\n",
    "Stocks/ab-c+d^e.x.us.txt": _STOCK_HEADER + "2025-01-02,1,1,1,1,1,0\n",
    "Stocks/empty.us.txt": "",
    "Stocks/header.us.txt": _STOCK_HEADER,
    "Stocks/shout.US.TXT": _STOCK_HEADER + "2025-01-02,1,1,1,1,1,0\n",
    "Drafts/draft.us.txt": _STOCK_HEADER + "2025-01-02,1,1,1,1,1,0\n",
}

ARTICLE_LISTS = [
    r"""['Sunna gains', "It's \"fine\"", '  ', '', 'tab\there\xa0', ' wide ',]""",
    r"""[ 'caf\xe9 € \U0001f4c9' , 'back\\slash\\n', 'it\'s', 'unknown \d escape' ]""",
    "['exactly twenty chars', 'only nineteen chars', 'and this one is cut o",
    "['a valid headline of some length', None]",
    "['no comma between these two' 'headlines of some length']",
    str([f"headline number {n} " + "x" * 300 for n in range(400)]),
    *["[]", "[,]", "", "nan"],
]
_COIN_HEADER = (
    ",Begins_At,open_price,close_price,high_price,low_price,symbol,articles\n"
)
COIN_FILES = {
    "SUN.csv": _COIN_HEADER
    + "".join(
        '{0},2025-01-1{0},1,{0},4,0.5,X,"{1}"\n'.format(
            index, articles.replace('"', '""')
        )
        for index, articles in enumerate(ARTICLE_LISTS)
    )
    + "10\n11,\n\"1,2\"\n12,,1,2,3,4,X,['Dateless news']\n",
    "É1.csv": _COIN_HEADER + "0,2025-01-02,1,2,3,4,X,[]\r\n",
    **dict.fromkeys(
        ["Sun.csv", "TOOLONG.csv", "123.csv", "SUN.txt"], _COIN_HEADER + "0,x,1,2\n"
    ),
}


def _make_file_records(path_field, bodies):
    return [
        {path_field: path, "modified_at": NOON - dt.timedelta(index % 2), "body": body}
        for index, (path, body) in enumerate(bodies.items())
    ]


_FAILED_RESPONSE_BODIES = [None, "", '{"error": 429}', "<html><body>Busy</body></html>"]
CANDLES = [
    (
        "sunna",
        "[[1751241599999, 1, 2, 0.5, 1.5], [1751241600000, 1.5, 2e1, 1E-7, 3, 99]]",
    ),
    (
        "sunna",
        "[[1751241600000, 2, 2, 2, 2], [1751243400000, 2, 2, 2, 2], [1, 2, 3], [1,2,3,4,5]]",
    ),
    ("new-coin", "[[-1, 1, 1, 1, 1], [0, 1, null, 1, 1], [0, 1, 1, 1, 1]]"),
    ("bare", '[[0, 1, 1, 1, 1, "note"], [0, 1, 1, 1, "1"]]'),
    ("bare", "[[0, 1, 1, 1, 1], null]"),
    *(
        ("bare", body)
        for body in ["[]", "[7]", "[[0, 1, 1, 1, 1], [0,", "[[0,1,1,1,1]] x"]
    ),
    *(("bare", body) for body in _FAILED_RESPONSE_BODIES),
    ("bare", '[[1,2,3,4,5], "[6,7,8,9,10]", [11,12,13,14,15]]'),
    ("bare", '[[1,2,3,4,5]],"x":1'),
]


def _make_chart_json(timestamps, *extra_results, **quote):
    first_result = {
        "timestamp": timestamps,
        "indicators": {"quote": [quote, {"close": [9, 9, 9]}]},
    }
    return json.dumps(
        {"chart": {"result": [first_result, *extra_results], "error": None}}
    )


_DST_GAP_TIMESTAMP = 1741487400
CHARTS = [
    (
        " abc ",
        "5m",
        _make_chart_json(
            [0, None, 600, 900], close=[1, 2, None, 4], open=[1], volume=[0, 1, 1, 7.9]
        ),
    ),
    (
        "ABC",
        "5m",
        _make_chart_json(
            [0, 900], {"timestamp": [5]}, close=[3, 2], low=[0.5, 1], volume=[0.5, 9]
        ),
    ),
    (
        "ABC",
        "1h",
        _make_chart_json(
            [_DST_GAP_TIMESTAMP, 60, 120], close=[1, "n/a"], high=["n/a", 2]
        ),
    ),
    ("ABC", "7m", _make_chart_json([0], close=[1])),
    ("ABC", "1m", _make_chart_json([0], close=[1])[:-1]),
    (
        "ABC",
        "1m",
        _make_chart_json([0, 60], open=[1, 1], close=[1, 2]).replace(
            "[1, 1]", "[1, 1,]"
        ),
    ),
    ("ABC", "1m", _make_chart_json(None)),
    *(
        ("ABC", "1m", body)
        for body in ['{"chart": {"result": []}}', "[]", *_FAILED_RESPONSE_BODIES]
    ),
    ("ABC", "1m", _make_chart_json([0], close=[1]) + ',"x":1'),
]


def _make_rss_feed(*items, prologue=""):
    return f'{prologue}<rss xmlns:x="urn:x"><channel>{"".join(items)}</channel></rss>'


def _make_rss_item(title, published=""):
    return f"<item><title>{title}</title><pubDate>{published}</pubDate></item>"


PUBLISHED_DATES = [
    "Tue, 5 Mar 2024 23:00:00 -0500",
    "sun, 05 MAR 2024 00:00:00 gmt",
    "Tue, 30 Feb 2024 10:00:00 Z",
    "Tue, 5 Mar 2024 25:00:00 UTC",
    "Tue, 5 Mar 2024 10:00:00 EST",
    "Tue, 5 Mrz 2024 10:00:00 GMT",
    "2024-03-05T23:30:00.250-11:00",
    "posted 2024-13-45 and 2024-01-01",
    "yesterday",
]
_TITLES = [
    "$ABC and (abc) and Sunna, sunna",
    "$ABC-B beats ABC, x$abc too, not $ABCD or $ abc",
    "Sunday sun_ is not it, nor ésun; ÉCU is",
    "Sunna Cash, sunna  cash and SUNNA-C",
    "bare none bond ignored +one+ a+one+",
    "<![CDATA[Sun &amp; <b>more</b>]]> &amp;amp; &#233;",
    "\xa0\n sun \t inside ",
    " ",
    "sun " + "x" * 80 + " first ending",
    "sun " + "x" * 80 + " second ending",
]
_ATOM_FEED = (
    '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>Sun rises</title>'
    '<link href="https://news.example/1"/><link href="https://news.example/2"/><updated/>'
    "<published>2024-01-02</published></entry><entry><link/><title>Sun sets</title></entry></feed>"
)
_NESTED_ITEMS_XML = (
    "<group><item><x:title>hidden</x:title><title>Sun deep</title><title>second</title>"
    "<link> https://news.example/3 </link><x:date>2020-01-01</x:date><date>2024-05-06</date>"
    "</item></group><x:item><title>Sun elsewhere</title></x:item><item><link>x</link></item>"
)
FEEDS = [
    ("wire", None, _make_rss_feed(*map(_make_rss_item, _TITLES))),
    ("wire", None, _make_rss_feed(*map(_make_rss_item, reversed(_TITLES)))),
    (
        "wire",
        " abc ",
        _make_rss_feed(
            *(_make_rss_item("Sunna news", published) for published in PUBLISHED_DATES)
        ),
    ),
    ("wire", "ABC", _make_rss_feed(_make_rss_item("Sunna news", PUBLISHED_DATES[0]))),
    ("desk", None, _ATOM_FEED),
    (
        "desk",
        None,
        _make_rss_feed(
            _NESTED_ITEMS_XML, prologue='<?xml version="1.0" encoding="ISO-8859-1"?>'
        ),
    ),
    (
        "desk",
        None,
        _make_rss_feed(
            _make_rss_item("Sun &x;"), prologue='<!DOCTYPE rss [<!ENTITY x "y">]>'
        ),
    ),
    (
        "desk",
        None,
        _make_rss_feed(
            _make_rss_item("Sun <![CDATA[<!ENTITY only text>]]>"),
            prologue="<!DOCTYPE rss>",
        ),
    ),
    *(
        ("desk", "ABC", body)
        for body in [
            _make_rss_feed(_make_rss_item("a & b")),
            _make_rss_feed(_make_rss_item("a"))[:-3],
            *_FAILED_RESPONSE_BODIES,
        ]
    ),
]


def _make_responses(fields, records):
    """Build payload rows in groups of three that share a fetch time, with higher IDs fetched earlier."""
    return [
        {
            "payload_id": index,
            "fetched_at": NOON - dt.timedelta(hours=11 * (index // 3)),
            **record,
        }
        for index, record in enumerate(_to_dicts(fields, records))
    ]


def _labels():
    labelled_headlines = [("gains", "positive"), ("gains", "negative")]
    labelled_headlines += [("", None), (None, "neutral"), ("!", "?")]
    return [
        {
            "label_id": index,
            "published_on": _days_ago(30 * index),
            "headline": headline,
            "tone": tone,
        }
        for index, (headline, tone) in enumerate(labelled_headlines * 2)
    ]


def _make_requests():
    ticker_inputs = [None, "", "AD", "ad, AD ,", "a,b,c,d,e,f,g"]
    ticker_inputs += ["bd,\tad ,,cd,éd,OLD,BD,flat", "NEWS,NOPE"]
    ticker_inputs += ["FLAT,ONE", "TWO,ONE", "WILD,TIE,TWO", "AD,BD"]
    return [
        {"request_id": index, "requested_at": NOON, "tickers": tickers}
        for index, tickers in enumerate(ticker_inputs)
    ]


def _make_metric_samples():
    samples = [
        (0, "gold", "gold_rows_loaded_total", "table", "daily_prices", 5.0),
        (0, "gold", "gold_rows_loaded_total", "table", "daily_prices", 7.0),
        (1, "gold", "gold_rows_loaded_total", "table", "daily_prices", 9.0),
        (1, "silver", "gold_rows_loaded_total", "table", "top_movers", 1.0),
        (11, "silver", "silver_duplicates_exact_total", None, None, 2.0),
        (13, "silver", "silver_duplicates_exact_total", None, None, 3.0),
        (14, "silver", "silver_duplicates_approximate_total", None, None, 4.0),
        (99, "silver", "something_else", None, None, 1.0),
    ]
    fields = ("pushed_at", "job", "metric", "label_name", "label_value", "reading")
    return _to_dicts(
        fields,
        [(NOON - dt.timedelta(hours=hours_ago), *rest) for hours_ago, *rest in samples],
    )
