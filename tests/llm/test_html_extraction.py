import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake import runtime
from marketlake.llm import queries
from marketlake.llm.html_blocks import Page
from marketlake.llm.html_extraction import extract_main_text, build_site_style_trees
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import assert_rows, make_df, rows, read_records

PAGE_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; a < b": "just text & a < b",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
    "<p>one<br>line<p>t<b>w</b>o &#233;&nbsp;&lt;p&gt;<!-- <p>no --><p title='>'>three": (
        "one line\ntwo é <p>\nthree"
    ),
    "<SCRIPT>a='</p>'</SCRIPT><style>p{}</style><p>shown<div hidden>not</div><script>open": "shown",
    "<form><header>Site</header><article><header><h1>Title</h1></header><p>Body</p>"
    "<div class='adBox'>Buy</div><ul><li>a<li>b</ul></article>"
    "<section id=comments><article><p>A long comment by a reader</article></section></form>": (
        "Title\nBody\na\nb"
    ),
    "<div class=with-sidebar><h1>Title</h1><p>The text, with <a href=x>a link</a>.</p>"
    "<div><a href=1>More</a> | <a href=2>Other stories</a></div></div>": (
        "Title\nThe text, with a link."
    ),
    "<div>" * 20_000 + "deep &#" + "9" * 5_000 + ";" + "</p>" * 20_000: "deep �",
    "<p>" + "long " * 100_000: " ".join(["long"] * 100_000),
}


def article(number):
    return [
        f"Story {number}",
        "Summary",
        *(" ".join(generate_words(number + n / 9, 12)) for n in range(2)),
    ]


def templated(number):
    """Build a page with no semantic markup hints and more boilerplate than article text."""
    title, heading, *paragraphs = article(number)
    return (
        f"<div><p>{'Welcome to our site, dear reader. ' * 12}</p></div>"
        f"<div><div><h2>{title}</h2><h3>{heading}</h3><p>{'<p>'.join(paragraphs)}"
        "<div>Tell your friends</div></div>"
        f"<div><p>Offer number {number % 2} ends soon</p></div></div>"
        f"<div><div>{'All rights are reserved. ' * 9}</div><div>Visit {number}</div></div>"
    )


def test_query_extracts_article_text(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(f).split()) for f in fragments if f.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_removes_boilerplate_using_entropy_only(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    records = [(n, f"http://Site.example/{n}", templated(n)) for n in range(30)]
    records.append((99, "http://alone.example/", templated(0)))
    texts = dict(
        rows(extract_main_text(make_df(spark, PAGE_SCHEMA, records)), "page_id", "text")
    )
    assert "Welcome" in texts.pop(99)
    assert texts == {n: "\n".join(article(n)) for n in range(30)}


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_removes_boilerplate_from_small_section_of_large_site(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    other_texts = {n: f"Entry {n}" for n in range(30, 7_000)}
    markup = [
        *map(templated, range(30)),
        *(f"<section>{text}" for text in other_texts.values()),
    ]
    records = [(n, f"http://site.example/{n}", page) for n, page in enumerate(markup)]
    assert_rows(
        extract_main_text(make_df(spark, PAGE_SCHEMA, records)).select(
            "page_id", "text"
        ),
        [*((n, "\n".join(article(n))) for n in range(30)), *other_texts.items()],
    )


def test_importance_matches_hand_computed_values(spark):
    markup = "<div>fixed</div><section>{}</section><ul>{}</ul>"
    records = [(n, "http://a/", markup.format(n, n % 2)) for n in range(4)]
    tree_df = build_site_style_trees(
        make_df(spark, PAGE_SCHEMA, records).repartition(2)
    )
    root_importance = 0.9 * (5 * 0 + 1 + 0.5) / 7
    assert_rows(
        tree_df.select("pages", "presentation", "content", "importance"),
        [
            (4, 0.0, None, root_importance),
            (4, 0.0, 0.0, 0.0),
            (4, 0.0, 0.5, 0.45),
            (4, 0.0, 1.0, 0.9),
        ],
    )


def test_removes_tagged_and_template_boilerplate_at_any_depth(spark):
    tagged_html = "<nav>Home</nav><p>Body<div hidden>No</div><div id=comments>Hi</div><footer>Imprint"
    records = [
        (n, f"http://site.example/{n}", "<div>" * 60 + templated(n)) for n in range(30)
    ]
    records.append((99, None, "<div>" * 5_000 + tagged_html))
    texts = dict(
        rows(extract_main_text(make_df(spark, PAGE_SCHEMA, records)), "page_id", "text")
    )
    assert texts == {99: "Body"} | {n: "\n".join(article(n)) for n in range(30)}


def test_importance_is_weighted_at_every_level_of_deep_branch(spark):
    records = [(n, "http://a/", "<div>x" * 300 + f"<div>{n}") for n in range(2)]
    actual = rows(
        build_site_style_trees(make_df(spark, PAGE_SCHEMA, records)), "importance"
    )
    expected = sorted(0.9 / chars for chars in [*range(1, 302), 301])
    assert sorted(importance for (importance,) in actual) == pytest.approx(expected)


def test_handles_edge_case_and_duplicate_pages(spark):
    urls = [None, "no host", *[f"http://{{}}.example/{path}" for path in "aab"]]
    records = [
        (n, url and url.format(n), page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
        for url in urls
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, records), "site", "text", "branches"
    )
    assert_rows(
        extract_main_text(pages).select("page_id", "site", "text"),
        [(n, "mine", SINGLE_PAGE_CASES[page]) for n, _, page in records],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#x1;", "<!--", "div", "p", "li", "td", "a", "script"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in Page("", "".join(fragments)).blocks
    )


def test_empty_table(spark):
    assert rows(extract_main_text(make_df(spark, PAGE_SCHEMA, []))) == []
