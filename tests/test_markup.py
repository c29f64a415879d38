"""Tests for selecting elements in malformed HTML. The malformed pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.operators.markup import Page, compile_selector, link_parts, product_parts
from shelfline.plans.crawl import crawl_fixed_layouts
from tests.tables import day, values, write_tables


def texts(html: str, *selectors: str) -> list[str]:
    page = Page(html)
    return [
        page.text(element) for element in page.select(map(compile_selector, selectors))
    ]


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<P CLASS='a b'>x</p><p class=ab>y</p>", "p.b", ["x"]),
        ("<p class='a b'>x</p><p class=a>y</p>", ".a.b", ["x"]),
        ("<div id=g><b><i>x</i></b><i>y</i></div><i>z</i>", "#g i", ["x", "y"]),
        ("<div id=g><b><i>x</i></b><i>y</i></div>", "#g>i", ["y"]),
        ("<a title='a > b'>x</a><a>y</a>", "a[title*='a > b']", ["x"]),
        ("<h2 class='big ten-may'>x</h2>", "//h2[contains(@class, 'ten-m')]", ["x"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "li", ["a", "bc", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>x", "tr", ["ab", "c"]),
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<h1>a</span>b</h1>", "h1", ["ab"]),
        ("<h1>1 < 2 &amp;&nbsp; <style>x</style>3<br> 4 </h1>", "h1", ["1 < 2 & 3\n4"]),
        ("<h1>cut <b class='x", "h1", ["cut"]),
        ("<h1>cut<!-- <h1>no</h1>", "h1", ["cut"]),
        ("<SCRIPT>if (a<b) '<h1>'</Script ><h1>x", "h1", ["x"]),
    ],
)
def test_selects_elements_and_extracts_text(html, selector, expected):
    assert texts(html, selector) == expected


@pytest.mark.parametrize(
    "selector", ["", "h1[", "h1 >", "> h1", "h1:first-child", "//h1/..", "."]
)
def test_unparseable_selector_falls_back_to_next(selector):
    assert texts("<h1>a</h1><h2>b</h2>", selector, "h2") == ["b"]


def test_query_parameters_are_not_decoded_as_entities():
    page = Page('<a href="?a=1&region=2&amp;b=3">x</a>')
    assert link_parts(page, [compile_selector("a")]) == (["?a=1&region=2&b=3"],)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;!-", "tr", "td", "li", "p", "div", "br", "script"])
    )
)
def test_parses_arbitrary_input_without_raising(tokens):
    product_parts(
        Page("".join(tokens)), *([compile_selector(s)] for s in ("p", "div > *", "*"))
    )


def test_invalid_entity_does_not_affect_other_content(spark, tmp_path):
    page = {
        "site_name": "S",
        "page_kind": "product",
        "url": "/dtdd/x",
        "fetched_at": day(1),
    }
    oversized_entity_html = f"<h1>B&#{'9' * 5000};&#{'0' * 5000}67;</h1>"
    pages = [
        page | {"page_id": 1, "html": oversized_entity_html},
        page | {"page_id": 2, "html": "<h1>A"},
    ]
    listings_df = crawl_fixed_layouts(spark, write_tables(tmp_path, crawl_pages=pages))
    assert values(listings_df, "page_id", "product_name") == [(1, "B\ufffdC"), (2, "A")]


def test_unclosed_and_unmatched_tags_parse_in_linear_time():
    start_time = time.process_time()
    page = Page("<div>" + "<span>" * 50_000 + "</b>" * 50_000 + "<h1>A</h1>")
    assert len(page.select([compile_selector("div span")])) == 50_000
    assert time.process_time() - start_time < 5
