"""Main text of pages whose class names mislead, made up for the tests."""

from __future__ import annotations

import time

import pytest

from tagharvest.llm import html_extraction

STORY = "<h1>Head</h1><p>A story that is long enough to be most of what the page says.</p><h2 id='related-work'>Related work</h2><p>End</p>"
KEPT = ["Head", "A story that is long enough to be most of what the page says.", "Related work", "End"]
COMMENTS = "<div id='comments'><article class='comment'><p>Me too</p></article></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html class='has-menu'><body class='has-sidebar'>{STORY}<div class='sidebar'>Links</div></body></html>",
        f"<body><article class='post comments-open'>{STORY}</article>{COMMENTS}</body>",
        f"<body><div class='layout sidebar-right'><div class='share'>Tell</div><main class='no-sidebar'>{STORY}</main></div></body>",
        f"<body><div class='with-sidebar'><article>{STORY}{COMMENTS}</article><div class='related'><article>Teaser</article></div></div></body>",
        f"<body><div class='has-sidebar'><div>{STORY}</div><div class='sidebar'>Links</div></div></body>",
    ],
)
def test_class_names_around_the_article_do_not_remove_it(page):
    assert html_extraction.parse(page)[0] == KEPT


def main_texts(spark, bodies):
    pages = spark.createDataFrame([(n, "http://a.org/", body) for n, body in enumerate(bodies)], "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_extraction.extract(pages).collect()}


def test_copies_and_empty_pages_do_not_hide_template(spark):
    page = "<body><div>Home Help</div><div><p>Story {}</p></div></body>"
    got = main_texts(spark, [page.format(n) for n in range(6)] + [page.format("again")] * 60 + [""] * 60)
    assert [got[n] for n in range(7)] == [f"Story {n}" for n in range(6)] + ["Story again"]


def test_template_of_one_section_of_a_large_host(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "ENOUGH_PAGES", 10)
    section = "<body><div>Section menu</div><div><p>Story {}</p></div></body>"
    got = main_texts(spark, [section.format(n) for n in range(10)] + [f"<body><div><p>Other {n}</p></div></body>" for n in range(90)])
    assert got[3] == "Story 3" and got[50] == "Other 40"


@pytest.mark.parametrize(
    ("body", "blocks"),
    [
        ("<p>One <svg/> two</p><p>Three</p>", ["One two", "Three"]),
        ("<p>One <svg><path/><title>Icon</title></svg>two</p>", ["One two"]),
        ("<p>One</p><button>Share<p>Two</p><p>Three</p>", ["One", "Two", "Three"]),
        ("<p>One <button>Share</button> two</p>", ["One two"]),
        ("<p>One</p><section id='related-work'><p>Two</p></section>", ["One", "Two"]),
        ("<p id='share-prices'>One</p><p>On the <span class='menu'>menu</span></p>", ["One", "On the menu"]),
        ("<p>One</p><div class='related-posts'>Two</div><p class='ad'>Three</p><p>Four</p>", ["One", "Four"]),
        ("<p>One</p><div class='share_buttons'><div>Two</div></div><div role='navigation'>Three</div>", ["One"]),
        ("<p>One</p><select><option>Two</select><p>Three", ["One", "Three"]),
    ],
)
def test_only_what_is_not_the_article_goes(body, blocks):
    assert html_extraction.parse(f"<body><article>{body}</article></body>")[0] == blocks
    assert html_extraction.parse(f"<article>{body}")[0] == blocks


def test_a_notice_in_a_paragraph_on_all_pages_is_template(spark):
    page = "<body><article><p>Notice: read this</p><p>Story {}</p>{}</article></body>"
    got = main_texts(spark, [page.format(n, "<p>Quoted by some</p>" if n < 10 else "") for n in range(30)])
    assert got[3] == "Story 3\n\nQuoted by some" and got[20] == "Story 20"


@pytest.mark.parametrize("piece", ["<div>", "<i>", "<div>a", "<p>a", "<button>", "<article>a", "</div>", "<div class='ad'>a"])
def test_broken_pages_take_seconds(piece):
    start = time.monotonic()
    html_extraction.parse(piece * (1_000_000 // len(piece)) + "<p>End")
    assert time.monotonic() - start < 20


def test_deeply_nested_text_stays():
    deep = "<div>" * 2000 + "<p>Deep</p>" + "</div>" * 2000 + "<p>End</p>"
    assert html_extraction.parse(f"<main>{deep}</main><p>Outside</p>")[0] == ["Deep", "End"]
