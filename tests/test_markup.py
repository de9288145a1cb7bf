"""Tests for extracting article cards from HTML. All markup, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_news
from tests.builders import card
from tickerloom.functions.markup import RAW_FIELDS, find_cards

CARD_START_TAG = '<article class="post-card-inline">'

FRAGMENTS = [
    CARD_START_TAG,
    "<ARTICLE CLASS='wide  post-card-inline'>",
    "<article class=post-card-inline>",
    '<article class="post-card-inline post-card-inline" class="second">',
    '<article class="post-card-inline-ad">',
    '<article data-kind="post-card-inline">',
    '<a class="post-card-inline__title-link" href="/a?x=1&amp;y=2">',
    "<a title='a > b' class='link post-card-inline__title-link'>",
    "<a href=/authors/one/>",
    "<a href>",
    '<time datetime="2024-03-09">',
    '<time datetime="2024-03-08"/>',
    "<time>",
    '<p class="post-card-inline__author">',
    '<p class="post-card-inline__text">',
    '<p class="post-card-inline__text post-card-inline__author">',
    '<div\nclass = "post-card-inline__stats">',
    *(
        f"<{name}>"
        for name in (
            "div",
            "p",
            "li",
            "span",
            "br",
            "br/",
            "span /",
            'img src="eye.png"',
        )
    ),
    *(
        f"</{name}>"
        for name in ("article", "ARTICLE", "a", "time", "p", "div", "li ", "span", "br")
    ),
    f"<!-- {CARD_START_TAG} -->",
    f"<script>let blank = '{CARD_START_TAG}';</script>",
    "<style>p > a {}</style>",
    "<!DOCTYPE html>",
    " words ",
    "1 < 2 > 0",
    "&nbsp;&lt;b&gt;&#128200;",
]


def parse_page_cards(html: str | None) -> list[tuple]:
    return next(find_cards([html]))


def parse_single_card(html: str) -> dict:
    (raw_card,) = parse_page_cards(html)
    return dict(zip(RAW_FIELDS, raw_card))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40))
def test_matches_stdlib_reference_parser(fragments):
    html = "<li>" + CARD_START_TAG + "".join(fragments)
    assert parse_page_cards(html) == plain_news.parse_raw_cards(html)


def test_unclosed_element_is_closed_by_parent_end_tag():
    html = f'{CARD_START_TAG}<div><p class="post-card-inline__text">in <b>here</div>outside</article>'
    assert parse_single_card(html)["summary"] == "in here"


def test_long_numeric_character_reference_decodes_to_one_character():
    title = f"a&#{'9' * 5000};b&#{'0' * 5000}65;"
    assert (
        parse_single_card(card(title, title=title)).items()
        >= {"href": "/news/a\ufffdbA", "title": "a\ufffdbA"}.items()
    )


def test_unescaped_ampersand_in_href_is_preserved():
    parsed_card = parse_single_card(
        card(
            "x?a=1&region=eu&currency=usd&copy=1&amp;b=&eacute;&#38;&reg/&notit;",
            title="&region",
        )
    )
    assert (
        parsed_card["href"] == "/news/x?a=1&region=eu&currency=usd&copy=1&b=é&®/&notit;"
        and parsed_card["title"] == "®ion"
    )


def test_author_is_first_link_in_first_byline():
    byline = '<p class="post-card-inline__author">by <a href="/one">One</a> and <a href="/two">Two</a></p>'
    assert (
        parse_single_card(f'{CARD_START_TAG}<a href="/before">Before</a>{byline}')[
            "author_href"
        ]
        == "/one"
    )
    assert (
        parse_single_card(
            f'{CARD_START_TAG}<p class="post-card-inline__author">staff</p>{byline}'
        )["author"]
        is None
    )


@pytest.mark.parametrize(
    "ending",
    ["<a hre", '<a title="x > y', "<!-- " + card("hidden"), "<script>" + card("x")],
)
def test_parses_truncated_page(ending):
    assert (
        parse_single_card(
            f'{CARD_START_TAG}<p class="post-card-inline__text">kept{ending}'
        )["summary"]
        == "kept"
    )


@pytest.mark.parametrize(
    "html", [None, "", "plain text", "<article>Checking</article>"]
)
def test_pages_without_cards(html):
    assert parse_page_cards(html) == []


@pytest.mark.parametrize(
    "noise",
    [
        "<a ",
        '<a b="',
        "<",
        "<div>",
        "</b>",
        "<!--",
        "<script>",
        "<i></b>",
        CARD_START_TAG,
    ],
)
def test_pathological_html_parses_in_linear_time(noise):
    start_time = time.perf_counter()
    parse_page_cards(CARD_START_TAG + noise * 50_000)
    parse_page_cards((noise + "<p>text<a>") * 20_000)
    assert time.perf_counter() - start_time < 5
