"""Tests for HTML parsing and for removing boilerplate shared across a site's pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparing import collect_sorted_values
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tickerloom.llm.main_text import extract_main_text
from tickerloom.llm.page_trees import parse_page
from tickerloom.llm.queries import page_texts

TEMPLATE = (
    '<div>The Daily Example. All the news</div><div class="a"><div class="b"><h2>{title}</h2><p>{body}</p>'
    '<p>Filed under news</p><div class="c">Tell a friend about this story</div></div><div class="d">{about}'
    "<div>Visitor {number}</div></div></div><div><a href='/next'>{teaser}</a></div><div class='e'>{box}</div>"
)


def extract_eligible_text(markup):
    page = parse_page(markup, "example.com")
    return [block.text for block in page.blocks if page.eligible()[block.node]]


def extract_page_texts(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    pages_df = with_conflicting_columns(
        make_df(spark, records, "page_id long, url string, html string").repartition(3)
    )
    return collect_sorted_values(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>here <P>next</p> loose",
            ["a bold word here", "next", "loose"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &copy; &#233;&#xe9; &#0000000065; 1 < 2",
            ["<p> &amp; © éé A 1 < 2"],
        ),
        ("<p>a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><![if x]>kept<![bad',
            ["kept"],
        ),
        ('<script>x="<!--"</script><p>kept</p><!-- cut <p>off', ["kept"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "</div></p><b><p>wrongly</b> nested</p><p>cut <a hre",
            ["wrongly nested", "cut"],
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><p>c<span class="ad">d</span>',
            ["c"],
        ),
        (
            "<header>a</header><nav>b</nav><p>c</p><aside>d</aside><form>e</form><footer>f</footer>",
            ["c"],
        ),
        (
            '<div id="cookie-notice">a</div><div class="has-sidebar">b<div class="comments"><p>c</div></div>',
            ["b"],
        ),
        (
            "<p>a<article><header><h1>b</h1></header>c<article>d</article><footer>e</footer></article>",
            ["b", "c"],
        ),
        (
            '<form><div class="sidebar-layout"><article><h1>a</h1>b</article>c</div></form>',
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_eligible_blocks_from_markup(markup, blocks):
    assert extract_eligible_text(markup) == blocks


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;='\" x?",
                "p",
                "div",
                "a",
                "li",
                "script",
                "<p>",
                "</a>",
                "CDATA",
            ]
        )
    )
)
def test_parses_arbitrary_input(fragments):
    assert all(
        text == text.strip() != "" for text in extract_eligible_text("".join(fragments))
    )


def test_removes_boilerplate_per_host_without_markup_hints(spark):
    def make_page(page_id):
        parts = {
            name: generate_text((name, page_id), num_words)
            for name, num_words in dict(title=4, body=30, teaser=9, box=8).items()
        }
        return parts, TEMPLATE.format(
            number=page_id, about=generate_text("about", 200), **parts
        )

    url_prefixes = [
        "https://News.example.com/",
        "http://news.example.com:80/",
        "//user@news.example.com?",
    ]
    rows = [
        (page_id, f"{url_prefixes[page_id % 3]}{page_id}", make_page(page_id)[1])
        for page_id in range(6)
    ]
    *site_texts, (_, other_host_text) = extract_page_texts(
        spark, [*rows, (9, "https://lone.example.com/", make_page(9)[1])]
    )
    assert site_texts == [
        (n, "{title}\n{body}\nFiled under news\n{box}".format(**make_page(n)[0]))
        for n in range(6)
    ]
    assert (
        "The Daily Example" in other_host_text
        and make_page(9)[0]["body"] in other_host_text
        and make_page(9)[0]["teaser"] not in other_host_text
    )


def test_handles_edge_cases_and_site_with_only_duplicate_pages(spark):
    duplicate_html = (
        "<nav>menu</nav><div><h1>Same</h1></div><div><p>on every page</div>"
    )
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "<br>"),
        (4, None, f"<p>{long_text}"),
        (None, None, "no id"),
    ]
    rows += [(5, "https://copies.example.com/", duplicate_html)] * 4
    expected = [
        (None, "no id"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        *[(5, "Same\non every page")] * 4,
    ]
    assert extract_page_texts(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == []


def test_report_contains_article_text_for_each_page(spark, sample_folder):
    def extract_article_text(markup):
        body = re.search(
            "<article>(.*)</article>", markup or "<article></article>", re.DOTALL
        )[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1)>", body)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_table_rows(sample_folder, "pages")
    ]
    report_df = page_texts(spark, sample_folder)
    assert collect_sorted_values(
        report_df, "page_id", "url", "text", "n_chars"
    ) == sorted((*row, len(row[2])) for row in expected)
