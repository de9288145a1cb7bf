"""Tests for card extraction: synthetic edge cases, and sample pages checked against the reference implementation."""

from pyspark.sql import functions as F

from tests import plain_news
from tests.builders import (
    DOMAIN,
    make_article,
    articles,
    make_capture,
    card,
    march_date,
    pages,
    article_url,
)
from tests.comparing import assert_same_rows, collect_sorted_values
from tickerloom.operators import cards
from tickerloom.operators.articles import find_skipped_articles
from tickerloom.queries import cards as queries

FULL_CARD_HTML = """
<article class="post-card-inline"><div><div>
  <a class="post-card-inline__title-link" href="/news/alpha"><span>&nbsp;Alpha &amp; Beta </span></a>
  <div><time datetime="2024-3-9">1 day ago</time>
    <p class="post-card-inline__author">by <a href="/authors/a1"> Author One </a></p></div></div>
  <p class="post-card-inline__text"> A short summary. </p>
  <div class="post-card-inline__stats"><img src="eye.png"><span> 1234 </span></div>
</div></article>"""


def make_scroll_captures(spark, card_counts: dict[int, int]):
    """Build one crawl's captures from a mapping of sequence number to card count. Each capture is duplicated."""
    captures = [
        make_capture(*(card(f"n{i}", march_date(10 - i)) for i in range(n)), seq=seq)
        for seq, n in card_counts.items()
    ]
    return pages(spark, *captures, *captures)


def test_fields_are_typed_and_unparseable_values_are_null(spark):
    html = [
        FULL_CARD_HTML,
        card(None, "soon", "1.2K", title=" "),
        '<article class="post-card-inline">',
    ]
    cards_df = cards.extract_cards(
        pages(spark, make_capture(*html), {**make_capture(seq=1), "html": None})
    )
    author = (f"{DOMAIN}/authors/a1", "Author One")
    assert collect_sorted_values(cards_df, "card_pos", *cards.CARD_FIELDS) == [
        (
            0,
            article_url("alpha"),
            "Alpha & Beta",
            march_date(9),
            *author,
            " A short summary. ",
            1234,
        ),
        (1, None, "", None, None, None, None, None),
        (2, None, None, None, None, None, None, None),
    ]


def test_large_input_batch_is_split_into_smaller_output_batches(spark):
    html_cards = [card(f"n{i}") for i in range(100)]
    captures = [make_capture(*html_cards, seq=seq % 150) for seq in range(170)]
    input_batches = pages(spark, *captures).toArrow().combine_chunks().to_batches()
    output_batches = list(cards._parse_batches(iter(input_batches)))
    assert max(len(batch["cards"].flatten()) for batch in output_batches) < 5000
    card_counts = [
        (row["capture_seq"], len(row["cards"]))
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    assert card_counts == [(seq, 100) for seq in range(150)]


def test_invalid_utf8_bytes_are_replaced_without_failing(spark):
    # Inject an invalid UTF-8 byte on purpose.
    corrupt_html = F.lit(card("a", title="caf?").encode().replace(b"?", b"\xe9")).cast(
        "string"
    )
    cards_df = cards.extract_cards(
        pages(spark, make_capture()).withColumn("html", corrupt_html)
    )
    assert collect_sorted_values(cards_df, "title") == ["caf\N{REPLACEMENT CHARACTER}"]


def test_each_capture_adds_only_unseen_positions(spark):
    new_cards_df = cards.extract_new_cards(
        make_scroll_captures(spark, {0: 0, 1: 2, 2: 1, 5: 3, 6: 3})
    )
    assert collect_sorted_values(new_cards_df, "card_pos", "capture_seq", "seen") == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 5, 2),
    ]


def test_capture_crossing_card_cap_is_not_truncated(spark):
    new_cards_df = cards.extract_new_cards(
        make_scroll_captures(spark, {0: 3, 1: 6, 2: 9}), cards.Site(card_cap=4)
    )
    assert collect_sorted_values(new_cards_df, "card_pos") == list(range(6))


def test_crawl_depth_reports_stop_conditions(spark):
    depth_df = cards.compute_crawl_depth(
        make_scroll_captures(spark, {0: 0, 1: 2, 2: 4, 4: 0}),
        march_date(9),
        cards.Site(card_cap=4),
    )
    assert collect_sorted_values(
        depth_df, "capture_seq", "last_publish_time", "status", "is_last"
    ) == [
        (0, None, "empty", False),
        (1, march_date(9), "scroll_on", False),
        (2, march_date(7), "past_cutoff", False),
        (4, None, "capped", True),
    ]


def test_tags_without_pages_have_zero_counts(spark):
    counts_df = cards.count_cards_per_tag(
        pages(spark, make_capture(card("a"), tag="Markets"))
    )
    assert collect_sorted_values(counts_df, *counts_df.columns) == [
        (tag, *[0] * 10) for tag in sorted(plain_news.TAGS)
    ]


def test_skipped_articles_include_reason(spark):
    site_config = cards.Site(card_cap=4)
    pages_df = pages(
        spark,
        make_capture(card("taken"), card("known", march_date(1))),
        make_capture(
            card("breaking"),
            card("taken"),
            card("known", march_date(1)),
            card("old", march_date(1)),
            seq=1,
        ),
        make_capture(*[card("taken")] * 4, card("deep"), seq=2),
    )
    stored_df = articles(spark, make_article("1", "known"))
    skipped_df = find_skipped_articles(
        cards.extract_cards_with_duplicates(pages_df, site_config),
        stored_df,
        march_date(3),
        site_config,
    )
    assert collect_sorted_values(skipped_df, "news_url", "reason") == [
        (article_url("breaking"), "position_taken"),
        (article_url("deep"), "beyond_cap"),
        (article_url("old"), "before_cutoff"),
    ]


def test_every_sample_article_is_stored_ingested_or_skipped(spark, sample_folder):
    stored_articles = plain_news.read_table_rows(sample_folder, "stored_news")
    stored_articles += plain_news.expected_new_articles(
        plain_news.read_new_cards(sample_folder),
        stored_articles,
        plain_news.get_cutoff_date(stored_articles),
    )
    skipped_urls = {
        row["news_url"] for row in plain_news.read_tagged_cards(sample_folder)
    } - {row["news_url"] for row in stored_articles}
    assert collect_sorted_values(
        queries.news_skipped_articles(spark, sample_folder), "news_url"
    ) == sorted(skipped_urls - {None})


def test_sample_cards_match_reference(spark, sample_folder):
    expected = [
        card for page in plain_news.captures(sample_folder) for card in page["cards"]
    ]
    assert_same_rows(queries.news_cards_extract(spark, sample_folder), expected)


def test_sample_new_cards_match_reference(spark, sample_folder):
    new_cards_df = queries.news_new_cards(spark, sample_folder)
    columns = [
        "tag",
        "crawl_id",
        "capture_seq",
        "card_pos",
        "seen",
        "fetched_at",
        "news_url",
        "title",
        "publish_time",
    ]
    assert_same_rows(
        new_cards_df,
        [
            {name: row[name] for name in columns}
            for row in plain_news.read_new_cards(sample_folder)
        ],
    )


def test_sample_cards_per_tag_match_reference(spark, sample_folder):
    expected = []
    for tag in sorted(plain_news.TAGS):
        crawl_ids = [
            page["crawl_id"]
            for page in plain_news.captures(sample_folder)
            if page["tag"] == tag
        ]
        new_cards = [
            row for row in plain_news.read_new_cards(sample_folder) if row["tag"] == tag
        ]
        null_counts = [
            sum(row[f] is None for row in new_cards)
            for f in plain_news.FIELDS
            if f != "author_url"
        ]
        urls = {row["news_url"] for row in new_cards} - {None}
        expected.append(
            (
                tag,
                len(set(crawl_ids)),
                len(crawl_ids),
                len(new_cards),
                len(urls),
                *null_counts,
            )
        )
    counts_df = queries.news_cards_per_tag(spark, sample_folder)
    assert collect_sorted_values(counts_df, *counts_df.columns) == expected


def test_sample_crawl_depth_matches_reference(spark, sample_folder):
    cutoff = plain_news.get_cutoff_date(
        plain_news.read_table_rows(sample_folder, "stored_news")
    )
    captures = [
        page
        for page in plain_news.captures(sample_folder)
        if page["tag"] in plain_news.TAGS
    ]
    last_seq_by_crawl = {
        (page["tag"], page["crawl_id"]): page["capture_seq"] for page in captures
    }
    expected = []
    for page in captures:
        crawl_key = (page["tag"], page["crawl_id"])
        last_date = page["cards"][-1]["publish_time"] if page["cards"] else None
        stop_conditions = {
            "capped": page["seen"] >= 5000,
            "empty": not page["cards"],
            "past_cutoff": last_date and last_date < cutoff,
        }
        status = next(
            (name for name, applies in stop_conditions.items() if applies), "scroll_on"
        )
        is_last = page["capture_seq"] == last_seq_by_crawl[crawl_key]
        expected.append(
            (
                *crawl_key,
                page["capture_seq"],
                len(page["cards"]),
                last_date,
                cutoff,
                status,
                is_last,
            )
        )
    depth_df = queries.news_crawl_depth(spark, sample_folder)
    assert collect_sorted_values(depth_df, *depth_df.columns) == expected
