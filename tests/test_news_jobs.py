"""End-to-end tests for the news jobs, using synthetic articles and malformed messages."""

import json
from datetime import date

import pytest

from tests import plain_news
from tests.builders import (
    NOON,
    SimulatedJobFailure,
    make_announcement,
    make_article,
    articles,
    march_datetime,
    make_capture,
    card,
    march_date,
    make_message,
    messages,
    pages,
    stop,
    article_url,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickerloom.operators.articles import compute_author_reach
from tickerloom.operators.cards import extract_new_cards
from tickerloom.operators.messages import to_key_value_records, reconcile
from tickerloom.plans import news
from tickerloom.queries import news as queries

UNREADABLE = [
    None,
    b"ping",
    b'{"news_id": "silent"}',
    b'{"news_id": "silent", "news_url": 5}',
    b'{"news_id": "silent", "news_url": "\xff"}',
    make_announcement("silent", "b") + b" and more",
    make_announcement("silent", "b")[:-1],
    make_announcement("silent", "b") + b",null]} junk",
]


def read_announced_urls(topic):
    records = [
        (row["key"].decode(), json.loads(row["value"]))
        for row in collect_rows(topic.read())
    ]
    assert all(key == value["news_id"] and len(value) == 2 for key, value in records)
    return sorted((key, value["news_url"]) for key, value in records)


def test_initial_load_looks_back_730_days_and_deduplicates_urls(spark, catalog):
    pages_df = pages(
        spark,
        make_capture(
            card("edge", "2022-03-11"),
            card("old", "2022-03-10"),
            card("undated", None),
            card(None),
        ),
        make_capture(card("other"), card("edge", title="listed first"), tag="business"),
        make_capture(card("elsewhere"), tag="opinion"),
    )
    run = news.ingest_news(pages_df, catalog.articles(), catalog.topic(), NOON)
    assert run.cutoff_day == date(2022, 3, 11)
    assert collect_sorted_values(catalog.articles().read(), "title") == [
        "listed first",
        "other",
        "undated",
    ]

    assert news.ingest_news(
        pages_df, catalog.articles(), catalog.topic(), NOON
    ).appended.isEmpty()
    assert read_announced_urls(catalog.topic()) == collect_sorted_values(
        run.appended, "news_id", "news_url"
    )


def test_retry_after_failed_append_republishes_message_with_same_id(spark, catalog):
    stored_df = articles(spark, make_article("1", "known", march_datetime(9, 15)))
    pages_df = pages(
        spark,
        make_capture(
            card("known"), card("same-day", march_date(9)), card("older", march_date(8))
        ),
    )
    failing_store = catalog.articles(stored_df)
    failing_store.append = stop
    with pytest.raises(SimulatedJobFailure):
        news.ingest_news(pages_df, failing_store, catalog.topic(), NOON)

    run = news.ingest_news(pages_df, catalog.articles(stored_df), catalog.topic(), NOON)
    assert collect_sorted_values(catalog.articles(stored_df).read(), "news_url") == [
        article_url("known"),
        article_url("same-day"),
    ]
    assert read_announced_urls(catalog.topic()) == 2 * collect_sorted_values(
        run.appended, "news_id", "news_url"
    )


def test_ingest_reads_documents_only_when_failure_leaves_index_stale(spark, catalog):
    def ingest(store, *slugs):
        pages_df = pages(spark, make_capture(*map(card, slugs)))
        return collect_sorted_values(
            news.ingest_news(pages_df, store, catalog.topic(), NOON).appended, "title"
        )

    unreadable_store = catalog.articles()
    failing_store = catalog.articles()
    unreadable_store.read = failing_store.index()._write = stop
    catalog.articles().replace(articles(spark, make_article("1", "a")))
    assert ingest(unreadable_store, "a", "b") == ["b"]
    with pytest.raises(SimulatedJobFailure):
        ingest(failing_store, "b", "c")
    assert ingest(catalog.articles(), "c", "d") == ["d"]
    catalog.articles().upsert(articles(spark, make_article("2", "e")))
    assert ingest(unreadable_store, *"abcdef") == ["f"]
    assert collect_sorted_values(catalog.articles().read(), "news_url") == [
        article_url(slug) for slug in "abcdef"
    ]
    assert sorted(url for _, url in read_announced_urls(catalog.topic())) == [
        article_url(slug) for slug in "bcdf"
    ]


def test_daily_ingest_advances_cutoff(spark, catalog):
    pages_df = pages(
        spark,
        make_capture(
            card("a", march_date(1)), crawl="c5", time=march_datetime(5, 23, 59)
        ),
        make_capture(
            card("a", march_date(6)),
            card("missed", march_date(4)),
            crawl="c6",
            time=march_datetime(6, 0),
        ),
        make_capture(card("b", march_date(5)), crawl="c8", time=march_datetime(8)),
    )
    runs = news.ingest_by_day(
        extract_new_cards(pages_df), catalog.articles(), catalog.topic(), NOON
    )
    assert [
        (day, run.cutoff_day, collect_sorted_values(run.appended, "title"))
        for day, run in runs.items()
    ] == [
        (march_date(5), date(2022, 3, 11), ["a"]),
        (march_date(6), march_date(5), []),
        (march_date(8), march_date(5), ["b"]),
    ]


def test_compaction_keeps_earliest_record_without_merging_fields(spark, catalog):
    later_article = make_article(
        "0", "a", march_datetime(2), title="not filled in", page_path="elsewhere"
    )
    duplicates = [
        later_article,
        make_article("2", "a", march_datetime(1)),
        make_article("1", "a", march_datetime(1)),
        make_article("1", "a", march_datetime(1)),
    ]
    store = catalog.articles(
        articles(spark, *duplicates, make_article("3", "a/"), make_article("4", None))
    )
    compacted_df = news.compact_store(store, catalog.rejected_articles())
    assert collect_sorted_values(
        compacted_df, "news_id", "title", "stored_rows", "ids", "pages"
    ) == [
        ("1", None, 4, 3, 2),
        ("3", None, 1, 1, 1),
    ]
    recompacted_df = news.compact_store(store, catalog.rejected_articles())
    assert_same_rows(
        recompacted_df.select(store.schema.names),
        compacted_df.select(store.schema.names),
    )
    assert collect_sorted_values(catalog.rejected_articles().read(), "news_id") == ["4"]


def test_later_captures_update_titles_and_reach_but_preserve_ids(spark, catalog):
    stored_rows = [
        make_article(slug, slug, march_datetime(5), title=slug, reach=7)
        for slug in ("grown", "same", "early", "unseen")
    ]
    store = catalog.articles(articles(spark, *stored_rows))
    pages_df = pages(
        spark,
        make_capture(
            card("early", reach=99), card("grown", reach=99), time=march_datetime(5)
        ),
        make_capture(
            card("grown", reach=8),
            card("grown", reach=9),
            card("same", reach="1.2K"),
            card("new"),
            seq=1,
        ),
    )
    assert collect_sorted_values(
        news.refresh_reach(pages_df, store),
        "title",
        "reach",
        "previous_reach",
        "last_seen",
        "action",
    ) == [
        ("early", 7, 7, march_datetime(5), "kept"),
        ("grown", 9, 7, NOON, "updated"),
        ("new", 7, None, NOON, "inserted"),
        ("same", 7, 7, NOON, "kept"),
        ("unseen", 7, 7, march_datetime(5), "kept"),
    ]
    assert (
        collect_sorted_values(store.read().filter("reach = 9"), "news_id") == ["grown"]
        and store.read().count() == 5
    )
    assert (
        collect_sorted_values(news.refresh_reach(pages_df, store), "action")
        == ["kept"] * 5
    )


def test_reconcile_reports_status_per_news_id(spark):
    stored_rows = [
        make_article("ok", "a"),
        make_article("ok", "a"),
        make_article("silent", "b"),
        make_article("moved", "c"),
        make_article("x", None),
    ]
    payloads = [
        make_announcement(*pair)
        for pair in [("ok", "a"), ("moved", "c"), ("moved", "d"), ("lost", "e")]
    ]
    messages_df = messages(
        spark,
        *(
            make_message(offset, value)
            for offset, value in enumerate(payloads + UNREADABLE)
        )
    )
    assert collect_sorted_values(
        reconcile(articles(spark, *stored_rows), messages_df),
        "news_id",
        "stored_rows",
        "messages",
        "status",
    ) == [
        ("lost", 0, 1, "not_stored"),
        ("moved", 1, 2, "url_mismatch"),
        ("ok", 2, 1, "matched"),
        ("silent", 1, 0, "not_published"),
        ("x", 1, 0, "no_url"),
    ]


def test_missing_messages_are_published_once(spark, catalog):
    stored_df = articles(
        spark,
        make_article("ok", "a"),
        *[make_article("silent", 'é"b')] * 2,
        make_article("x", None)
    )
    published_messages = [
        make_message(offset, value)
        for offset, value in enumerate([make_announcement("ok", "other"), *UNREADABLE])
    ]
    topic = catalog.topic(to_key_value_records(messages(spark, *published_messages)))
    news.publish_missing(stored_df, topic)
    assert news.publish_missing(stored_df, topic).isEmpty()
    assert read_announced_urls(catalog.topic()) == [("silent", article_url('é"b'))]


def test_tied_authors_share_rank_and_null_reach_sorts_lowest(spark):
    article_specs = [
        ("a", "x", 5),
        ("b", "x", 5),
        ("c", "y", 10),
        ("d", "z", None),
        ("e", "z", -1),
        ("f", None, 99),
    ]
    rows = [
        make_article(
            slug, slug, author_url=author_url, reach=reach, publish_time=march_date(2)
        )
        for slug, author_url, reach in article_specs
    ]
    ranked_df = compute_author_reach(articles(spark, *rows, *rows))
    assert collect_sorted_values(
        ranked_df, "author_url", "articles", "total_reach", "top_url", "reach_rank"
    ) == [
        ("x", 2, 10, article_url("a"), 1),
        ("y", 1, 10, article_url("c"), 1),
        ("z", 2, -1, article_url("e"), 3),
    ]


def test_sample_ingest_and_initial_load_match_reference(spark, sample_folder):
    cards = plain_news.read_new_cards(sample_folder)
    stored_rows = plain_news.read_table_rows(sample_folder, "stored_news")
    for query, existing_rows in (
        (queries.news_ingest, stored_rows),
        (queries.news_first_load, []),
    ):
        assert_same_rows(
            query(spark, sample_folder),
            plain_news.expected_new_articles(
                cards, existing_rows, plain_news.get_cutoff_date(existing_rows)
            ),
        )


def test_sample_reach_upsert_matches_reference(spark, sample_folder):
    stored_rows = plain_news.read_table_rows(sample_folder, "stored_news")
    stored_rows.sort(
        key=lambda row: (row["news_collection_time"], row["news_id"]), reverse=True
    )
    expected = {
        row["news_url"]: (
            row["title"],
            row["reach"],
            row["reach"],
            row["news_collection_time"],
            "kept",
        )
        for row in stored_rows
    }
    cards = plain_news.read_tagged_cards(sample_folder)
    cards.sort(
        key=lambda row: [
            (row[name] is not None, row[name])
            for name in ("fetched_at", "reach", "title")
        ]
    )
    for url, latest_card in {row["news_url"]: row for row in cards}.items():
        existing = expected.get(url)
        if existing is None:
            expected[url] = (
                latest_card["title"],
                latest_card["reach"],
                None,
                latest_card["fetched_at"],
                "inserted",
            )
        elif latest_card["fetched_at"] > existing[3]:
            updated = tuple(
                old_value if new_value is None else new_value
                for old_value, new_value in zip(
                    existing, (latest_card["title"], latest_card["reach"])
                )
            )
            expected[url] = (
                *updated,
                existing[1],
                latest_card["fetched_at"],
                "kept" if updated == existing[:2] else "updated",
            )
    merged_df = queries.news_reach_upsert(spark, sample_folder)
    assert collect_sorted_values(merged_df, *merged_df.columns) == sorted(
        (k, *row) for k, row in expected.items() if k is not None
    )
