"""Tests for linking news articles to tickers and prices, using synthetic headlines."""

import pytest

from tests.builders import (
    make_article,
    articles,
    march_datetime,
    bars,
    make_df,
    make_landed_bar,
    march_date,
    make_universe_df,
    article_url,
)
from tests.comparing import fetch_sql_rows, collect_sorted_values
from tickerloom.models.tone import Lexicon, aggregate_tone_by_ticker, with_tone
from tickerloom.operators.mentions import (
    compute_price_reaction,
    find_ticker_mentions,
    with_news_attention,
)
from tickerloom.queries.models import news_tone_by_ticker
from tickerloom.queries.news_sql import TICKER_MENTIONS


def test_mentions_require_case_sensitive_whole_word_match(spark):
    long_summary = "word " * 50_000 + "X"
    articles_df = articles(
        spark,
        make_article(
            "1",
            "a",
            title="$AB1, AB1-USD and éAB1",
            source_article_description="(AB1) x",
        ),
        make_article(
            "2", "b", title="ab1 AB1X XAB1", source_article_description=long_summary
        ),
        make_article("3", "c"),
    )
    universe_df = make_universe_df(spark, "AB1-USD", "AB1-EUR", "X", "-USD", "é-USD")
    assert collect_sorted_values(
        find_ticker_mentions(articles_df, universe_df.union(universe_df)),
        "news_url",
        "ticker",
        "mentions",
        "in_title",
    ) == [
        (article_url("a"), "AB1-EUR", 4, True),
        (article_url("a"), "AB1-USD", 4, True),
        (article_url("b"), "X", 1, False),
    ]


def test_price_reaction_excludes_publication_day_bar(spark):
    prices_df = bars(
        spark,
        [
            make_landed_bar("A", march_date(day), close)
            for day, close in {2: 4.0, 5: 0.0, 9: 5.0}.items()
        ],
    )
    publications = [("A", march_date(day)) for day in (2, 3, 5, 6, 20)] + [
        ("A", None),
        ("B", march_date(7)),
    ]
    rows = [
        {"news_url": "u", "ticker": ticker, "publish_time": day}
        for ticker, day in publications
    ]
    reaction_df = compute_price_reaction(
        make_df(spark, rows, "news_url string, ticker string, publish_time date"),
        prices_df,
    )
    assert collect_sorted_values(
        reaction_df, "publish_time", "before_date", "after_date", "price_change"
    ) == [
        (march_date(2), None, march_date(5), None),
        (march_date(3), march_date(2), march_date(5), -100.0),
        (march_date(5), march_date(2), march_date(9), 25.0),
        (march_date(6), march_date(5), march_date(9), None),
        (march_date(7), None, None, None),
        (march_date(20), march_date(9), None, None),
    ]


def test_news_attention_includes_days_without_bars_and_has_no_lookahead(spark):
    prices_df = bars(
        spark, [make_landed_bar("A", march_date(day)) for day in (1, 2, 8, 9, 20)]
    )
    mentions = [
        ("A", march_datetime(2, 23, 59), 5),
        ("A", march_datetime(2, 0), None),
        ("A", march_datetime(4), 10),
        ("B", march_datetime(2), 99),
    ]
    rows = [
        dict(zip(("ticker", "news_collection_time", "reach"), row)) for row in mentions
    ]
    mentions_df = make_df(
        spark, rows, "ticker string, news_collection_time timestamp, reach long"
    )
    attention_df = with_news_attention(prices_df, mentions_df)
    assert collect_sorted_values(
        attention_df,
        "date",
        "articles_today",
        "articles_7d",
        "reach_7d",
        "days_since_news",
    ) == [
        (march_date(1), 0, 0, 0, None),
        (march_date(2), 2, 2, 5, 0),
        (march_date(8), 0, 3, 15, 4),
        (march_date(9), 0, 1, 10, 5),
        (march_date(20), 0, 0, 0, 16),
    ]


def test_scores_headline_tone(spark):
    expected = {
        "AB1 SURGES after approval 🚀": 1.0,
        "Exchange hacked, AB1 plunges": -1.0,
        "AB1 rallies, then falls": 0.0,
        "Fund is not yet approved": -1.0,
        "AB1 won\N{RIGHT SINGLE QUOTATION MARK}t crash": 1.0,
        "No, AB1 gains": 1.0,
        "Not one holder loses": -1.0,
        "Banking on a winter of surgery": 0.0,
        "": 0.0,
    }
    scored_df = with_tone(
        articles(spark, *(make_article("1", "a", title=title) for title in expected))
    )
    assert dict(collect_sorted_values(scored_df, "title", "tone")) == expected


def test_aggregates_tone_by_ticker_and_collection_date(spark):
    articles_df = articles(
        spark,
        make_article(
            "1",
            "a",
            march_datetime(2),
            title="A gut",
            source_article_description="aber schlecht",
            reach=30,
        ),
        make_article("2", "b", march_datetime(2), title="A und B nicht gut", reach=10),
        make_article("3", "c", march_datetime(3), title="A"),
    )
    german_lexicon = Lexicon(
        frozenset({"gut"}), frozenset({"schlecht"}), frozenset({"nicht"})
    )
    tone_df = aggregate_tone_by_ticker(
        articles_df, make_universe_df(spark, "A-USD", "B-USD"), german_lexicon
    )
    assert collect_sorted_values(
        tone_df,
        "ticker",
        "date",
        "articles",
        "negative_articles",
        "mean_tone",
        "reach_weighted_tone",
    ) == [
        ("A-USD", march_date(2), 2, 1, pytest.approx(-1 / 3), 0.0),
        ("A-USD", march_date(3), 1, 0, 0.0, None),
        ("B-USD", march_date(2), 1, 1, -1.0, -1.0),
    ]


def test_sample_tone_accounts_for_every_mention(spark, sample_folder):
    daily_tones = collect_sorted_values(
        news_tone_by_ticker(spark, sample_folder), "articles", "mean_tone"
    )
    assert sum(count for count, _ in daily_tones) == len(
        fetch_sql_rows(TICKER_MENTIONS, sample_folder)
    )
    assert all(-1 <= tone <= 1 for _, tone in daily_tones)
