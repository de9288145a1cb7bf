"""Tests that jobs avoid unnecessary memory use, shuffles and output size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    march_datetime,
    make_capture,
    card,
    make_df,
    history,
    make_landed_bars_df,
    march_date,
    pages,
    session_settings,
    make_universe_df,
)
from tests.comparing import assert_same_rows, collect_sorted_values
from tests.test_market_index import QUOTES_SCHEMA, make_quote
from tests.test_physical_plans import get_explain_output
from tickerloom.operators import cards
from tickerloom.operators.bars import clean_bars, clean_histories
from tickerloom.operators.market_index import get_index_members, compute_market_betas
from tickerloom.operators.screening import (
    Screens,
    get_screened_bars,
    get_screened_histories,
)
from tickerloom.plans.news import refresh_reach
from tickerloom.plans.prices import backfill, daily_update
from tickerloom.plans.tails import Tails
from tickerloom.sources import schemas
from tickerloom.sources.formats import read_file_stream
from tickerloom.sources.scratch import materialize, staged
from tickerloom.streaming.batches import await_all
from tickerloom.streaming.news import start_crawl_progress


@pytest.fixture
def bulky_pages(spark, tmp_path, monkeypatch):
    """Return a directory of 40 synthetic 1 MB pages and patch the parser to fail on batches over 6 MB."""
    original_parse = cards._parse_batches
    pages_dir = str(tmp_path / "pages")

    def parse_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 6_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from original_parse([batch])

    monkeypatch.setattr(cards, "_parse_batches", parse_with_size_limit)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages_df = pages(
        spark, *(make_capture(card(f"n{i}"), crawl=f"c{i}") for i in range(40))
    )
    pages_df.withColumn("html", F.rpad("html", 1_000_000, " ")).coalesce(
        1
    ).write.parquet(pages_dir)
    return pages_dir


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to 100 rows so that a small table is partitioned like a large one."""
    monkeypatch.setattr("tickerloom.operators.rows.ROWS_PER_TASK", 100, raising=False)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_refresh_reach_parses_pages_in_small_batches(spark, catalog, bulky_pages):
    merged_df = refresh_reach(spark.read.parquet(bulky_pages), catalog.articles())
    assert collect_sorted_values(merged_df, "action", "reach") == [("inserted", 7)] * 40


def test_table_with_provider_columns_is_zstd_compressed(spark, catalog, tmp_path):
    sources = make_universe_df(spark, "A"), make_landed_bars_df(
        spark, history("A", 40)
    ).withColumn("venue", F.lit("x"))
    backfill(
        *sources,
        catalog.prices(),
        catalog.snapshot(),
        NOON,
        Screens(min_rows=1),
        carry_columns=True,
    )
    footers = [
        pq.read_metadata(path)
        for path in tmp_path.glob("tables/ticker_data/*-replace/*/*/*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_clean_histories_matches_clean_bars_with_skew_and_extra_columns(spark):
    def make_repeated_fetches_df(rows, num_fetches):
        return make_landed_bars_df(spark, rows).crossJoin(
            spark.range(num_fetches).toDF("the fetch")
        )

    landed_df = make_repeated_fetches_df(
        history("HOT", 3) + history("HOT", 1, volume=10**6), 3000
    ).union(make_repeated_fetches_df(history("A", 5), 2))
    histories_df = clean_histories(landed_df, extras=["the fetch"])
    assert_same_rows(histories_df, clean_bars(landed_df, extras=["the fetch"]))
    assert (
        collect_sorted_values(histories_df, "ticker", "`the fetch`")
        == [("A", 1)] * 5 + [("HOT", 2999)] * 3
    )


def test_crawl_progress_parses_pages_in_small_batches(spark, catalog, bulky_pages):
    captures_df = read_file_stream(spark, bulky_pages, schemas.LISTING_PAGES)
    await_all(
        [
            start_crawl_progress(
                captures_df, catalog.crawl_progress(), catalog.checkpoint("progress")
            )
        ]
    )
    assert collect_sorted_values(
        catalog.crawl_progress().read(), "captures", "articles"
    ) == [(40, 40)]


def test_backfill_shuffles_bars_once(spark, catalog):
    prices, plans = catalog.prices(), []

    def replace_spy(df):
        plans.append(get_explain_output(df))
        return catalog.prices().replace(df)

    prices.replace = replace_spy
    sources = make_universe_df(spark, "A"), make_landed_bars_df(
        spark, history("A", 40) * 2
    )
    assert (
        backfill(
            *sources, prices, catalog.snapshot(), NOON, Screens(min_rows=1)
        ).rows.count()
        == 40
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_count_cards_per_tag_parses_pages_in_small_batches(spark, bulky_pages):
    counts_df = cards.count_cards_per_tag(spark.read.parquet(bulky_pages)).filter(
        "tag = 'markets'"
    )
    assert collect_sorted_values(counts_df, "captures", "cards", "articles") == [
        (40, 40, 40)
    ]


@pytest.mark.parametrize("tickers", [300, 1200])
def test_history_partition_size_stays_bounded_as_ticker_count_grows(
    spark, small_tasks, tickers
):
    landed_df = make_landed_bars_df(
        spark, [row for i in range(tickers) for row in history(f"T{i}", 5)]
    ).withColumn("venue", F.lit("x"))
    histories_df = clean_histories(landed_df, extras=["venue"])
    assert max_partition_rows(histories_df) <= 200
    assert_same_rows(histories_df, clean_bars(landed_df, extras=["venue"]))


@pytest.mark.parametrize(("broadcast_limit", "filters_ahead"), [("10m", 2), ("-1", 0)])
def test_daily_update_filters_stored_dates_before_shuffle_when_broadcastable(
    spark, catalog, monkeypatch, broadcast_limit, filters_ahead
):
    targets = (catalog.prices(), catalog.snapshot())
    tail_cache = Tails(catalog)
    plans = []
    backfill(
        make_universe_df(spark, "A"),
        make_landed_bars_df(spark, history("A", 40)),
        *targets,
        NOON,
        Screens(min_rows=1),
        tail_cache,
    )
    fetched_rows = (
        history("A", 30, march_date(12)) * 2
        + history("A", 5, march_date(12), volume=10**6)
        + history("B", 3, march_date(12))
    )

    def staged_spy(df):
        plans.append(get_explain_output(df))
        return staged(df)

    monkeypatch.setattr("tickerloom.plans.tails.staged", staged_spy)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        appended_df = daily_update(
            make_landed_bars_df(spark, fetched_rows),
            *targets,
            march_datetime(12),
            tails=tail_cache,
        ).appended
    assert collect_sorted_values(appended_df, "ticker", "date", "volume") == [
        ("A", march_date(11), 10**6),
        ("A", march_date(12), 10**6),
    ]
    (pre_shuffle_plan,) = [
        plan.partition("partial_max(struct")[2]
        for plan in plans
        if "partial_max(struct" in plan
    ]
    assert (
        pre_shuffle_plan.count("LeftSemi") + pre_shuffle_plan.count("LeftAnti")
        == filters_ahead
    )


@pytest.mark.parametrize("tickers", [400, 1200])
def test_member_and_beta_partition_sizes_stay_bounded_as_ticker_count_grows(
    spark, small_tasks, tickers
):
    closes_df = clean_bars(
        make_landed_bars_df(
            spark, [row for i in range(tickers) for row in history(f"T{i}", 5)]
        ),
        ["close"],
    )
    members_df = get_index_members(
        closes_df,
        make_df(
            spark,
            [
                make_quote(f"T{i}", march_datetime(1), market_cap=7)
                for i in range(tickers)
            ],
            QUOTES_SCHEMA,
        ),
    )
    betas_df = compute_market_betas(materialize(members_df), min_days=2).filter(
        "days > 0"
    )
    assert max_partition_rows(members_df) <= 200 and max_partition_rows(betas_df) <= 200
    assert tuple(betas_df.agg(F.count("*"), F.avg("beta")).first()) == (
        4 * tickers,
        pytest.approx(1),
    )


def test_screened_histories_shuffle_once_without_pre_shuffle_sort(spark):
    revised_rows = [row | {"close": 1.0} for row in history("A", 3, volume=10**6)]
    rows = (
        history("A", 40) * 2
        + revised_rows
        + history("YOUNG", 40)
        + history("UNLISTED", 40)
    )
    args = (
        make_universe_df(spark, "A", YOUNG=march_date(1)),
        make_landed_bars_df(spark, rows),
        NOON,
        ["close"],
    )
    closes_df = get_screened_histories(*args, screens=Screens(min_rows=1))
    _, pre_shuffle_plan = get_explain_output(closes_df).split(
        "Exchange hashpartitioning"
    )
    assert "Sort" not in pre_shuffle_plan
    assert closes_df.count() == 40
    assert_same_rows(closes_df, get_screened_bars(*args, screens=Screens(min_rows=1)))
