"""Streaming tests: output must not depend on batch size, arrival order, failures or restarts."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_announcement,
    make_article,
    articles,
    to_bar_rows,
    march_datetime,
    bars,
    make_capture,
    card,
    make_df,
    history,
    make_landed_bars_df,
    make_landed_bar,
    march_date,
    make_message,
    session_settings,
    stop,
    article_url,
)
from tests.comparing import assert_same_rows, collect_sorted_values
from tests.plain_indicators import with_indicators
from tickerloom.operators.cards import Site
from tickerloom.operators.indicators import add_indicators
from tickerloom.sources import schemas
from tickerloom.sources.formats import read_file_stream
from tickerloom.streaming.batches import await_all
from tickerloom.streaming.news import (
    start_crawl_progress,
    start_news_ingest,
    start_work_list,
)
from tickerloom.streaming.prices import IndicatorStream, start_snapshot_stream

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes each list of rows to one landing file, in order, and returns the file stream."""
    landing_dir = tmp_path / "landing"
    mtimes = count(1_700_000_000)
    landing_dir.mkdir()

    def land_files(schema, *row_batches, files_per_batch=None):
        for rows, mtime in zip(row_batches, mtimes):
            pq.write_table(
                make_df(spark, rows, schema).toArrow(), landing_dir / f"{mtime}.parquet"
            )
            os.utime(landing_dir / f"{mtime}.parquet", (mtime, mtime))
        return read_file_stream(
            spark, str(landing_dir), schema, files_per_batch=files_per_batch
        )

    return land_files


def fail_after_write(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        stop()

    return write_then_fail


def assert_streams_fail(*queries):
    with pytest.raises(StreamingQueryException):
        await_all(queries)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_indicators_are_consistent_across_batches_and_restart(
    spark, catalog, land, files_per_batch
):
    history_rows = history("A", 50) + history("YOUNG", 12)
    first_batch = history(
        "A", 1, march_date(13), fetched_at=march_datetime(13)
    ) + history("NEW", 3, march_date(13), fetched_at=march_datetime(13))
    late_or_updated_rows = history(
        "A", 9, march_date(13), volume=10**6, fetched_at=march_datetime(16)
    )
    second_batch = history(
        "A", 3, march_date(16), fetched_at=march_datetime(16)
    ) + history("YOUNG", 6, march_date(16), fetched_at=march_datetime(16))
    third_batch = history("NEW", 2, march_date(18), fetched_at=march_datetime(18))

    stream = IndicatorStream(catalog)
    stream.load_history(make_landed_bars_df(spark, history_rows))
    stream.prices.append_once = fail_after_write(stream.prices.append_once)
    fetches_df = land(
        schemas.LANDED_BARS,
        first_batch,
        late_or_updated_rows + second_batch,
        files_per_batch=files_per_batch,
    )
    assert_streams_fail(stream.start(fetches_df))

    stream = IndicatorStream(catalog)
    stream.load_history(make_landed_bars_df(spark, history_rows))
    await_all(
        [
            stream.start(
                land(schemas.LANDED_BARS, third_batch, files_per_batch=files_per_batch)
            )
        ]
    )
    assert_same_rows(
        catalog.prices().read(),
        with_indicators(
            to_bar_rows(history_rows + first_batch + second_batch + third_batch)
        ),
    )


@pytest.mark.parametrize("stored_days", [0, 50])
def test_indicator_stream_resumes_from_existing_table(
    spark, catalog, land, stored_days
):
    history_rows = history("A", stored_days)
    fetched_rows = history("A", 2, march_date(12))
    if history_rows:
        catalog.prices().replace(add_indicators(bars(spark, history_rows)))
        IndicatorStream(catalog).load_history(make_landed_bars_df(spark, history_rows))
    await_all(
        [
            IndicatorStream(catalog).start(
                land(schemas.LANDED_BARS, history_rows[-5:] + fetched_rows)
            )
        ]
    )
    assert_same_rows(
        catalog.prices().read(),
        with_indicators(to_bar_rows(history_rows + fetched_rows)),
    )


def test_indicator_stream_resumes_from_loaded_history_without_reading_table(
    spark, catalog, land
):
    history_rows = history("A", 50) + history("FULL", 34) + history("YOUNG", 33)
    stream = IndicatorStream(catalog)
    fetched_rows = [
        row
        for ticker in ("A", "FULL", "YOUNG")
        for row in history(ticker, 2, march_date(12))
    ]
    stream.prices.read = stop
    stream.load_history(make_landed_bars_df(spark, history_rows))
    await_all([stream.start(land(schemas.LANDED_BARS, fetched_rows))])
    assert_same_rows(
        catalog.prices().read(),
        with_indicators(to_bar_rows(history_rows + fetched_rows)),
    )


def test_indicator_stream_includes_rows_written_between_history_load_and_start(
    spark, catalog, land
):
    stored_rows = history("A", 51, march_date(11))
    fetched_rows = history("A", 2, march_date(12))
    stream = IndicatorStream(catalog)
    stream.load_history(make_landed_bars_df(spark, stored_rows[:-1]))
    catalog.prices().replace(add_indicators(bars(spark, stored_rows)))
    await_all([stream.start(land(schemas.LANDED_BARS, fetched_rows))])
    assert_same_rows(
        catalog.prices().read(),
        with_indicators(to_bar_rows(stored_rows + fetched_rows[1:])),
    )


def test_batch_upserts_state_only_for_its_tickers_and_replay_is_idempotent(
    spark, catalog, land
):
    history_rows = history("A", 50) + history("IDLE", 50)
    stream = IndicatorStream(catalog)
    first_batch = history("A", 2, march_date(12))
    second_batch = history("IDLE", 3, march_date(13)) + history("A", 1, march_date(13))
    stream.load_history(make_landed_bars_df(spark, history_rows))
    stream.tails.upsert = fail_after_write(stream.tails.upsert)
    assert_streams_fail(stream.start(land(schemas.LANDED_BARS, first_batch)))
    latest_write_path = os.path.join(
        stream.tails.path, max(os.listdir(stream.tails.path))
    )
    assert pq.read_table(latest_write_path)["ticker"].to_pylist() == ["A"]

    await_all([IndicatorStream(catalog).start(land(schemas.LANDED_BARS, second_batch))])
    assert_same_rows(
        catalog.prices().read(),
        with_indicators(to_bar_rows(history_rows + first_batch + second_batch)),
    )


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "reversed"])
def test_live_snapshot_keeps_latest_fetch_for_most_recent_dates(catalog, land, order):
    corrected_rows = history(
        "A", 3, march_date(12), volume=1, fetched_at=march_datetime(12)
    )
    invalid_rows = [
        make_landed_bar("A", march_date(9), None, fetched_at=march_datetime(13))
    ]
    for rows in [history("A", 40) + history("B", 2), corrected_rows + invalid_rows][
        ::order
    ]:
        fetches_df = land(schemas.LANDED_BARS, rows, rows)
        await_all(
            [
                start_snapshot_stream(
                    fetches_df, catalog.live_snapshot(), catalog.checkpoint("snapshot")
                )
            ]
        )
    expected_rows = to_bar_rows(
        history("A", 27, march_date(9)) + corrected_rows + history("B", 2)
    )
    assert_same_rows(catalog.live_snapshot().read().drop("fetched_at"), expected_rows)


def test_running_stream_ingests_new_csv_files(spark, catalog, tmp_path):
    landing_dir = tmp_path / "fetches"
    landing_dir.mkdir()

    def land_csv(day, *lines):
        # Write to a hidden file and rename it so the stream never reads a partial file.
        (landing_dir / ".partial").write_text("\n".join(lines))
        (landing_dir / ".partial").rename(landing_dir / f"{day}.csv")

    land_csv(
        11,
        "date,symbol,volume,close,high,low,fetched_at",
        "2024-03-11,A,7,11.5,30,1,2024-03-11T06:00:00Z",
    )
    fetches_df = read_file_stream(spark, str(landing_dir), schemas.LANDED_BARS, "csv")
    query = start_snapshot_stream(
        fetches_df, catalog.live_snapshot(), catalog.checkpoint("snapshot"), "1 second"
    )
    try:
        query.processAllAvailable()
        # The second file has a different header and a synthetic unclosed quote.
        header = "fetched_at,note,ticker,low,high,close,volume,date"
        malformed_line = ',,A,1,30,"1.5,7,2024-03-10'
        land_csv(
            12,
            header,
            malformed_line,
            "2024-03-12T06:00:00Z,x,A,1,30,12.5,7,2024-03-12",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(
        catalog.live_snapshot().read(), "date", "open", "close", "fetched_at"
    ) == [
        (march_date(11), None, 11.5, march_datetime(11, 6)),
        (march_date(12), None, 12.5, march_datetime(12, 6)),
    ]


def test_articles_are_stored_once_when_restart_duplicates_messages(
    spark, catalog, land
):
    stored_df = articles(spark, make_article("1", "known", title="stored"))
    site_config = Site(card_cap=3)

    def start_query(articles_table, *captures):
        pages_df = land(schemas.LISTING_PAGES, list(captures))
        return start_news_ingest(
            pages_df,
            articles_table,
            catalog.topic(),
            catalog.checkpoint("news"),
            site_config,
        )

    failing_table = catalog.articles(stored_df)
    failing_table.append = stop
    first_capture = make_capture(
        card("known"),
        card("old", "2001-01-01"),
        card(None),
        card("deep"),
        time=march_datetime(4),
    )
    assert_streams_fail(start_query(failing_table, first_capture))
    await_all(
        [
            start_query(
                catalog.articles(stored_df),
                make_capture(
                    card("old", title="again"),
                    card("new"),
                    seq=1,
                    time=march_datetime(30),
                ),
            )
        ]
    )

    assert collect_sorted_values(
        catalog.articles(stored_df).read(), "title", "news_collection_time"
    ) == [
        ("new", march_datetime(30)),
        ("old", march_datetime(4)),
        ("stored", march_datetime(3)),
    ]
    message_keys = [
        key.decode() for key in collect_sorted_values(catalog.topic().read(), "key")
    ]
    assert len(message_keys) == 3 and sorted(
        set(message_keys)
    ) == collect_sorted_values(catalog.articles().read(), "news_id")


def test_work_list_counts_each_message_once_across_restart(catalog, land):
    def start_queries(work_list, rejected_table, *messages):
        messages_df = land(schemas.TOPIC_MESSAGES, list(messages))
        return start_work_list(
            messages_df, work_list, rejected_table, catalog.checkpoint("work_list")
        )

    work_list = catalog.work_list()
    rejected_table = catalog.rejected_messages()
    work_list.upsert, rejected_table.append_once = fail_after_write(
        work_list.upsert
    ), fail_after_write(rejected_table.append_once)
    # The malformed payloads are synthetic.
    first_batch = [
        make_message(5, make_announcement("1", "later"), march_datetime(5)),
        make_message(6, b"ping"),
        make_message(7, make_announcement("2", "b")),
    ]
    for query in start_queries(work_list, rejected_table, *first_batch):
        assert_streams_fail(query)
    second_batch = [
        make_message(1, make_announcement("1", "earlier"), march_datetime(1)),
        make_message(8, None),
    ]
    await_all(
        start_queries(catalog.work_list(), catalog.rejected_messages(), *second_batch)
    )

    work_list_df = catalog.work_list().read()
    assert collect_sorted_values(work_list_df, *work_list_df.columns) == [
        ("1", article_url("earlier"), march_datetime(1), march_datetime(5), 2),
        ("2", article_url("b"), march_datetime(3), march_datetime(3), 1),
    ]
    assert collect_sorted_values(
        catalog.rejected_messages().read(), "topic_offset"
    ) == [6, 8]


@pytest.mark.parametrize(
    "chosen",
    [
        {},
        {
            STATE_STORE_PROVIDER_KEY: f"{STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider"
        },
    ],
)
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, catalog, land, chosen
):
    with session_settings(spark, chosen):
        pages_df = land(schemas.LISTING_PAGES, [make_capture(card("a"))])
        await_all(
            [
                query := start_crawl_progress(
                    pages_df, catalog.crawl_progress(), catalog.checkpoint("progress")
                )
            ]
        )
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen.get(
            STATE_STORE_PROVIDER_KEY
        )
    assert (
        "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    ) == (not chosen)


def test_order_independent_streams_ingest_file_with_year_old_mtime(
    spark, catalog, tmp_path
):
    def land_backdated_file(schema, row, age_days):
        landing_dir = tmp_path / schema.names[0]
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_df(spark, [row], schema).toArrow(), landing_dir / f"{age_days}.parquet"
        )
        os.utime(
            landing_dir / f"{age_days}.parquet", (0, 1_700_000_000 - age_days * 86_400)
        )
        return read_file_stream(spark, str(landing_dir), schema)

    snapshot = catalog.live_snapshot()
    progress = catalog.crawl_progress()
    work_list = catalog.work_list()
    for key, age_days in (("new", 0), ("old", 365)):
        fetches_df = land_backdated_file(
            schemas.LANDED_BARS, make_landed_bar(key, march_date(9)), age_days
        )
        pages_df = land_backdated_file(
            schemas.LISTING_PAGES, make_capture(tag=key), age_days
        )
        messages_df = land_backdated_file(
            schemas.TOPIC_MESSAGES,
            make_message(age_days, make_announcement(key, key)),
            age_days,
        )
        queries = start_work_list(
            messages_df,
            work_list,
            catalog.rejected_messages(),
            catalog.checkpoint("work_list"),
        )
        queries.append(
            start_snapshot_stream(fetches_df, snapshot, catalog.checkpoint("snapshot"))
        )
        await_all(
            [
                *queries,
                start_crawl_progress(
                    pages_df, progress, catalog.checkpoint("progress")
                ),
            ]
        )
    for table in (snapshot, progress, work_list):
        assert collect_sorted_values(table.read(), table.keys[0]) == ["new", "old"]


def test_crawl_progress_counts_duplicate_and_late_captures_once(catalog, land):
    early_capture = make_capture(
        card("a", march_date(2)),
        card(None, march_date(1)),
        time=march_datetime(4, 9, 5),
    )
    newer_capture = make_capture(tag="Other", time=march_datetime(9, 10))
    late_capture = make_capture(
        card("a"), card("b", "soon"), card("b"), seq=1, time=march_datetime(4, 9, 59)
    )
    for captures in (
        [early_capture, newer_capture],
        [
            early_capture,
            late_capture,
            {**early_capture, "capture_seq": 2, "html": None},
        ],
    ):
        pages_df = land(schemas.LISTING_PAGES, captures)
        await_all(
            [
                start_crawl_progress(
                    pages_df, catalog.crawl_progress(), catalog.checkpoint("progress")
                )
            ]
        )
    progress_df = catalog.crawl_progress().read()
    assert collect_sorted_values(progress_df, *progress_df.columns) == [
        ("Other", march_datetime(9, 10), 1, 1, 0, 0, None),
        ("markets", march_datetime(4, 9), 3, 1, 3, 2, march_date(1)),
    ]
