"""Tests for the CLI, run against the smallest sample dataset."""

import pyarrow.parquet as pq
import pytest

from tests.builders import march_datetime, march_date
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_values
from tickerloom.cli import build_parser, main
from tickerloom.operators.snapshots import get_current_snapshot
from tickerloom.plans.prices import daily_update
from tickerloom.queries import bars_sql, market_sql, prices_sql, universe_sql
from tickerloom.queries.index import discover_queries
from tickerloom.session import DEFAULT_SPARK_CONF, get_spark_session
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, catalog, folder):
    """Return a CLI runner for the test catalog. ``@name`` expands to a glob pattern for that sample table."""

    def run_command(command):
        args = [
            f"{folder}/{arg[1:]}.parque[t]" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        main([*args, "--tables", catalog.root], spark)

    return run_command


def test_price_commands(run, catalog, folder):
    expected_sql = f"SELECT * EXCLUDE (loaded_by) FROM ({prices_sql.PIPELINE_PRICES})"
    run("refresh-universe --screener @screener_payloads --profiles @profile_payloads")
    run("backfill --bars @raw_bars --as-of 2024-03-10T12:00")
    run("daily-update --bars @daily_bars --as-of 2024-03-18T21:00+09:00")
    assert_matches_sql(catalog.prices().read(), expected_sql, folder)

    initial_count = catalog.prices().read().count()
    run(
        "add-new-tickers --bars @raw_bars --as-of 2024-03-10T12:00 --min-rows 1 --min-age-days 0"
    )
    run("catch-up --bars @daily_bars --since 2024-03-18T12:00 --as-of 2024-03-19T12:00")
    run("apply-corrections --bars @daily_bars")
    run("restate-prices")
    run("rewrite-table --table prices")
    keys = collect_sorted_values(catalog.prices().read(), "ticker", "date")
    assert len(keys) == len(set(keys)) > initial_count

    run(
        f"run-chain --landing {folder} --since 2024-03-10T12:00 --as-of 2024-03-18T12:00"
    )
    assert_matches_sql(catalog.prices().read(), expected_sql, folder)


def test_news_commands(run, catalog):
    run("import-table --table articles --source @stored_news")
    run("ingest-news --pages @listing_pages --tags nft --by-day")
    run("ingest-news --pages @listing_pages")
    run("compact-news")
    run("refresh-reach --pages @listing_pages")
    run("publish-missing")
    urls = collect_sorted_values(catalog.articles().read(), "news_url")
    assert len(urls) == len(set(urls))
    keys = [
        key.decode() for key in collect_sorted_values(catalog.topic().read(), "key")
    ]
    assert keys == collect_sorted_values(catalog.articles().read(), "news_id")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("load-bars --bars @raw_bars", "bars"),
        ("stream-indicators --history @raw_bars --bars @daily_bars", "prices"),
        ("stream-snapshot --bars @daily_bars", "live_snapshot"),
        ("stream-news --pages @listing_pages", "articles"),
        ("stream-work-list --messages @topic_messages", "work_list"),
        ("stream-crawl-progress --pages @listing_pages", "crawl_progress"),
    ],
)
def test_command_populates_target_table(run, catalog, line, table):
    run(line)
    assert not getattr(catalog, table)().read().isEmpty()


def test_imports_existing_csv_snapshot(run, catalog, tmp_path):
    (tmp_path / "prices.csv").write_text("symbol,date,close\nA-USD,2024-03-09,1.5\n")
    run(
        f"import-table --table snapshot --format csv --source {tmp_path / 'prices.csv'}"
    )
    assert collect_sorted_values(
        catalog.snapshot().read(), "ticker", "date", "close"
    ) == [("A-USD", march_date(9), 1.5)]


def test_take_over_bootstraps_daily_update_from_snapshot_files_with_mixed_layouts(
    spark, run, catalog, folder, tmp_path
):
    for row in pq.read_table(f"{folder}/snapshot_files.parquet").to_pylist():
        snapshot_dir = tmp_path / "snapshots" / f"{row['written_at']:%Y%m%d%H%M%S}"
        snapshot_dir.mkdir(parents=True, exist_ok=True)
        (snapshot_dir / row["path"].replace("/", "-").replace(":", "")).write_bytes(
            (row["csv_text"] or "").encode()
        )
        if row["finished"]:
            (snapshot_dir / "_SUCCESS").touch()
    landing = Landing(spark, folder)
    expected_catalog = Catalog(spark, str(tmp_path / "other"))
    expected_catalog.prices().replace(
        catalog.prices().replace(discover_queries()["indicators_all"](spark, folder))
    )
    snapshot_table = expected_catalog.snapshot(
        get_current_snapshot(landing.snapshot_files())
    )
    assert (
        daily_update(
            landing.daily_bars(),
            expected_catalog.prices(),
            snapshot_table,
            march_datetime(18),
        ).tickers
        > 0
    )

    run(
        f"take-over --snapshots {tmp_path / 'snapshots'} --bars @daily_bars --as-of 2024-03-18T12:00"
    )
    assert_same_rows(catalog.prices().read(), expected_catalog.prices().read())


def test_history_and_index_commands(run, catalog, folder):
    run("import-table --table universe --source @stored_universe")
    run("backfill --bars @raw_bars --carry-columns --as-of 2024-03-10T12:00")
    run("build-index --screener @screener_payloads --archive @screener_archive")
    run("merge-history --screener @screener_payloads --archive @screener_archive")
    assert catalog.prices().read().columns[-1] == "fetched_at"
    assert_matches_sql(catalog.market_index().read(), market_sql.MARKET_INDEX, folder)
    assert_matches_sql(
        catalog.universe_history().read(), universe_sql.UNIVERSE_VERSIONS, folder
    )


def test_report_writes_to_new_output_folder(spark, folder, tmp_path):
    main(
        [
            "report",
            "--query",
            "screening_funnel",
            "--landing",
            folder,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), bars_sql.SCREENING_FUNNEL, folder
    )


def test_rejects_unknown_query_before_spark_starts():
    assert all(query.__doc__ for query in discover_queries().values())
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["report", "--query", "clean_bars", "--landing", "anywhere"]
        )


def test_session_defaults_do_not_override_existing_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    unset_keys = [
        key for key in DEFAULT_SPARK_CONF if spark.conf.get(key, None) is None
    ]
    try:
        assert (
            get_spark_session().conf.get("spark.sql.session.timeZone")
            == time_zone
            != "UTC"
        )
        assert (
            [spark.conf.get(key) for key in unset_keys]
            == [DEFAULT_SPARK_CONF[key] for key in unset_keys]
            != []
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
