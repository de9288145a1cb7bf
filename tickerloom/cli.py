"""Run the price and news batch jobs, streaming jobs and reports."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerloom.functions.dates import as_utc
from tickerloom.operators.cards import Site, extract_new_cards
from tickerloom.operators.screening import Screens
from tickerloom.operators.universe import QUOTE_LIMIT, union_quote_sources
from tickerloom.plans import market, news, prices, universe
from tickerloom.plans.tails import Tails
from tickerloom.queries.index import discover_queries
from tickerloom.session import get_spark_session
from tickerloom.sources import formats, schemas
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.connectors import read_kafka_stream
from tickerloom.sources.landing import Landing, read_latest_snapshot
from tickerloom.sources.scratch import staged
from tickerloom.streaming.batches import await_all
from tickerloom.streaming.news import (
    start_crawl_progress,
    start_news_ingest,
    start_work_list,
)
from tickerloom.streaming.prices import IndicatorStream, start_snapshot_stream


def _time(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "--tables": dict(required=True, help="folder of the tables that the jobs write"),
    "--connections": dict(
        type=Path,
        help="TOML file with buckets, or [jdbc], [mongodb] or [kafka] options",
    ),
    "--format": dict(
        choices=formats.FORMATS,
        default="parquet",
        help="format of the files named here",
    ),
    "--landing": dict(required=True, help="folder with all the landed Parquet tables"),
    "--screener": dict(required=True, help="landed screener answers"),
    "--archive": dict(help="screener answers of earlier refreshes"),
    "--profiles": dict(required=True, help="landed profile answers"),
    "--bars": dict(required=True, help="landed price rows"),
    "--carry-columns": dict(
        action="store_true", help="keep the files' further columns in the price table"
    ),
    "--snapshots": dict(
        required=True,
        help="folder with a subfolder of CSV files for each snapshot, named by time",
    ),
    "--history": dict(help="whole price histories to deliver before the stream starts"),
    "--pages": dict(required=True, help="captured listing pages"),
    "--messages": dict(
        help="landed topic messages; without it the [kafka] topic is consumed"
    ),
    "--source": dict(required=True, help="the files to import"),
    "--table": dict(
        required=True, choices=["universe", "prices", "snapshot", "articles"]
    ),
    "--query": dict(
        required=True,
        choices=discover_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    "--output": dict(
        help="new folder for the result; without it the first rows are shown"
    ),
    "--as-of": dict(
        type=_time,
        default="now",
        help="ISO time of the run, in UTC unless it names a zone",
    ),
    "--since": dict(type=_time, required=True, help="ISO time of the first run"),
    "--quote-limit": dict(
        type=int, default=QUOTE_LIMIT, help="quotes to take from each screener answer"
    ),
    "--span": dict(
        choices=prices.SPANS,
        default="max",
        help="history to compute the indicators over",
    ),
    "--newest-only": dict(
        action="store_true", help="append only each ticker's newest bar"
    ),
    "--min-age-days": dict(
        type=int, default=Screens.min_age_days, help="age that a coin must exceed"
    ),
    "--min-rows": dict(
        type=int, default=Screens.min_rows, help="dated rows that a ticker needs"
    ),
    "--coverage-days": dict(
        type=int, default=Screens.coverage_days, help="recent days checked for gaps"
    ),
    "--max-missing-days": dict(
        type=int, default=Screens.max_missing_days, help="gaps allowed in them"
    ),
    "--domain": dict(default=Site.domain, help="address of the news site"),
    "--tags": dict(nargs="+", default=Site.tags, help="tags to collect"),
    "--card-cap": dict(
        type=int,
        default=Site.card_cap,
        help="cards after which a tag's crawl is ignored",
    ),
    "--by-day": dict(action="store_true", help="make one run for each day of captures"),
    "--interval": dict(
        help="keep running with this trigger, such as '5 minutes'; else stop when caught up"
    ),
}
_TARGET_OPTIONS = ("--tables", "--connections")
_SCREENING_OPTIONS = (
    "--min-age-days",
    "--min-rows",
    "--coverage-days",
    "--max-missing-days",
)
_SITE_OPTIONS = ("--domain", "--tags", "--card-cap")


@dataclass(frozen=True)
class _Run:
    """A command's Spark session and parsed options, with accessors for its inputs and configuration."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def catalog(self) -> Catalog:
        path = self.options.connections
        return Catalog(
            self.spark,
            self.options.tables,
            **(tomllib.loads(path.read_text()) if path else {})
        )

    @property
    def screens(self) -> Screens:
        return Screens(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(Screens)
            }
        )

    @property
    def site(self) -> Site:
        return Site(
            self.options.domain, tuple(self.options.tags), self.options.card_cap
        )

    @property
    def bars(self) -> DataFrame:
        path = self.options.bars
        schema = schemas.LANDED_BARS
        if getattr(self.options, "carry_columns", False):
            schema = formats.infer_extended_schema(
                self.spark, path, schema, self.options.format
            )
        return self.read(path, schema)

    @property
    def quotes(self) -> DataFrame:
        paths = self.options.screener, self.options.archive
        return union_quote_sources(
            *(path and self.read(path, schemas.PAYLOADS) for path in paths)
        )

    @property
    def price_options(self) -> dict:
        return {
            "tails": Tails(self.catalog),
            "carry_columns": self.options.carry_columns,
        }

    @property
    def pages(self) -> DataFrame:
        return self.read(self.options.pages, schemas.LISTING_PAGES)

    def read(self, path: str, schema: StructType) -> DataFrame:
        return formats.read_files(self.spark, path, schema, self.options.format)

    def follow(self, path: str, schema: StructType) -> DataFrame:
        return formats.read_file_stream(self.spark, path, schema, self.options.format)


_Handler = Callable[[_Run], list[StreamingQuery] | None]
_COMMANDS: dict[_Handler, tuple[str, ...]] = {}


def _command(*options: str) -> Callable[[_Handler], _Handler]:
    """Register a function as a subcommand named after it. Any streaming queries it returns are awaited."""

    def register(handler: _Handler) -> _Handler:
        _COMMANDS[handler] = options
        return handler

    return register


@_command(*_TARGET_OPTIONS, "--screener", "--profiles", "--format", "--quote-limit")
def refresh_universe(run: _Run) -> None:
    """Overwrite the ticker universe with the quoted coins that have a profile."""
    quotes, profiles = (
        run.read(path, schemas.PAYLOADS)
        for path in (run.options.screener, run.options.profiles)
    )
    universe.refresh_universe(
        quotes, profiles, run.catalog.universe(), run.options.quote_limit
    )


@_command(*_TARGET_OPTIONS, "--screener", "--archive", "--format")
def merge_history(run: _Run) -> None:
    """Merge screener responses into the history of coin listings and names."""
    universe.merge_history(
        run.quotes, run.catalog.listings(), run.catalog.universe_history()
    )


@_command(*_TARGET_OPTIONS, "--screener", "--archive", "--format")
def build_index(run: _Run) -> None:
    """Rebuild the daily market-cap-weighted index of the tickers in the price table."""
    market.build_index(
        run.catalog.prices().read(), run.quotes, run.catalog.market_index()
    )


@_command(*_TARGET_OPTIONS, "--bars", "--format")
def load_bars(run: _Run) -> None:
    """Write one validated bar per ticker and day, and quarantine invalid rows."""
    prices.load_bars(run.bars, run.catalog.bars(), run.catalog.rejected_bars())


@_command(
    *_TARGET_OPTIONS,
    "--bars",
    "--format",
    "--carry-columns",
    "--as-of",
    *_SCREENING_OPTIONS
)
def backfill(run: _Run) -> None:
    """Overwrite the price table and snapshot with the history of tickers that pass screening."""
    coins = run.catalog.universe().read()
    targets = (run.catalog.prices(), run.catalog.snapshot())
    prices.backfill(
        coins, run.bars, *targets, run.options.as_of, run.screens, **run.price_options
    )


@_command(
    *_TARGET_OPTIONS,
    "--bars",
    "--format",
    "--carry-columns",
    "--as-of",
    "--span",
    "--newest-only"
)
def daily_update(run: _Run) -> None:
    """Append new bars for tracked tickers and refresh the snapshot, unless it is already up to date."""
    catalog, options = run.catalog, run.options
    targets = catalog.prices(), catalog.snapshot()
    prices.daily_update(
        run.bars,
        *targets,
        options.as_of,
        options.span,
        options.newest_only,
        **run.price_options
    )


@_command(*_TARGET_OPTIONS, "--snapshots", "--bars", "--format", "--as-of")
def take_over(run: _Run) -> None:
    """Bootstrap the price table from another deployment's latest complete snapshot, then run a daily update."""
    catalog = run.catalog
    lines = read_latest_snapshot(run.spark, run.options.snapshots)
    prices.bootstrap_from_snapshot(
        lines,
        run.bars,
        catalog.prices(),
        catalog.snapshot(),
        run.options.as_of,
        Tails(catalog),
    )


@_command(*_TARGET_OPTIONS, "--bars", "--format", "--since", "--as-of")
def catch_up(run: _Run) -> None:
    """Run the daily update for each day from --since to --as-of."""
    since = run.options.since
    until = run.options.as_of
    run_times = [
        since + timedelta(days=offset) for offset in range((until - since).days + 1)
    ]
    prices.catch_up(
        run.bars,
        run.catalog.prices(),
        run.catalog.snapshot(),
        run_times,
        Tails(run.catalog),
    )


@_command(
    *_TARGET_OPTIONS,
    "--bars",
    "--format",
    "--carry-columns",
    "--as-of",
    *_SCREENING_OPTIONS
)
def add_new_tickers(run: _Run) -> None:
    """Backfill and track the tickers that now pass screening."""
    coins = run.catalog.universe().read()
    targets = (run.catalog.prices(), run.catalog.snapshot())
    prices.add_new_tickers(
        coins, run.bars, *targets, run.options.as_of, run.screens, **run.price_options
    )


@_command(*_TARGET_OPTIONS, "--bars", "--format", "--carry-columns")
def apply_corrections(run: _Run) -> None:
    """Upsert late and corrected bars into the price table and recompute the indicators."""
    prices.apply_corrections(run.bars, run.catalog.prices(), Tails(run.catalog))


@_command(*_TARGET_OPTIONS)
def restate_prices(run: _Run) -> None:
    """Rewrite the price rows whose indicators became stale after an earlier gap was backfilled."""
    prices.restate_prices(run.catalog.prices(), Tails(run.catalog))


@_command(
    *_TARGET_OPTIONS,
    "--landing",
    "--since",
    "--as-of",
    "--quote-limit",
    *_SCREENING_OPTIONS
)
def run_chain(run: _Run) -> None:
    """Refresh the universe, backfill as of --since, and run a daily update as of --as-of."""
    landing = Landing(run.spark, run.options.landing)
    options = run.options
    prices.run_pipeline(
        landing,
        run.catalog,
        options.since,
        options.as_of,
        run.screens,
        options.quote_limit,
    )


@_command(
    *_TARGET_OPTIONS, "--pages", "--format", "--as-of", "--by-day", *_SITE_OPTIONS
)
def ingest_news(run: _Run) -> None:
    """Publish and store new articles from the listing pages."""
    store = run.catalog.articles()
    topic = run.catalog.topic()
    if run.options.by_day:
        with staged(extract_new_cards(run.pages, run.site)) as cards:
            news.ingest_by_day(cards, store, topic, run.options.as_of, run.site)
    else:
        news.ingest_news(run.pages, store, topic, run.options.as_of, run.site)


@_command(*_TARGET_OPTIONS)
def compact_news(run: _Run) -> None:
    """Rewrite the article store, deduplicating by URL."""
    news.compact_store(run.catalog.articles(), run.catalog.rejected_articles())


@_command(*_TARGET_OPTIONS, "--pages", "--format", *_SITE_OPTIONS)
def refresh_reach(run: _Run) -> None:
    """Merge the latest titles and view counts into the article store."""
    news.refresh_reach(run.pages, run.catalog.articles(), run.site)


@_command(*_TARGET_OPTIONS)
def publish_missing(run: _Run) -> None:
    """Publish the stored articles that are missing from the topic."""
    news.publish_missing(run.catalog.articles().read(), run.catalog.topic())


@_command(*_TARGET_OPTIONS, "--bars", "--history", "--format", "--interval")
def stream_indicators(run: _Run) -> list[StreamingQuery]:
    """Stream incoming bars and their indicators into the price table."""
    stream = IndicatorStream(run.catalog)
    if run.options.history:
        stream.load_history(run.read(run.options.history, schemas.LANDED_BARS))
    return [
        stream.start(
            run.follow(run.options.bars, schemas.LANDED_BARS), run.options.interval
        )
    ]


@_command(*_TARGET_OPTIONS, "--bars", "--format", "--interval")
def stream_snapshot(run: _Run) -> list[StreamingQuery]:
    """Maintain a snapshot of the latest 30 bars per ticker as new bars arrive."""
    catalog = run.catalog
    bars = run.follow(run.options.bars, schemas.LANDED_BARS)
    checkpoint = catalog.checkpoint("snapshot")
    return [
        start_snapshot_stream(
            bars, catalog.live_snapshot(), checkpoint, run.options.interval
        )
    ]


@_command(*_TARGET_OPTIONS, "--pages", "--format", "--interval", *_SITE_OPTIONS)
def stream_news(run: _Run) -> list[StreamingQuery]:
    """Publish and store new articles as listing pages arrive."""
    catalog = run.catalog
    pages = run.follow(run.options.pages, schemas.LISTING_PAGES)
    store = catalog.articles()
    topic = catalog.topic()
    checkpoint = catalog.checkpoint("news")
    return [
        start_news_ingest(
            pages, store, topic, checkpoint, run.site, run.options.interval
        )
    ]


@_command(*_TARGET_OPTIONS, "--messages", "--format", "--interval")
def stream_work_list(run: _Run) -> list[StreamingQuery]:
    """Consume the article topic into a work list with one entry per article."""
    catalog = run.catalog
    if run.options.messages:
        messages = run.follow(run.options.messages, schemas.TOPIC_MESSAGES)
    else:
        messages = read_kafka_stream(run.spark, catalog.kafka_options())
    work_list = catalog.work_list()
    rejected = catalog.rejected_messages()
    return start_work_list(
        messages,
        work_list,
        rejected,
        catalog.checkpoint("work_list"),
        run.options.interval,
    )


@_command(*_TARGET_OPTIONS, "--pages", "--format", "--interval")
def stream_crawl_progress(run: _Run) -> list[StreamingQuery]:
    """Maintain hourly counts of page captures and articles per tag."""
    catalog = run.catalog
    pages = run.follow(run.options.pages, schemas.LISTING_PAGES)
    checkpoint = catalog.checkpoint("crawl_progress")
    return [
        start_crawl_progress(
            pages, catalog.crawl_progress(), checkpoint, run.options.interval
        )
    ]


@_command(*_TARGET_OPTIONS, "--table", "--source", "--format")
def import_table(run: _Run) -> None:
    """Overwrite a table from existing files, such as a CSV snapshot in either layout."""
    table = getattr(run.catalog, run.options.table)()
    table.replace(run.read(run.options.source, table.schema))


@_command(*_TARGET_OPTIONS, "--table")
def rewrite_table(run: _Run) -> None:
    """Compact a table's small writes into one so that the older ones can be expired."""
    table = getattr(run.catalog, run.options.table)()
    table.replace(table.read())


@_command("--query", "--landing", "--output", "--format")
def report(run: _Run) -> None:
    """Run a named query against the landing tables."""
    result = discover_queries()[run.options.query](run.spark, run.options.landing)
    if run.options.output:
        formats.write_files(result, run.options.output, run.options.format)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page, which is otherwise off",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, defaulting to the session configured by ``spark-submit``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    await_all(
        options.handler(_Run(spark or get_spark_session(options.spark_ui), options))
        or []
    )
