"""The jobs that write bars, the price table and the snapshot.

Every job writes the table first and the snapshot last. A run that stops in between leaves a stale
snapshot, so the next run is not skipped, finds its rows stored already, and only rolls the snapshot.
"""

import logging
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import as_utc
from tickerloom.operators.bars import (
    SNAPSHOT_BARS,
    VALUE_COLUMNS,
    ticker_window,
    select_candidate_rows,
    clean_bars,
    clean_histories,
    deduplicate_by_latest_fetch,
    get_latest_bars,
    filter_by_tickers,
    get_provider_columns,
    get_rejected_rows,
    get_valid_rows,
)
from tickerloom.operators.indicators import (
    LATER_BARS,
    STATE,
    add_indicators,
    from_state,
    with_state,
    without_spare_state,
)
from tickerloom.operators.price_updates import (
    filter_last_month,
    compute_restated_rows,
    find_stale_rows,
    merge_new_bars,
)
from tickerloom.operators.screening import (
    Screens,
    build_funnel,
    get_passing_tickers,
    screen_tickers,
)
from tickerloom.operators.snapshots import is_fresh, get_tracked_tickers
from tickerloom.operators.universe import QUOTE_LIMIT
from tickerloom.plans.tails import Tails
from tickerloom.plans.universe import refresh_universe
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing
from tickerloom.sources.scratch import materialize, staged
from tickerloom.sources.tables import Table

log = logging.getLogger(__name__)

SPANS = ("max", "1mo")

_SNAPSHOT_PREDICATE = f"{LATER_BARS} < {SNAPSHOT_BARS}"


@dataclass(frozen=True)
class BackfillRun:
    """The written price table, and the number of tickers left after each screen."""

    rows: DataFrame
    tickers_left: dict[str, int]


@dataclass(frozen=True)
class DailyRun:
    """The rows that a daily run appended, and the number of tickers that got any."""

    as_of: datetime
    skipped: bool
    appended: DataFrame
    tickers: int


def load_bars(landed: DataFrame, bars: Table, rejected: Table) -> DataFrame:
    """Set the unusable rows aside, replace the bar table with one bar per ticker and day, and return it."""
    rejected.replace(get_rejected_rows(landed))
    return bars.replace(clean_bars(landed))


def backfill(
    universe: DataFrame,
    landed: DataFrame,
    prices: Table,
    snapshot: Table,
    as_of: datetime,
    screens: Screens = Screens(),
    tails: Tails | None = None,
    carry_columns: bool = False,
) -> BackfillRun:
    """Replace the price table and the snapshot with the histories of the tickers that pass the screens.

    Pass ``tails`` so that the first daily run need not read the table. With ``carry_columns`` each bar keeps all
    further columns of the landed row that was chosen for it.
    """
    with staged(screen_tickers(universe, landed, as_of, screens)) as verdicts:
        tickers_left = {
            row.stage: row.tickers for row in build_funnel(verdicts).collect()
        }
        log.info("Tickers left after each screen: %s", tickers_left)
        extras = _evolve_schema(prices, landed, carry_columns)
        bars = clean_histories(
            landed, as_utc(as_of).date(), extras, get_passing_tickers(verdicts)
        )
        written = prices.replace(
            add_indicators(bars, tail=tails.length if tails else 0)
        )
    rows = written.drop(LATER_BARS, STATE)
    snapshot.replace(
        tails.adopt(written, prices).filter(_SNAPSHOT_PREDICATE)
        if tails
        else get_latest_bars(rows)
    )
    return BackfillRun(rows, tickers_left)


def _prepare_bars(
    prices: Table, landed: DataFrame, as_of: datetime, carry_columns: bool
) -> DataFrame:
    """The landed bars up to ``as_of``. If they are to carry the provider's columns, the table is widened for them."""
    return clean_bars(
        landed,
        until=as_utc(as_of).date(),
        extras=_evolve_schema(prices, landed, carry_columns),
    )


def _evolve_schema(prices: Table, landed: DataFrame, carry_columns: bool) -> list[str]:
    """Widen the table for the provider's columns that the bars are to carry, and return their names."""
    extras = get_provider_columns(landed.columns) if carry_columns else []
    prices.widen([landed.schema[name] for name in extras])
    return extras


def daily_update(
    landed: DataFrame,
    prices: Table,
    snapshot: Table,
    as_of: datetime,
    span: Literal["max", "1mo"] = "max",
    newest_only: bool = False,
    tails: Tails | None = None,
    carry_columns: bool = False,
) -> DailyRun:
    """Unless the snapshot is fresh, append the tracked tickers' unstored bars and roll the snapshot.

    Stored rows never change. With ``span="max"`` the indicators continue each ticker's stored history;
    pass ``tails`` so that later runs need not read that history again. With ``"1mo"`` they start anew
    from the last month of fetched bars, which resets every running value. ``newest_only`` appends at
    most each ticker's newest fetched bar. ``carry_columns`` is as in :func:`backfill`.
    """
    if span not in SPANS:
        raise ValueError(f"span must be one of {SPANS}, not {span!r}.")
    as_of = as_utc(as_of)
    recent = snapshot.read()
    if is_fresh(recent, as_of):
        log.info("Daily run of %s skipped: the snapshot is fresh.", as_of)
        return DailyRun(as_of, True, prices.no_rows(), 0)

    # Written out, the tickers have a known size, so bars are filtered by them instead of shuffled.
    with staged(get_tracked_tickers(recent).select("ticker")) as tracked:
        extras = _evolve_schema(prices, landed, carry_columns)
        fetched = filter_by_tickers(
            clean_bars(landed, until=as_of.date(), extras=extras), tracked
        )
        if span == "1mo":
            appended, tickers = _append_without_history(
                fetched, prices, snapshot, as_of.date(), newest_only
            )
        elif tails and prices.version() is not None:
            rows = (
                get_latest_bars(fetched, 1)
                if newest_only
                else select_candidate_rows(
                    landed, [*VALUE_COLUMNS, *extras], as_of.date()
                )
            )
            appended, tickers = _append_from_tails(rows, tracked, prices, tails)
            snapshot.replace(
                filter_by_tickers(
                    tails.current(prices).filter(_SNAPSHOT_PREDICATE), tracked
                )
            )
        else:
            stored = (
                tails.histories(prices, get_valid_rows(landed), tracked)
                if tails
                else prices.read()
            )
            bars = merge_new_bars(
                filter_by_tickers(stored, tracked), fetched, newest_only
            )
            appended, tickers = _append_from_history(bars, prices, snapshot, tails)
    log.info("Daily run of %s done: %d tickers got rows.", as_of, tickers)
    return DailyRun(as_of, False, appended, tickers)


def _append_from_history(
    bars: DataFrame, prices: Table, snapshot: Table, tails: Tails | None
) -> tuple[DataFrame, int]:
    """One pass over the stored and new bars yields the rows to append, the tails and the snapshot."""
    with staged(_ends(bars, tails.length if tails else SNAPSHOT_BARS)) as ends:
        tickers = _count_tickers(ends.filter("is_new"))
        appended = (
            prices.append(from_state(ends, "is_new")) if tickers else prices.no_rows()
        )
        if tails and tickers:
            tails.save(ends, prices)
        snapshot.replace(ends.filter(_SNAPSHOT_PREDICATE))
    return appended, tickers


def _append_from_tails(
    fetched: DataFrame, tracked: DataFrame, prices: Table, tails: Tails
) -> tuple[DataFrame, int]:
    """Append the unstored bars. Only they and the tails of their own tickers go through the indicators."""
    with tails.unstored(prices, fetched, tracked) as new:
        tickers = _count_tickers(new)
        if not tickers:
            return prices.no_rows(), 0
        bars = filter_by_tickers(
            merge_new_bars(tails.histories(prices, new, new), new), new
        )
        with staged(_ends(bars, tails.length)) as ends:
            appended = prices.append(from_state(ends, "is_new"))
            tails.save(ends, prices)
    return appended, tickers


def _ends(bars: DataFrame, length: int) -> DataFrame:
    return without_spare_state(
        with_state(bars, "is_new", keep_last=length), "is_new", length
    )


def _append_without_history(
    fetched: DataFrame, prices: Table, snapshot: Table, today: date, newest_only: bool
) -> tuple[DataFrame, int]:
    with staged(filter_last_month(fetched, today)) as month:
        offered = (
            F.lead("date").over(ticker_window()).isNull()
            if newest_only
            else F.lit(True)
        )
        rows = add_indicators(month.withColumn("is_offered", offered)).filter(
            "is_offered"
        )
        appended = prices.append(
            rows.join(
                filter_last_month(prices.read_near(month), today),
                prices.keys,
                "left_anti",
            )
        )
        snapshot.replace(get_latest_bars(month))
    return appended, _count_tickers(appended)


def _count_tickers(rows: DataFrame) -> int:
    return rows.select("ticker").distinct().count()


def catch_up(
    landed: DataFrame,
    prices: Table,
    snapshot: Table,
    times: Iterable[datetime],
    tails: Tails | None = None,
) -> list[DailyRun]:
    """Run the daily update at each of ``times`` in turn, each run seeing only what was fetched by then."""
    return [
        daily_update(
            landed.filter(F.col("fetched_at") <= as_utc(time)),
            prices,
            snapshot,
            time,
            tails=tails,
        )
        for time in times
    ]


def bootstrap_from_snapshot(
    lines: DataFrame,
    landed: DataFrame,
    prices: Table,
    snapshot: Table,
    as_of: datetime,
    tails: Tails | None = None,
) -> tuple[DataFrame, DailyRun]:
    """Go on from the ``lines`` of a snapshot that another installation left, when there is no price table.

    Their bars start the table and their tickers are tracked from then on. Then one daily update is made. A table
    that has been started is left alone, so a rerun changes nothing. Returns the rows before that update, and its run.
    """
    if snapshot.read().isEmpty():
        with staged(lines) as parsed:
            if prices.read().isEmpty():
                named = parsed.filter(F.col("ticker").isNotNull()).withColumnRenamed(
                    "ticker", "symbol"
                )
                prices.replace(
                    add_indicators(
                        clean_bars(
                            named.withColumn("date", F.col("date").cast("string"))
                        )
                    )
                )
            snapshot.replace(parsed)
    return prices.read(), daily_update(landed, prices, snapshot, as_of, tails=tails)


def add_new_tickers(
    universe: DataFrame,
    landed: DataFrame,
    prices: Table,
    snapshot: Table,
    as_of: datetime,
    screens: Screens = Screens(),
    tails: Tails | None = None,
    carry_columns: bool = False,
) -> DataFrame:
    """Backfill only the tickers that pass the screens but are not tracked yet, and return their rows.

    The snapshot gains their newest bars, so the daily job tracks them from then on.
    """
    recent = snapshot.read()
    passing = get_passing_tickers(screen_tickers(universe, landed, as_of, screens))
    with staged(
        passing.join(get_tracked_tickers(recent), "ticker", "left_anti")
    ) as new:
        if new.isEmpty():
            return prices.no_rows()
        histories = filter_by_tickers(
            _prepare_bars(prices, landed, as_of, carry_columns), new
        )
        stored = filter_by_tickers(prices.read_near(new), new)
        with tails.renewing(prices, new) if tails else nullcontext():
            appended = prices.append(
                add_indicators(histories).join(stored, prices.keys, "left_anti")
            )
        added = get_latest_bars(stored.unionByName(appended).select(recent.columns))
        snapshot.replace(recent.unionByName(added))
    return appended


def apply_corrections(
    landed: DataFrame, prices: Table, tails: Tails | None = None
) -> DataFrame:
    """Upsert late and corrected bars, restate the indicators after them, and return the rows written.

    The rows carry an ``action``; see :func:`restated_rows`.
    """
    with staged(landed.selectExpr("symbol AS ticker").distinct()) as offered:
        # Joining both sides alike leaves them partitioned alike, so the stored bars are shuffled only once.
        fetched = filter_by_tickers(
            deduplicate_by_latest_fetch(get_valid_rows(landed)), offered
        )
        return _upsert(
            compute_restated_rows(
                filter_by_tickers(prices.read_near(offered), offered), fetched
            ),
            prices,
            tails,
        )


def restate_prices(prices: Table, tails: Tails | None = None) -> DataFrame:
    """Rewrite the rows whose indicators went stale when an older gap was filled, and return them."""
    return _upsert(find_stale_rows(prices.read()), prices, tails)


def _upsert(rows: DataFrame, prices: Table, tails: Tails | None) -> DataFrame:
    changes = materialize(rows)
    if not changes.isEmpty():
        with tails.renewing(prices, changes) if tails else nullcontext():
            prices.upsert(changes)
    return changes


def run_pipeline(
    landing: Landing,
    catalog: Catalog,
    backfill_as_of: datetime,
    daily_as_of: datetime,
    screens: Screens = Screens(),
    quote_limit: int = QUOTE_LIMIT,
) -> tuple[BackfillRun, DailyRun]:
    """Refresh the universe, backfill from it, and run one daily update on what the backfill wrote."""
    universe = catalog.universe()
    prices = catalog.prices()
    snapshot = catalog.snapshot()
    tails = Tails(catalog)
    refresh_universe(
        landing.screener_payloads(), landing.profile_payloads(), universe, quote_limit
    )
    backfilled = backfill(
        universe.read(),
        landing.raw_bars(),
        prices,
        snapshot,
        backfill_as_of,
        screens,
        tails,
    )
    return backfilled, daily_update(
        landing.daily_bars(), prices, snapshot, daily_as_of, tails=tails
    )
