"""End-to-end tests for the price jobs: output, failure recovery and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    SimulatedJobFailure,
    to_bar_rows,
    march_datetime,
    bars,
    history,
    make_landed_bars_df,
    march_date,
    stop,
    make_universe_df,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.plain_indicators import with_indicators
from tickerloom.operators.indicators import add_indicators
from tickerloom.operators.screening import Screens
from tickerloom.plans.prices import (
    add_new_tickers,
    apply_corrections,
    backfill,
    catch_up,
    daily_update,
    restate_prices,
    run_pipeline,
    bootstrap_from_snapshot,
)
from tickerloom.plans.tails import Tails
from tickerloom.queries.prices_sql import PIPELINE_PRICES
from tickerloom.sources.landing import Landing

SCREENS = Screens(min_rows=40)
GAP_DAY = "2024-03-01"
STORED = history("A", 60) + [row for row in history("B", 50) if row["date"] != GAP_DAY]


def get_latest_bars(rows, count=30):
    rows_by_symbol = {
        row["symbol"]: sorted(
            (r for r in rows if r["symbol"] == row["symbol"]), key=day_of
        )
        for row in rows
    }
    return to_bar_rows(
        [row for series in rows_by_symbol.values() for row in series[-count:]]
    )


def day_of(row):
    return row["date"]


def expected_indicator_rows(stored_rows, new_rows):
    """Return the new bars with indicators computed over the stored and new rows combined."""
    keys = {(bar["ticker"], bar["date"]) for bar in to_bar_rows(new_rows)}
    return [
        row
        for row in with_indicators(to_bar_rows(stored_rows + new_rows))
        if (row["ticker"], row["date"]) in keys
    ]


def run_backfill(spark, prices, snapshot):
    universe_df = make_universe_df(spark, "A", "B", "SHORT")
    rows = STORED + history("SHORT", 39) + history("A", 1, march_date(11))
    return backfill(
        universe_df, make_landed_bars_df(spark, rows), prices, snapshot, NOON, SCREENS
    )


@pytest.fixture
def tables(spark, catalog):
    run_backfill(spark, catalog.prices(), catalog.snapshot())
    return catalog.prices(), catalog.snapshot()


def test_backfill_recovers_from_failure_between_writes(spark, catalog):
    failing_snapshot = catalog.snapshot()
    failing_snapshot.replace = stop
    with pytest.raises(SimulatedJobFailure):
        run_backfill(spark, catalog.prices(), failing_snapshot)
    assert catalog.snapshot().read().isEmpty()

    run = run_backfill(spark, catalog.prices(), catalog.snapshot())
    assert list(run.tickers_left.values()) == [3, 3, 3, 2, 2]
    assert_same_rows(catalog.prices().read(), with_indicators(to_bar_rows(STORED)))
    assert_same_rows(catalog.snapshot().read(), get_latest_bars(STORED))


def test_daily_update_extends_history_without_changing_stored_rows(spark, tables):
    prices, snapshot = tables
    original_rows = collect_rows(prices.read())
    new_rows = (
        history("A", 2, march_date(12))
        + history("B", 1, march_date(11))
        + history("B", 1, march_date(1))
    )
    ignored_rows = (
        history("A", 5, volume=10**6)
        + history("A", 1, march_date(13))
        + history("UNTRACKED", 3, march_date(12))
    )

    run = daily_update(
        make_landed_bars_df(spark, new_rows + new_rows + ignored_rows),
        prices,
        snapshot,
        march_datetime(12),
    )

    expected = expected_indicator_rows(STORED, new_rows)
    assert (run.skipped, run.tickers) == (False, 2)
    assert_same_rows(run.appended, expected)
    assert_same_rows(prices.read(), original_rows + expected)
    assert_same_rows(snapshot.read(), get_latest_bars(STORED + new_rows))


def test_restate_recomputes_rows_after_filled_gap(spark, tables):
    prices, snapshot = tables
    new_rows = (
        history("A", 1, march_date(11))
        + history("B", 1, march_date(11))
        + history("B", 1, march_date(1))
    )
    daily_update(
        make_landed_bars_df(spark, new_rows), prices, snapshot, march_datetime(12)
    )
    assert collect_sorted_values(restate_prices(prices), "ticker", "date") == [
        ("B", march_date(day)) for day in range(2, 11)
    ]
    assert_same_rows(prices.read(), with_indicators(to_bar_rows(STORED + new_rows)))
    assert restate_prices(prices).isEmpty()


def test_daily_update_skips_writes_when_snapshot_is_fresh(spark, tables):
    prices, snapshot = tables
    prices.append = snapshot.replace = stop
    run = daily_update(
        make_landed_bars_df(spark, history("B", 20)), prices, snapshot, NOON
    )
    assert (
        run.skipped
        and run.appended.isEmpty()
        and run.appended.columns == prices.schema.names
    )


def test_daily_update_retry_does_not_duplicate_appended_rows(spark, catalog, tables):
    prices, failing_snapshot = tables
    failing_snapshot.replace = stop
    new_rows = history("A", 2, march_date(12))
    with pytest.raises(SimulatedJobFailure):
        daily_update(
            make_landed_bars_df(spark, new_rows),
            prices,
            failing_snapshot,
            march_datetime(12),
        )
    assert_same_rows(catalog.snapshot().read(), get_latest_bars(STORED))

    rerun = daily_update(
        make_landed_bars_df(spark, new_rows),
        prices,
        catalog.snapshot(),
        march_datetime(12),
    )
    assert (rerun.skipped, rerun.tickers) == (False, 0)
    assert_same_rows(prices.read(), with_indicators(to_bar_rows(STORED + new_rows)))
    assert_same_rows(catalog.snapshot().read(), get_latest_bars(STORED + new_rows))


def test_one_month_mode_resets_indicators_and_appends_only_latest_bar(spark, tables):
    prices, snapshot = tables
    fetched_df = make_landed_bars_df(
        spark, history("A", 45, march_date(17)) + history("B", 45)
    )
    month_rows = history("A", 29, march_date(17)) + history("B", 22)

    run = daily_update(
        fetched_df, prices, snapshot, march_datetime(18), span="1mo", newest_only=True
    )
    assert_same_rows(
        run.appended,
        [
            row
            for row in with_indicators(to_bar_rows(month_rows))
            if row["date"] == march_date(17)
        ],
    )
    assert_same_rows(snapshot.read(), to_bar_rows(month_rows))
    assert (
        daily_update(
            fetched_df,
            prices,
            snapshot,
            march_datetime(18),
            span="1mo",
            newest_only=True,
        ).tickers
        == 0
    )


def test_catch_up_skips_sunday_and_loads_its_bar_on_next_run(spark, tables):
    fetched_rows = [
        row
        for day in (16, 17, 18)
        for row in history("A", 10, march_date(day), fetched_at=march_datetime(day, 6))
    ]
    runs = catch_up(
        make_landed_bars_df(spark, fetched_rows),
        *tables,
        [
            march_datetime(15),
            march_datetime(16),
            march_datetime(17),
            march_datetime(18),
        ],
    )
    assert [(run.skipped, run.appended.count()) for run in runs] == [
        (False, 0),
        (False, 6),
        (True, 0),
        (False, 2),
    ]
    assert_same_rows(
        tables[0].read(),
        with_indicators(to_bar_rows(STORED + history("A", 8, march_date(18)))),
    )


class TestTails:
    OLD_GAP = history("LONG", 1, date(2023, 10, 1))
    RECENT_GAP = history("LONG", 1, march_date(6))
    STORED = (
        history("LONG", 4)
        + history("LONG", 156, march_date(5))
        + history("LONG", 50, date(2023, 9, 30))
    )
    STORED += history("YOUNG", 20)

    @pytest.fixture
    def run_day(self, spark, catalog):
        """Return a daily job runner after warming the tail cache (34 + 6 bars per ticker) with an empty run."""
        catalog.prices().replace(add_indicators(bars(spark, self.STORED)))
        catalog.snapshot().replace(bars(spark, self.STORED))

        def run_daily_update(fetched_rows, prices=None):
            tables = prices or catalog.prices(), catalog.snapshot()
            return daily_update(
                make_landed_bars_df(spark, fetched_rows),
                *tables,
                march_datetime(20),
                tails=Tails(catalog, reach=6),
            ).appended

        assert run_daily_update([]).isEmpty()
        return run_daily_update

    def test_bars_within_cached_range_skip_price_table_read(self, catalog, run_day):
        unreadable_prices = catalog.prices()
        unreadable_prices.read = unreadable_prices.read_near = stop
        first_batch = (
            self.RECENT_GAP
            + history("LONG", 2, march_date(12))
            + history("YOUNG", 1, date(2020, 1, 1))
        )
        second_batch = history("LONG", 1, march_date(13))
        assert_same_rows(
            run_day(first_batch + history("LONG", 3), unreadable_prices),
            expected_indicator_rows(self.STORED, first_batch),
        )
        assert_same_rows(
            run_day(second_batch, unreadable_prices),
            expected_indicator_rows(self.STORED + first_batch, second_batch),
        )
        assert_same_rows(
            catalog.snapshot().read(),
            get_latest_bars(self.STORED + first_batch + second_batch),
        )

    def test_bars_outside_cached_range_fall_back_to_price_table(self, run_day):
        new_rows = self.OLD_GAP + history("LONG", 1, march_date(11))
        assert_same_rows(
            run_day(new_rows + self.STORED),
            expected_indicator_rows(self.STORED, new_rows),
        )

    def test_already_stored_old_bar_does_not_load_full_history(
        self, spark, catalog, run_day
    ):
        tail_cache = Tails(catalog, reach=6)
        prices = catalog.prices()
        tracked_df = catalog.snapshot().read()
        prices.read = stop
        assert (
            tail_cache.histories(
                prices, bars(spark, history("LONG", 1, date(2023, 9, 1))), tracked_df
            ).count()
            == 40 + 20
        )
        assert tail_cache.histories(
            prices, bars(spark, self.OLD_GAP), tracked_df
        ).count() == len(self.STORED)

    def test_daily_update_skips_price_table_read_when_other_jobs_maintain_cache(
        self, spark, catalog
    ):
        tail_cache, unreadable_prices, stored_rows = (
            Tails(catalog, reach=6),
            catalog.prices(),
            self.STORED,
        )
        unreadable_prices.read = unreadable_prices.read_near = stop
        job_args = (
            catalog.prices(),
            catalog.snapshot(),
            NOON,
            Screens(min_rows=1, max_missing_days=9),
            tail_cache,
        )
        corrected_rows = history("LONG", 50, date(2023, 9, 30), volume=1)

        def run_and_check_daily_update(new_rows):
            run = daily_update(
                make_landed_bars_df(spark, new_rows),
                unreadable_prices,
                catalog.snapshot(),
                march_datetime(20),
                tails=tail_cache,
            )
            assert_same_rows(
                run.appended, expected_indicator_rows(stored_rows, new_rows)
            )
            return stored_rows + new_rows

        backfill(
            make_universe_df(spark, "LONG"),
            make_landed_bars_df(spark, stored_rows),
            *job_args,
        )
        stored_rows = run_and_check_daily_update(history("LONG", 1, march_date(11)))
        add_new_tickers(
            make_universe_df(spark, "YOUNG"),
            make_landed_bars_df(spark, stored_rows),
            *job_args,
        )
        apply_corrections(
            make_landed_bars_df(spark, corrected_rows), catalog.prices(), tail_cache
        )
        assert apply_corrections(
            make_landed_bars_df(spark, corrected_rows), catalog.prices()
        ).isEmpty()
        stored_rows = list(
            {
                (row["symbol"], row["date"]): row
                for row in stored_rows + corrected_rows
            }.values()
        )
        run_and_check_daily_update(
            history("LONG", 1, march_date(12)) + history("YOUNG", 2, march_date(12))
        )

    def test_backfill_builds_cache_without_rereading_price_table(self, spark, catalog):
        tail_cache = Tails(catalog, reach=6)
        unreadable_prices = catalog.prices()
        thresholds = Screens(min_rows=1, max_missing_days=9)
        unreadable_prices.read = unreadable_prices.read_near = stop
        sources = make_universe_df(spark, "LONG", "YOUNG"), make_landed_bars_df(
            spark, self.STORED
        )
        run = backfill(
            *sources,
            unreadable_prices,
            catalog.snapshot(),
            NOON,
            thresholds,
            tail_cache,
        )
        prices = catalog.prices()
        empty_df = bars(spark, [])
        assert run.rows.columns == prices.read().columns == prices.schema.names
        assert sorted(
            tail_cache.histories(prices, empty_df, empty_df).collect()
        ) == sorted(tail_cache.rebuild(prices).collect())

    def test_daily_update_saves_indicator_state_only_at_resume_points(
        self, run_day, monkeypatch
    ):
        state_positions = []

        def fake_save(tail_cache, state_df, prices):
            state_positions.extend(
                collect_sorted_values(
                    state_df.filter("indicator_state IS NOT NULL"),
                    "ticker",
                    "later_bars",
                )
            )

        monkeypatch.setattr(Tails, "save", fake_save)
        run_day(history("LONG", 1, march_date(11)))
        assert state_positions == [("LONG", 0), ("LONG", 39)]

    def test_refetching_stored_bars_of_any_age_skips_indicator_computation(
        self, catalog, run_day, monkeypatch
    ):
        monkeypatch.setattr(
            "tickerloom.plans.prices.with_state", lambda *args, **kwargs: stop()
        )
        assert run_day(self.STORED).isEmpty()
        assert_same_rows(catalog.snapshot().read(), get_latest_bars(self.STORED))

    def test_stored_bars_older_than_cached_range_are_not_duplicated(self, run_day):
        new_rows = history("LONG", 1, march_date(11))
        assert_same_rows(
            run_day(self.STORED + new_rows),
            expected_indicator_rows(self.STORED, new_rows),
        )

    def test_write_by_another_job_invalidates_cache(self, spark, catalog, run_day):
        corrected_rows = history("LONG", 50, date(2023, 9, 30), volume=1)
        apply_corrections(make_landed_bars_df(spark, corrected_rows), catalog.prices())
        stored_rows = list(
            {
                (row["symbol"], row["date"]): row
                for row in self.STORED + corrected_rows
            }.values()
        )
        new_rows = history("LONG", 1, march_date(11))
        assert_same_rows(
            run_day(new_rows), expected_indicator_rows(stored_rows, new_rows)
        )


def test_add_new_tickers_is_idempotent_after_failure(spark, catalog, tables):
    prices, failing_snapshot = tables
    failing_snapshot.replace = stop
    expected_rows = STORED + history("NEW", 45)
    sources = make_universe_df(spark, "B", "NEW", "SHORT"), make_landed_bars_df(
        spark, expected_rows + history("SHORT", 39)
    )
    with pytest.raises(SimulatedJobFailure):
        add_new_tickers(*sources, prices, failing_snapshot, NOON, SCREENS)
    assert add_new_tickers(
        *sources, prices, catalog.snapshot(), NOON, SCREENS
    ).isEmpty()
    assert_same_rows(prices.read(), with_indicators(to_bar_rows(expected_rows)))
    assert_same_rows(catalog.snapshot().read(), get_latest_bars(expected_rows))


def test_corrections_restate_all_rows_from_earliest_change(spark, tables):
    prices, _ = tables
    corrected_rows = history(
        "A", 1, march_date(8), volume=0, adjclose=None, fetched_at=march_datetime(12)
    )
    late_rows = history("A", 1, march_date(11)) + history("UNKNOWN", 1)
    fetched_df = make_landed_bars_df(
        spark,
        history("A", 1, march_date(8), volume=10**6)
        + corrected_rows
        + late_rows
        + history("B", 5),
    )

    assert collect_sorted_values(
        apply_corrections(fetched_df, prices), "ticker", "date", "action"
    ) == [
        ("A", march_date(8), "replaced"),
        ("A", march_date(9), "restated"),
        ("A", march_date(10), "restated"),
        ("A", march_date(11), "inserted"),
        ("UNKNOWN", march_date(10), "inserted"),
    ]
    merged_by_key = {
        (row["symbol"], row["date"]): row for row in STORED + corrected_rows + late_rows
    }
    assert_same_rows(
        prices.read(), with_indicators(to_bar_rows(list(merged_by_key.values())))
    )
    assert apply_corrections(fetched_df, prices).isEmpty()


def test_extra_provider_columns_evolve_schema_and_survive_corrections(spark, catalog):
    def make_bars_with_column(rows, name, value):
        return make_landed_bars_df(spark, rows).withColumn(name, F.lit(value))

    tied_df = make_bars_with_column(history("A", 45), "the venue", "x").union(
        make_bars_with_column(history("A", 1), "the venue", "y")
    )
    options = {"tails": Tails(catalog), "carry_columns": True}
    backfill(
        make_universe_df(spark, "A"),
        tied_df,
        catalog.prices(),
        catalog.snapshot(),
        NOON,
        SCREENS,
        **options,
    )
    fetched_df = make_bars_with_column(
        history("A", 3, march_date(11)), "trades", 5
    ).withColumn("daily_return", F.lit("not ours"))
    daily_update(
        fetched_df, catalog.prices(), catalog.snapshot(), march_datetime(12), **options
    )
    corrected_rows = history("A", 1, march_date(8), volume=1)
    apply_corrections(make_landed_bars_df(spark, corrected_rows), catalog.prices())

    prices_df = catalog.prices().read()
    assert collect_sorted_values(prices_df, "date", "`the venue`", "trades")[-5:] == [
        (march_date(7), "x", None),
        (march_date(8), None, None),
        (march_date(9), "x", None),
        (march_date(10), "y", None),
        (march_date(11), None, 5),
    ]
    expected = with_indicators(
        to_bar_rows(
            history("A", 42, march_date(7))
            + corrected_rows
            + history("A", 3, march_date(11))
        )
    )
    assert_same_rows(prices_df.drop("fetched_at", "the venue", "trades"), expected)


def test_bootstrap_from_snapshot_is_idempotent_after_failure(spark, catalog):
    historical_rows = history("A", 30)
    new_rows = history("A", 2, march_date(12)) + history(
        "UNREADABLE", 1, march_date(12)
    )
    snapshot_df = bars(
        spark,
        historical_rows * 2 + history("UNREADABLE", 1, volume=None) + history(None, 1),
    )
    fetched_df = make_landed_bars_df(spark, new_rows + history("UNTRACKED", 1))
    failing_snapshot = catalog.snapshot()
    failing_snapshot.replace = stop
    with pytest.raises(SimulatedJobFailure):
        bootstrap_from_snapshot(
            snapshot_df,
            fetched_df,
            catalog.prices(),
            failing_snapshot,
            march_datetime(13),
        )
    for _ in range(2):
        bootstrap_from_snapshot(
            snapshot_df,
            fetched_df,
            catalog.prices(),
            catalog.snapshot(),
            march_datetime(13),
        )
        assert_same_rows(
            catalog.prices().read(),
            with_indicators(to_bar_rows(historical_rows + new_rows)),
        )


def test_pipeline_recovers_from_failure_between_jobs(
    spark, catalog, data_root, monkeypatch
):
    landing = Landing(spark, str(data_root / "sf0.001"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            "tickerloom.plans.prices.daily_update", lambda *args, **kwargs: stop()
        )
        run_pipeline(landing, catalog, NOON, march_datetime(18))
    run_pipeline(landing, catalog, NOON, march_datetime(18))
    assert_matches_sql(
        catalog.prices().read(),
        f"SELECT * EXCLUDE (loaded_by) FROM ({PIPELINE_PRICES})",
        landing.folder,
    )
