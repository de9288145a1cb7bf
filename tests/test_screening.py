"""Boundary tests for the age, history length and gap screening rules."""

import random
from datetime import UTC, date, datetime, time, timedelta

import pytest

from tests.builders import (
    NOON,
    TODAY,
    march_datetime,
    history,
    make_landed_bars_df,
    make_landed_bar,
    make_universe_df,
)
from tests.comparing import collect_sorted_values
from tickerloom.operators.screening import (
    Screens,
    build_funnel,
    missing_days,
    screen_monthly,
    screen_tickers,
)


def exclude_dates(rows, *dates):
    return [row for row in rows if row["date"] not in dates]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        *history("FULL", 365),
        *history("SHORT", 364),
        make_landed_bar("SHORT", "2024-03-11"),
        make_landed_bar("SHORT", None),
        *history("REPEAT", 364),
        make_landed_bar("REPEAT", TODAY, None),
        *exclude_dates(history("ONE_GAP", 400), "2024-03-10"),
        *exclude_dates(history("TWO_GAPS", 400), "2024-02-11", "2024-03-10"),
        *exclude_dates(history("OLD_GAP", 400), "2024-02-10", "2024-03-10"),
        *history("DEAD", 400, date(2023, 12, 31)),
        *history("unlisted", 400),
    ]
    start_dates = {
        "EDGE": date(2023, 3, 10),
        "YOUNG": date(2023, 3, 11),
        "UNDATED": None,
    }
    tickers = [
        "FULL",
        "SHORT",
        "REPEAT",
        "ONE_GAP",
        "TWO_GAPS",
        "OLD_GAP",
        "DEAD",
        "UNLISTED",
    ]
    return screen_tickers(
        make_universe_df(spark, *tickers, **start_dates),
        make_landed_bars_df(spark, rows),
        NOON,
    )


def test_assigns_verdict_per_ticker(verdicts):
    assert collect_sorted_values(
        verdicts, "ticker", "dated_rows", "missing_days", "verdict"
    ) == [
        ("DEAD", 400, 29, "recent_gaps"),
        ("EDGE", 0, 29, "no_bars"),
        ("FULL", 365, 0, "kept"),
        ("OLD_GAP", 398, 1, "kept"),
        ("ONE_GAP", 399, 1, "kept"),
        ("REPEAT", 365, 0, "kept"),
        ("SHORT", 364, 0, "short_history"),
        ("TWO_GAPS", 398, 2, "recent_gaps"),
        ("UNDATED", 0, 29, "too_young"),
        ("UNLISTED", 0, 29, "no_bars"),
        ("YOUNG", 0, 29, "too_young"),
    ]


def test_funnel_has_five_stages_even_without_tickers(verdicts):
    assert collect_sorted_values(build_funnel(verdicts), "stage_no", "tickers") == [
        (1, 11),
        (2, 9),
        (3, 7),
        (4, 6),
        (5, 4),
    ]
    assert collect_sorted_values(build_funnel(verdicts.limit(0)), "tickers") == [0] * 5


def test_rejects_ticker_at_exactly_minimum_age(spark):
    universe_df = make_universe_df(spark, EDGE=date(2023, 3, 10))
    assert collect_sorted_values(
        screen_tickers(
            universe_df, make_landed_bars_df(spark, []), march_datetime(10, 0)
        ),
        "verdict",
    ) == ["too_young"]


@pytest.mark.parametrize("days", [29, 63, 64, 130])
def test_finds_missing_days_for_any_window_length(spark, days):
    rows = (
        random.Random(days).sample(history("A", 150), 100)
        + history("FULL", 150)
        + [make_landed_bar("NONE", None)]
    )
    window_dates = {TODAY - timedelta(days=offset) for offset in range(days)}
    missing_by_ticker = {
        "A": window_dates - {date.fromisoformat(row["date"]) for row in rows[:100]},
        "NONE": window_dates,
    }
    expected = sorted(
        (ticker, day, len(missing_dates))
        for ticker, missing_dates in missing_by_ticker.items()
        for day in missing_dates
    )
    missing_df = missing_days(make_landed_bars_df(spark, rows), TODAY, days)
    assert (
        collect_sorted_values(missing_df, "ticker", "missing_date", "missing_days")
        == expected
    )


@pytest.mark.parametrize("coverage_days", [10, 29, 70])
def test_monthly_screen_matches_screening_at_each_month_end(spark, coverage_days):
    thresholds = Screens(min_age_days=60, min_rows=50, coverage_days=coverage_days)
    month_ends = [
        date(2022, 12, 31),
        date(2023, 1, 31),
        date(2023, 2, 28),
        date(2023, 3, 31),
        date(2023, 4, 30),
    ]
    rows = exclude_dates(
        history("JANUARY", 220, month_ends[-1]), "2023-01-31", "2023-02-25"
    ) + history("LATE", 220, month_ends[-1])
    for ticker in "ABCDEF":
        rows += random.Random(ticker).sample(history(ticker, 190, month_ends[-1]), 183)
    universe_df = make_universe_df(spark, "JANUARY", *"ABCDEF", LATE=date(2022, 12, 30))
    prices_df = make_landed_bars_df(spark, rows)

    expected, previous_tickers = [], set()
    for month_end in month_ends:
        passed_df = screen_tickers(
            universe_df,
            prices_df,
            datetime.combine(month_end, time(12), UTC),
            thresholds,
        ).filter("verdict = 'kept'")
        passed_rows = collect_sorted_values(
            passed_df, "ticker", "dated_rows", "missing_days"
        )
        expected += [
            (month_end, *row, row[0] not in previous_tickers) for row in passed_rows
        ]
        previous_tickers = {row[0] for row in passed_rows}
    monthly_df = screen_monthly(
        universe_df, prices_df, month_ends[0], month_ends[-1], thresholds
    )
    assert collect_sorted_values(monthly_df, *monthly_df.columns) == expected
