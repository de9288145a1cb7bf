"""Tests for cleaning landed bars and for their data quality reports. The invalid rows are synthetic."""

import math

import pytest

from tests.builders import (
    march_datetime,
    bars,
    history,
    make_landed_bars_df,
    make_landed_bar,
    march_date,
    make_universe_df,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickerloom.operators import bar_quality
from tickerloom.operators.bars import clean_bars, get_latest_bars, resample_weekly
from tickerloom.plans.prices import load_bars
from tickerloom.sources import formats, schemas

DIRTY_ROWS = [
    make_landed_bar("A", "2024-03-08", 5.0, volume=1),
    make_landed_bar("A", "2024-03-08 23:00:00-05:00", 4.0, volume=2, open=None),
    make_landed_bar("A", "2024-03-08", 4.0, volume=2, open=3.5),
    make_landed_bar("A", "2024-03-08", 9.0, volume=3, high=math.inf),
    make_landed_bar("A", "2024-03-09", 0.0, adjclose=math.nan),
    make_landed_bar("A", "2024-03-09", 0.0, adjclose=math.nan),
    make_landed_bar("A", "2024-03-10", None),
    make_landed_bar("A", "2024-03-11", volume=None),
    make_landed_bar("a", "NaT"),
]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_load_bars_deduplicates_by_day_and_records_rejection_reasons(
    spark, catalog, tmp_path, file_format
):
    formats.write_files(
        make_landed_bars_df(spark, DIRTY_ROWS), str(tmp_path / "landed"), file_format
    )
    landed_df = formats.read_files(
        spark, str(tmp_path / "landed"), schemas.LANDED_BARS, file_format
    )
    written_df = load_bars(landed_df, catalog.bars(), catalog.rejected_bars())
    assert collect_sorted_values(
        written_df, "ticker", "date", "open", "close", "volume", "adjclose"
    ) == [
        ("A", march_date(8), 3.5, 4.0, 2, 4.0),
        ("A", march_date(9), 0.0, 0.0, 100, None),
    ]
    assert collect_sorted_values(
        catalog.rejected_bars().read(), "date", "reason", "fetched_at"
    ) == [
        ("2024-03-08", "no_high", march_datetime(10, 6)),
        ("2024-03-10", "no_close", march_datetime(10, 6)),
        ("2024-03-11", "no_volume", march_datetime(10, 6)),
        ("NaT", "no_date", march_datetime(10, 6)),
    ]


@pytest.mark.parametrize("values", [["close"], ["low", "volume"], ["open"]])
def test_clean_bars_keeps_same_rows_for_column_subset(spark, values):
    landed_df = make_landed_bars_df(spark, DIRTY_ROWS)
    assert collect_sorted_values(
        clean_bars(landed_df, values), "date", *values
    ) == collect_sorted_values(clean_bars(landed_df), "date", *values)


def test_quality_report_accounts_for_every_row(spark):
    report_df = bar_quality.build_quality_report(make_landed_bars_df(spark, DIRTY_ROWS))
    assert collect_sorted_values(report_df, *report_df.columns) == [
        ("A", 8, 0, 3, 3, 2, 1, 1, march_date(8), march_date(9)),
        ("a", 1, 1, 0, 0, 0, 0, 0, None, None),
    ]


def test_latest_bars_include_stale_tickers(spark):
    bars_df = bars(spark, history("LIVE", 5) + history("DEAD", 1, march_date(1)))
    assert collect_sorted_values(get_latest_bars(bars_df, 2), "date") == [
        march_date(1),
        march_date(9),
        march_date(10),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_clean_bars_newest_option_matches_get_latest_bars(spark, partitions):
    landed_df = make_landed_bars_df(
        spark, DIRTY_ROWS * 3 + history("A", 9, march_date(7)) + history("B", 2)
    ).repartition(partitions)
    assert_same_rows(
        clean_bars(landed_df, newest=3), get_latest_bars(clean_bars(landed_df), 3)
    )


def test_gaps_are_reported_only_between_existing_bars(spark):
    rows = [
        make_landed_bar("A", march_date(day), float(day)) for day in (1, 2, 4, 9)
    ] + [make_landed_bar("B", march_date(20))]
    gaps_df = bar_quality.history_gaps(bars(spark, rows))
    assert collect_sorted_values(gaps_df, *gaps_df.columns) == [
        ("A", march_date(3), march_date(3), 1, 2.0, 4.0),
        ("A", march_date(5), march_date(8), 4, 4.0, 9.0),
    ]


def test_reverted_change_counts_as_two_revisions(spark):
    closes = {11: 1.0, 12: 2.0, 13: 1.0, 14: 1.0}
    rows = [
        make_landed_bar("A", march_date(9), close, fetched_at=march_datetime(day))
        for day, close in closes.items()
    ]
    rows += [
        make_landed_bar(
            "A", march_date(8), open=float(day), fetched_at=march_datetime(day)
        )
        for day in closes
    ]
    (revised,) = collect_rows(
        bar_quality.find_revisions(make_landed_bars_df(spark, rows + rows))
    )
    assert [
        revised[name] for name in ("date", "versions", "revisions", "last_revised_at")
    ] == [march_date(9), 4, 2, march_datetime(13)]


def test_frozen_runs_require_three_consecutive_equal_bars(spark):
    rows = [
        make_landed_bar("A", march_date(day), close)
        for day, close in enumerate([5.0, 5.0, 6.0, 5.0, 5.0, 5.0], start=1)
    ]
    runs_df = bar_quality.find_frozen_runs(bars(spark, rows))
    assert collect_sorted_values(runs_df, *runs_df.columns) == [
        ("A", march_date(4), march_date(6), 3, 5.0, 300)
    ]


def test_unmatched_symbols_suggest_ticker_ignoring_case_and_whitespace(spark):
    landed_df = make_landed_bars_df(
        spark,
        [make_landed_bar(symbol, march_date(9)) for symbol in ("AB", " ab", "XY")],
    )
    unmatched_df = bar_quality.find_unmatched_symbols(
        landed_df, make_universe_df(spark, "AB", "Ab")
    )
    assert collect_sorted_values(unmatched_df, "symbol", "likely_ticker") == [
        (" ab", "AB"),
        ("XY", None),
    ]


def test_weekly_bars_start_on_monday_and_preserve_null_first_open(spark):
    rows = [
        make_landed_bar("A", march_date(4), 5.0, open=None),
        make_landed_bar("A", march_date(10), 7.0),
        make_landed_bar("A", march_date(25)),
    ]
    weekly_df = resample_weekly(bars(spark, rows))
    assert collect_sorted_values(
        weekly_df, "week_start", "days", "open", "high", "low", "close", "volume"
    ) == [
        (march_date(4), 2, None, 8.0, 4.0, 7.0, 200),
        (march_date(25), 1, 10.0, 11.0, 9.0, 10.0, 100),
    ]
