"""Tests for snapshot parsing and the freshness check. All files, including malformed ones, are synthetic."""

from datetime import timedelta

import pytest

from tests.builders import (
    march_datetime,
    bars,
    make_df,
    make_landed_bars_df,
    make_landed_bar,
    march_date,
)
from tests.comparing import collect_sorted_values
from tickerloom.operators import snapshots
from tickerloom.sources import schemas


def make_snapshot_files_df(spark, *specs):
    rows = [
        {
            "path": f"part-{i}.csv",
            "written_at": march_datetime(day),
            "finished": finished,
            "csv_text": text,
        }
        for i, (day, finished, text) in enumerate(specs)
    ]
    return make_df(spark, rows, schemas.SNAPSHOT_FILES)


def test_each_file_is_parsed_with_its_own_header(spark):
    files_df = make_snapshot_files_df(
        spark,
        (
            6,
            True,
            'symbol,date,volume,close\r\n"A,1",2024-03-05 00:00:00,12.0,7.5e-05\r\n\r\n b ,soon,1.5,nan',
        ),
        (
            9,
            True,
            '"close",symbol,ticker,date,daily_return\n1,other,B,2024-03-09,\n1,other,,2024-03-09,\n2\n',
        ),
        (9, True, "ticker,date\n"),
        (9, True, None),
        (10, False, "ticker,date\nC,2024-03-10\n"),
    )
    assert collect_sorted_values(
        snapshots.parse_snapshot_lines(files_df),
        "is_current",
        "ticker",
        "date",
        "close",
        "volume",
    ) == [
        (False, " b ", None, None, None),
        (False, "A,1", march_date(5), 7.5e-05, 12),
        (True, None, None, 2.0, None),
        (True, None, march_date(9), 1.0, None),
        (True, "B", march_date(9), 1.0, None),
    ]
    assert collect_sorted_values(
        snapshots.get_tracked_tickers(snapshots.get_current_snapshot(files_df)),
        "ticker",
    ) == ["B"]


def test_latest_snapshot_is_current_even_when_empty(spark):
    files_df = make_snapshot_files_df(
        spark, (6, True, "symbol,date\nA,2024-03-06\n"), (9, True, None)
    )
    assert snapshots.get_current_snapshot(files_df).isEmpty()
    schedule_df = snapshots.build_freshness_schedule(
        files_df,
        march_datetime(6, 23),
        march_datetime(6, 23, 30),
        timedelta(minutes=30),
    )
    assert collect_sorted_values(
        schedule_df, "written_at", "threshold", "tickers", "is_fresh"
    ) == [
        (march_datetime(6), march_datetime(6, 0), 1, True),
        (march_datetime(6), march_datetime(6, 0, 30), 1, False),
        (march_datetime(9), march_datetime(6, 0), 0, False),
        (march_datetime(9), march_datetime(6, 0, 30), 0, False),
    ]


@pytest.mark.parametrize(
    ("last_day", "as_of", "fresh"),
    [
        (6, march_datetime(6, 12), True),
        (6, march_datetime(6, 23), True),
        (6, march_datetime(6, 23, 30), False),
        (5, march_datetime(6, 0), False),
        (9, march_datetime(10, 12), True),
        (9, march_datetime(10, 23, 30), False),
        (9, march_datetime(11, 12), False),
    ],
)
def test_freshness_check_allows_extra_day_on_sundays(spark, last_day, as_of, fresh):
    assert (
        snapshots.is_fresh(
            bars(spark, [make_landed_bar("A", march_date(last_day))]), as_of
        )
        is fresh
    )


def test_empty_snapshot_is_stale(spark):
    assert snapshots.is_fresh(bars(spark, []), march_datetime(6)) is False


def test_ticker_lag_distinguishes_stalled_and_silent_feeds(spark):
    tracked_df = bars(
        spark, [make_landed_bar(ticker, march_date(9)) for ticker in "ABC"]
    )
    rows = [
        make_landed_bar("A", march_date(17)),
        make_landed_bar("B", march_date(16)),
        make_landed_bar("B", march_date(19)),
    ]
    fetched_df = make_landed_bars_df(
        spark,
        rows
        + [
            make_landed_bar("C", march_date(18), None),
            make_landed_bar("D", march_date(18)),
        ],
    )
    assert collect_sorted_values(
        snapshots.compute_ticker_lag(tracked_df, fetched_df, march_date(18)),
        "ticker",
        "days_behind",
        "status",
    ) == [
        ("A", 1, "current"),
        ("B", 2, "stalled"),
        ("C", None, "silent"),
    ]
