"""Tests for ranks, medians and market reports, checked against brute-force results."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.builders import bars, make_df, make_landed_bar, march_date
from tests.comparing import collect_rows, fetch_sql_rows, collect_sorted_values
from tickerloom.operators import market
from tickerloom.operators.ranking import compute_exact_medians, with_rank
from tickerloom.queries.bars_sql import TYPED_ROWS
from tickerloom.queries.indicators_sql import DAILY_RETURN
from tickerloom.queries.market import active_tickers_approx, return_quantiles_approx
from tickerloom.sources import schemas


def make_grouped_values_df(spark, groups: dict, value_type: str):
    rows = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    return make_df(spark, rows, f"name string, value {value_type}")


def test_outcomes_are_aggregated_by_year_and_signal_excluding_null_returns(spark):
    events = [
        (2023, "macd_up", 9.0),
        *(
            (2024, "macd_up", forward_return)
            for forward_return in (3.0, 0.0, -6.0, 7.0, None)
        ),
    ]
    rows = [
        {"date": march_date(1).replace(year=y), "signal": s, "return_after": r}
        for y, s, r in events
    ]
    rows.append({"date": march_date(1), "signal": "oversold"})
    outcomes_df = market.summarize_signal_outcomes(
        make_df(spark, rows, "date date, signal string, return_after double")
    )
    assert collect_sorted_values(outcomes_df, *outcomes_df.columns) == [
        (2023, "macd_up", 1, 1, 1.0, 9.0),
        (2024, "macd_up", 5, 4, 0.5, 1.0),
        (2024, "oversold", 1, 0, None, None),
    ]


def test_macd_crossover_is_traded_at_next_positive_close(spark):
    closes = [
        *[100.0] * 40,
        200.0,
        250.0,
        -900.0,
        0.0,
        125.0,
        2000.0,
        1000.0,
        3000.0,
        0.0,
    ]
    days = [march_date(1) + timedelta(days=i - 40) for i in range(len(closes))]
    trades_df = market.backtest_macd(
        bars(
            spark,
            [make_landed_bar("A", day, close) for day, close in zip(days, closes)],
        )
    )
    assert collect_sorted_values(trades_df, *trades_df.columns[1:]) == [
        (march_date(2), 250.0, march_date(5), 125.0, -50.0, 0.5, 0.5),
        (march_date(7), 1000.0, None, 3000.0, 200.0, 1.5, 12.0),
    ]


def test_descending_ranks_match_brute_force(spark):
    rng = random.Random(3)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(300)
        ],
        "narrow": [10**15 + rng.randrange(50) for _ in range(200)],
        "mostly tied": [0] * 200 + [1, -1],
        "extreme": [2**63 - 1, 2**63 - 2, -(2**63)],
    }
    expected = sorted(
        (name, v, 1 + sum(w > v for w in values))
        for name, values in groups.items()
        for v in values
    )
    ranked_df = with_rank(
        make_grouped_values_df(spark, groups, "long"), "name", "value", "rank"
    )
    assert collect_sorted_values(ranked_df, "name", "value", "rank") == expected


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        f"size {size}": [rng.gauss(0, 5) for _ in range(size)]
        for size in (1, 2, 3, 500, 501)
    }
    groups |= {
        "tied": [0.0] * 99 + [1.0],
        "apart": [-1e300, -1.0, 1e9, 1e300],
        "close": [1.0, 1.0 + 1e-12] * 2,
    }
    df = make_grouped_values_df(
        spark,
        {**groups, "size 2": groups["size 2"] + [None], "unknown": [None]},
        "double",
    )
    expected = sorted(
        (name, statistics.median(values)) for name, values in groups.items()
    )
    assert (
        collect_sorted_values(
            compute_exact_medians(df, "name", "value", "median"), "name", "median"
        )
        == expected
    )


def test_movers_break_ties_by_ticker_and_ignore_moves_across_gaps(spark):
    closes = {"b": 12.0, "B": 12.0, "C": 20.0, "FLAT": 10.0, "DOWN": 9.0}
    rows = [
        row
        for t, close in closes.items()
        for row in (
            make_landed_bar(t, march_date(8)),
            make_landed_bar(t, march_date(9), close),
        )
    ]
    rows += [
        make_landed_bar("GAP", march_date(7)),
        make_landed_bar("GAP", march_date(9), 99.0),
    ]
    assert collect_sorted_values(
        market.find_top_movers(bars(spark, rows), places=2), "side", "place", "ticker"
    ) == [
        ("gainer", 1, "C"),
        ("gainer", 2, "B"),
        ("loser", 1, "DOWN"),
    ]


def test_signals_fire_on_crossover_bar_and_not_on_flat_prices(spark):
    closes = [0.1] * 40 + [0.05, 0.05, 0.075]
    rows = [
        make_landed_bar("A", f"{2000 + i}-01-01", close)
        for i, close in enumerate(closes)
    ]
    signals = collect_sorted_values(
        market.detect_signals(bars(spark, rows), horizon_bars=2),
        "signal",
        "close",
        "return_after",
    )
    assert signals == [
        ("macd_down", 0.05, pytest.approx(50)),
        ("oversold", 0.05, pytest.approx(50)),
    ]


def test_breadth_counts_nulls_as_neither_advancing_nor_declining(spark):
    observations = [
        (1, None, None),
        (2, 4.0, 71.0),
        (2, 1.0, 70.0),
        (2, None, 29.0),
        (5, -3.0, 50.0),
        (5, 0.0, 50.0),
    ]
    rows = [
        dict(
            date=march_date(day), volume=2, daily_return=r, relative_strength_index=rsi
        )
        for day, r, rsi in observations
    ]
    breadth_df = market.compute_breadth(make_df(spark, rows, schemas.PRICES))
    assert collect_sorted_values(breadth_df, *breadth_df.columns) == [
        (march_date(1), 1, 0, 0, 0, 0, None, 2, 0),
        (march_date(2), 3, 2, 0, 1, 1, 2.5, 6, 2),
        (march_date(5), 2, 0, 1, 0, 0, -1.5, 4, 1),
    ]


def test_max_drawdown_and_recovery_date(spark):
    closes = {
        "BACK": [8.0, 8.0, 0.0, 2.0, 8.0, 20.0, 10.0],
        "DOWN": [4.0, 2.0, 2.0, 3.0],
        "UP": [1.0, 2.0],
    }
    rows = [
        make_landed_bar(ticker, march_date(day), c)
        for ticker, series in closes.items()
        for day, c in enumerate(series, 1)
    ]
    assert collect_sorted_values(
        market.compute_max_drawdowns(bars(spark, rows)),
        "peak_date",
        "trough_date",
        "drawdown",
        "recovery_date",
    ) == [
        (march_date(1), march_date(2), -50.0, None),
        (march_date(2), march_date(4), -75.0, march_date(5)),
    ]


def test_approx_quantiles_are_within_rank_error(spark, sample_folder):
    returns_by_month = defaultdict(list)
    for row in fetch_sql_rows(
        f"SELECT * FROM ({DAILY_RETURN}) WHERE daily_return IS NOT NULL", sample_folder
    ):
        returns_by_month[row["date"].replace(day=1)].append(row["daily_return"])
    estimates = collect_rows(return_quantiles_approx(spark, sample_folder))
    assert {row["month_start"]: row["return_count"] for row in estimates} == {
        m: len(v) for m, v in returns_by_month.items()
    }
    for row in estimates:
        values = sorted(returns_by_month[row["month_start"]])
        for name, probability in market.QUANTILES.items():
            min_rank = max(1, math.floor((probability - 0.002) * len(values) - 1))
            max_rank = min(
                len(values), math.ceil((probability + 0.002) * len(values) + 1)
            )
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_ticker_counts_are_within_five_percent(spark, sample_folder):
    tickers_by_period = defaultdict(list)
    for row in fetch_sql_rows(
        f"SELECT * FROM ({TYPED_ROWS}) WHERE date IS NOT NULL AND volume > 0",
        sample_folder,
    ):
        for period in (row["date"].isoformat()[:7], row["date"].isoformat()[:4], "all"):
            tickers_by_period[period].append(row["ticker"])
    estimates = collect_rows(active_tickers_approx(spark, sample_folder))
    assert {row["period"]: row["active_rows"] for row in estimates} == {
        p: len(v) for p, v in tickers_by_period.items()
    }
    for row in estimates:
        assert row["tickers"] == pytest.approx(
            len(set(tickers_by_period[row["period"]])), rel=0.05, abs=2
        )
