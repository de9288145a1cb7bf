"""Tests for the market index and the universe history, using synthetic quotes."""

from datetime import timedelta

import pytest

from tests.builders import (
    SimulatedJobFailure,
    march_datetime,
    bars,
    make_df,
    make_landed_bar,
    march_date,
    stop,
)
from tests.comparing import collect_sorted_values
from tests.test_physical_plans import get_explain_output
from tickerloom.operators.market_index import (
    compute_index_levels,
    get_index_members,
    compute_market_betas,
)
from tickerloom.plans.universe import merge_history

QUOTES_SCHEMA = (
    "ticker string, fetched_at timestamp, payload_id long, pos int, priority int, in_limit boolean, market_cap long, "
    "coin_full_name string, coin_name string"
)


def make_quote(ticker, fetch_time, **overrides):
    return (
        dict(
            ticker=ticker,
            fetched_at=fetch_time,
            payload_id=1,
            pos=0,
            priority=0,
            in_limit=True,
        )
        | overrides
    )


def test_members_require_two_positive_closes_and_prior_market_cap(spark):
    closes = {
        "A": {1: 10.0, 2: 11.0, 3: 22.0, 5: 22.0},
        "B": {1: 8.0, 2: 8.0, 3: 4.0, 4: 0.0},
        "C": {1: 1.0, 2: 9.0},
    }
    rows = [
        make_landed_bar(ticker, march_date(day), close)
        for ticker, days in closes.items()
        for day, close in days.items()
    ]
    quotes = [
        make_quote("A", march_datetime(1), market_cap=999),
        make_quote("A", march_datetime(1), market_cap=100, priority=1),
        make_quote("A", march_datetime(2), market_cap=0),
        make_quote("B", march_datetime(2, 0), market_cap=300),
        make_quote("c", march_datetime(1), market_cap=5),
    ]
    index_df = compute_index_levels(
        get_index_members(bars(spark, rows), make_df(spark, quotes * 2, QUOTES_SCHEMA))
    )
    assert collect_sorted_values(index_df, *index_df.columns) == [
        (march_date(2), 1, 100.0, pytest.approx(10.0), pytest.approx(110.0)),
        (march_date(3), 2, 400.0, pytest.approx(-12.5), pytest.approx(96.25)),
    ]


def test_members_deduplicate_bars_with_one_sort_and_no_hash_aggregate(spark):
    closes = [
        (1, 10.0),
        (1, 5.0),
        (2, None),
        (2, 20.0),
        (2, 20.0),
        (3, None),
        (4, 8.0),
        (5, 4.0),
    ]
    bars_df = bars(
        spark, [make_landed_bar("A", march_date(day), close) for day, close in closes]
    )
    quotes_df = make_df(
        spark,
        [
            make_quote("A", march_datetime(1), market_cap=7),
            make_quote("A", march_datetime(2), market_cap=9),
        ],
        QUOTES_SCHEMA,
    )
    members_df = get_index_members(bars_df, quotes_df)
    last_stage = get_explain_output(members_df).partition("Exchange")[0]
    assert "HashAggregate" not in last_stage and last_stage.count("Sort [") == 1
    assert collect_sorted_values(members_df, "date", "daily_return", "weight") == [
        (march_date(2), 100.0, 7.0),
        (march_date(5), -50.0, 9.0),
    ]


def test_betas_avoid_hash_aggregate_by_ticker_and_date(spark):
    bars_df = bars(
        spark,
        [
            make_landed_bar("A", march_date(day), close)
            for day, close in {1: 4.0, 2: 8.0, 3: 2.0}.items()
        ],
    )
    betas_df = compute_market_betas(
        get_index_members(
            bars_df,
            make_df(
                spark, [make_quote("A", march_datetime(1), market_cap=7)], QUOTES_SCHEMA
            ),
        ),
        min_days=2,
    )
    assert "HashAggregate(keys=[ticker" not in get_explain_output(betas_df)
    assert collect_sorted_values(betas_df, "date", "beta") == [
        (march_date(2), None),
        (march_date(3), pytest.approx(1)),
    ]


def test_beta_requires_min_days_and_correlation_requires_nonzero_variance(spark):
    members = [
        {
            "ticker": ticker,
            "date": march_date(1) + timedelta(days=day),
            "daily_return": factor * market_return,
            "weight": 1.0,
        }
        for ticker, factor in {"DOUBLE": 2.0, "PEGGED": 0.0}.items()
        for day, market_return in {0: 1, 1: -2, 3: 5, 5: 1}.items()
    ]
    members_df = make_df(
        spark, members, "ticker string, date date, daily_return double, weight double"
    )
    betas_df = compute_market_betas(members_df, days=4, min_days=3)
    assert collect_sorted_values(betas_df.filter("ticker = 'DOUBLE'"), "days") == [
        1,
        2,
        2,
        3,
    ]
    assert collect_sorted_values(
        betas_df.dropna(subset=["beta"]), "ticker", "date", "beta", "correlation"
    ) == [
        ("DOUBLE", march_date(4), pytest.approx(2), pytest.approx(1)),
        ("PEGGED", march_date(4), 0, None),
    ]


class TestHistory:
    REFRESHES = {
        1: [
            make_quote("A", march_datetime(1), coin_name="old"),
            make_quote("B", march_datetime(1)),
        ],
        3: [
            make_quote("A", march_datetime(3), coin_name="old"),
            make_quote("A", march_datetime(3, 9), coin_name="early"),
            make_quote(None, march_datetime(4)),
        ],
        6: [
            make_quote("A", march_datetime(6), coin_name="new"),
            make_quote("B", march_datetime(6)),
            make_quote("C", march_datetime(7), in_limit=False),
        ],
        9: [
            make_quote("A", march_datetime(9), coin_name="new"),
            make_quote("B", march_datetime(9)),
        ],
    }
    VERSIONS = [
        ("A", march_date(1), march_date(6), "old", 2, "renamed"),
        ("A", march_date(6), None, "new", 2, None),
        ("B", march_date(1), march_date(3), None, 1, "dropped"),
        ("B", march_date(6), None, None, 2, None),
    ]

    def merge(self, spark, catalog, days, history_table=None):
        quotes_df = make_df(
            spark, [row for day in days for row in self.REFRESHES[day]], QUOTES_SCHEMA
        )
        versions_df = merge_history(
            quotes_df, catalog.listings(), history_table or catalog.universe_history()
        )
        return collect_sorted_values(
            versions_df,
            "ticker",
            "valid_from",
            "valid_to",
            "coin_name",
            "refreshes",
            "ended_by",
        )

    @pytest.mark.parametrize(
        "merges",
        [[[], [1, 3, 6, 9]], [[1, 3], [6], [9], [6]], [[1, 9], [3, 6]]],
        ids=str,
    )
    def test_history_is_independent_of_merge_order(self, spark, catalog, merges):
        assert [self.merge(spark, catalog, days) for days in merges][
            -1
        ] == self.VERSIONS

    def test_next_merge_recovers_from_failed_merge(self, spark, catalog):
        failing_table = catalog.universe_history()
        failing_table.replace = stop
        with pytest.raises(SimulatedJobFailure):
            self.merge(spark, catalog, [1, 3, 6], failing_table)
        assert self.merge(spark, catalog, [9]) == self.VERSIONS
