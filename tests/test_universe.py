"""Tests for quotes, profiles and the ticker universe. All API responses, including malformed ones, are synthetic."""

from datetime import date

from tests.builders import march_datetime, make_df, march_date, make_payloads_df
from tests.comparing import assert_same_rows, collect_sorted_values
from tickerloom.operators import market, universe
from tickerloom.plans.universe import refresh_universe
from tickerloom.sources import schemas

ERROR = "No data found for this symbol"


def make_screener_response(*quotes):
    entries = [
        {"symbol": quote} if isinstance(quote, str) else quote for quote in quotes
    ]
    return {"newly_listed": 3, universe.SCREENER: {"quotes": entries}}


def test_oversized_number_does_not_affect_other_fields(spark):
    response = make_screener_response(
        {"symbol": "A", "marketCap": 10**1200, "longName": '"' + "9" * 1200},
        {"marketCap": 5},
    )
    actual_rows = collect_sorted_values(
        universe.parse_screener_quotes(make_payloads_df(spark, response)),
        "pos",
        "coin_full_name",
        "market_cap",
    )
    assert actual_rows == [(0, '"' + "9" * 1200, None), (1, None, 5)]


def test_malformed_entry_or_field_does_not_affect_others(spark):
    malformed_response = make_screener_response(
        {"symbol": "A", "marketCap": {}, "shortName": "é"},
        None,
        7,
        {"marketCap": 5},
        "A",
    )
    quotes_df = universe.parse_screener_quotes(
        make_payloads_df(spark, malformed_response), limit=4
    )
    assert collect_sorted_values(
        quotes_df, "pos", "ticker", "coin_name", "market_cap", "in_limit"
    ) == [
        (0, "A", "é", None, True),
        (1, None, None, None, True),
        (2, None, None, None, True),
        (3, None, None, 5, True),
        (4, "A", None, None, False),
    ]


def test_malformed_responses_produce_no_rows(spark):
    malformed_payloads = [
        None,
        "<html>busy</html>",
        '{"A": {"startDate": "2015',
        [make_screener_response("A")],
        "[]",
    ]
    wrong_schema_payloads = [
        {"other": {"quotes": [{"symbol": "A"}]}},
        {universe.SCREENER: {"quotes": {"symbol": "A"}}},
    ]
    assert universe.parse_screener_quotes(
        make_payloads_df(spark, *malformed_payloads, *wrong_schema_payloads)
    ).isEmpty()
    assert universe.parse_asset_profiles(
        make_payloads_df(spark, *malformed_payloads)
    ).isEmpty()


def test_only_json_objects_are_valid_profiles(spark):
    response = {
        "A": {"startDate": "2015-1-2", "description": " x\n"},
        "B": {"startDate": "2023-02-30"},
        "C": {},
    }
    response |= {
        "D": ERROR,
        "E": None,
        "F": [],
        "G": '{"startDate": "2015-01-02"}',
        "a.b": 5,
    }
    profiles_df = universe.parse_asset_profiles(make_payloads_df(spark, response))
    assert collect_sorted_values(
        profiles_df, "ticker", "is_valid", "error_text", "start_date", "description"
    ) == [
        ("A", True, None, date(2015, 1, 2), " x\n"),
        ("B", True, None, None, None),
        ("C", True, None, None, None),
        ("D", False, ERROR, None, None),
        ("E", False, None, None, None),
        ("F", False, None, None, None),
        ("G", False, response["G"], None, None),
        ("a.b", False, None, None, None),
    ]


def test_every_symbol_is_in_universe_or_has_rejection_reason(spark):
    latest_response = make_screener_response(
        {"symbol": "OK", "marketCap": 2},
        {"symbol": "OK", "marketCap": 3},
        "LOST",
        "WORSE",
        "FAR",
    )
    quotes_df = universe.parse_screener_quotes(
        make_payloads_df(
            spark,
            make_screener_response({"symbol": "OK", "marketCap": 9}),
            latest_response,
        ),
        limit=4,
    )
    profiles_df = universe.parse_asset_profiles(
        make_payloads_df(
            spark,
            {"OK": ERROR, "WORSE": {}, "FAR": {}, "ok": {}},
            {"OK": {}, "WORSE": ERROR},
        )
    )
    assert collect_sorted_values(
        universe.build_universe(quotes_df, profiles_df), "ticker", "market_cap"
    ) == [("OK", 2)]
    assert collect_sorted_values(
        universe.find_rejected_symbols(quotes_df, profiles_df),
        "ticker",
        "reason",
        "quotes",
        "profiles",
    ) == [
        ("FAR", "beyond_limit", 1, 1),
        ("LOST", "no_profile", 1, 0),
        ("WORSE", "profile_error", 1, 2),
        ("ok", "not_quoted", 0, 1),
    ]


def test_refresh_overwrites_universe_table(spark, catalog):
    profile_payloads_df = make_payloads_df(spark, {"A": {}, "B": {}})
    refresh_universe(
        make_payloads_df(spark, make_screener_response("A")),
        profile_payloads_df,
        catalog.universe(),
    )
    refreshed_df = refresh_universe(
        make_payloads_df(spark, make_screener_response("B", "A")),
        profile_payloads_df,
        catalog.universe(),
        quote_limit=1,
    )
    assert collect_sorted_values(refreshed_df, "ticker") == ["B"]
    assert_same_rows(catalog.universe().read(), refreshed_df)


def test_diff_compares_each_stored_row_with_null_safe_equality(spark):
    def make_universe_df(*rows):
        return make_df(
            spark,
            [dict(zip(("ticker", "market_cap", "coin_name"), row)) for row in rows],
            schemas.UNIVERSE,
        )

    stored_df = make_universe_df(
        ("SAME", None),
        ("SAME", 8),
        ("CAP", 1),
        ("CAP", 2, "old"),
        ("NAME", 1, "x"),
        ("GONE", 4),
    )
    refreshed_df = make_universe_df(
        ("SAME", None), ("CAP", 2), ("NAME", 1, "X"), ("NEW", None)
    )
    assert collect_sorted_values(
        universe.universe_changes(stored_df, refreshed_df),
        "ticker",
        "status",
        "old_market_cap",
    ) == [
        ("CAP", "cap_changed", 2),
        ("GONE", "removed", 4),
        ("NAME", "details_changed", 1),
        ("NEW", "added", None),
        ("SAME", "unchanged", 8),
    ]


def test_market_cap_ranking_handles_ties_and_looks_back_exactly_one_day(spark):
    max_long = 2**63 - 1
    market_caps = [
        (6, "A", 1),
        (8, "A", max_long),
        (8, "B", max_long),
        (8, "C", 0),
        (9, "A", 1),
        (9, "C", 3),
    ]
    rows = [
        {"fetched_at": march_datetime(day, 23), "ticker": ticker, "market_cap": cap}
        for day, ticker, cap in market_caps
    ]
    quotes_df = make_df(
        spark,
        rows,
        "payload_id long, pos int, fetched_at timestamp, ticker string, market_cap long",
    )
    assert collect_sorted_values(
        market.rank_by_market_cap(quotes_df),
        "quote_day",
        "ticker",
        "cap_rank",
        "cap_share",
        "previous_rank",
    ) == [
        (march_date(6), "A", 1, 1.0, None),
        (march_date(8), "A", 1, 0.5, None),
        (march_date(8), "B", 1, 0.5, None),
        (march_date(9), "A", 2, 0.25, 1),
        (march_date(9), "C", 1, 0.75, None),
    ]
