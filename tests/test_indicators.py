"""Tests for the indicators: known values, parity with a pure-Python reference, and invariants."""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import TODAY, to_bar_rows, bars, make_df, history, make_landed_bar
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.plain_indicators import with_indicators
from tickerloom.operators import indicators
from tickerloom.operators.indicators import (
    ALL,
    STATE,
    BarColumns,
    add_indicators,
    rolling,
    smoothing,
)
from tickerloom.sources import schemas

# (first non-null bar number, first value, last value) for a fixed series of 40 bars.
KNOWN_VALUES = {
    "volume_on_balance": (1, 1100, -11400),
    "volume_weighted_avg_price": (14, 118.439216, 143.550296),
    "volume_money_flow_index": (14, 42.798848, 39.073921),
    "volatility_avg_true_range": (10, 10.8, 11.934030),
    "volatility_bollinger_bands_width": (20, 27.175535, 25.846807),
    "trend_ema_fast": (12, 117.506221, 145.382653),
    "trend_ema_slow": (26, 126.294315, 138.773645),
    "trend_macd": (26, 5.164944, 6.609008),
    "trend_macd_signal": (34, 5.267545, 6.046152),
    "trend_avg_directional_index": (28, 7.020312, 8.039221),
    "relative_strength_index": (14, 59.804726, 54.783443),
    "momentum_stochastic_oscillator": (14, 90.625, 74.193548),
    "momentum_rate_of_change": (13, 3.478261, 2.739726),
    "momentum_awesome_oscillator": (34, 12.232353, 17.35),
    "daily_return": (2, -6.086957, -4.458599),
}
NAMES = list(KNOWN_VALUES)


def series(symbol, closes, **overrides):
    days = (TODAY + timedelta(days=i) for i in range(len(closes)))
    return [
        make_landed_bar(symbol, day, c, **{"high": c, "low": c, **overrides})
        for day, c in zip(days, closes)
    ]


def scale_prices(rows, symbol, factor):
    return [
        {
            **row,
            "symbol": symbol,
            **{c: row[c] * factor for c in ("high", "low", "close")},
        }
        for row in rows
    ]


def collect_indicator_values(prices_df):
    return collect_sorted_values(prices_df, "ticker", "date", *NAMES)


@pytest.fixture(scope="module")
def odd_rows():
    rows = [
        *history("LONG", 150),
        *random.Random(1).sample(history("GAPPY", 200), 60),
        *history("SINGLE", 1),
        *history("SHORT", 13),
        *history("UNTRADED", 40, volume=0),
        *history("UPSIDE_DOWN", 40, high=40.0, low=70.0),
        *series("FLAT", [0.1] * 40),
        *series("ZEROS", [2.0, 0.0, 3.0] + [0.0] * 40 + [1.0]),
        *scale_prices(history("NEGATIVE", 40), "NEGATIVE", -1),
    ]
    random.Random(2).shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def whole(spark, odd_rows):
    return collect_indicator_values(add_indicators(bars(spark, odd_rows)))


def test_known_values(spark):
    rows = []
    for i in range(1, 41):
        close = 100.0 + i + 2 * (7 * i % 11)
        values = {
            "high": close + 1 + i % 3,
            "low": close - 1 - i % 4,
            "volume": 1000 + 100 * (i % 5),
        }
        rows.append(make_landed_bar("A", TODAY + timedelta(days=i), close, **values))
    result_df = add_indicators(bars(spark, rows))
    assert [(f.name, f.dataType) for f in result_df.schema] == [
        (f.name, f.dataType) for f in schemas.PRICES
    ]
    result_rows = collect_rows(result_df.orderBy("date"))
    for name, (first_bar, first_value, last_value) in KNOWN_VALUES.items():
        values = [row[name] for row in result_rows]
        assert values[: first_bar - 1] == [None] * (first_bar - 1), name
        assert [values[first_bar - 1], values[-1]] == pytest.approx(
            [first_value, last_value], abs=1e-6
        ), name


def test_edge_case_series_match_reference_implementation(spark, odd_rows):
    non_flat_rows = [row for row in odd_rows if row["symbol"] != "FLAT"]
    assert_same_rows(
        add_indicators(bars(spark, non_flat_rows)),
        with_indicators(to_bar_rows(non_flat_rows)),
    )


def test_indicator_values_for_constant_prices(whole):
    last_row = dict(zip(NAMES, [row for row in whole if row[0] == "FLAT"][-1][2:]))
    assert (
        last_row["volatility_bollinger_bands_width"]
        == last_row["trend_macd"]
        == last_row["trend_avg_directional_index"]
        == 0
    )
    assert last_row["momentum_awesome_oscillator"] == pytest.approx(0, abs=1e-15)
    assert last_row["relative_strength_index"] == 100
    assert (
        last_row["volume_money_flow_index"]
        is last_row["momentum_stochastic_oscillator"]
        is None
    )


def test_ratio_indicators_are_scale_invariant(spark):
    rows = history("A", 60)
    ratios = [
        indicators.bollinger_width(),
        indicators.rsi(),
        indicators.adx(),
        indicators.roc(),
        indicators.mfi(),
    ]
    expected_df = add_indicators(bars(spark, rows), ratios, keep=["date"])
    for factor in (1e-250, 1e250):
        assert_same_rows(
            add_indicators(
                bars(spark, scale_prices(rows, "A", factor)), ratios, keep=["date"]
            ),
            expected_df,
        )


def test_overflow_returns_nulls_without_affecting_other_tickers(spark, odd_rows, whole):
    extreme_rows = series("HUGE", [1.7e308, -1.7e308, 5e-324] * 15, volume=2**63 - 1)
    result = collect_indicator_values(
        add_indicators(bars(spark, extreme_rows + odd_rows))
    )
    assert all(
        value is None or math.isfinite(value) for row in result for value in row[2:]
    )
    assert [row for row in result if row[0] != "HUGE"] == whole


def test_values_are_independent_of_future_bars_and_partitioning(spark, odd_rows, whole):
    cutoff = TODAY - timedelta(days=20)
    truncated_df = bars(spark, odd_rows).filter(F.col("date") <= cutoff).repartition(7)
    assert collect_indicator_values(add_indicators(truncated_df)) == [
        row for row in whole if row[1] <= cutoff
    ]


@pytest.mark.parametrize("position", range(len(ALL)), ids=NAMES)
def test_single_indicator_matches_full_computation(spark, odd_rows, whole, position):
    result_df = add_indicators(
        bars(spark, odd_rows), [ALL[position]], keep=["ticker", "date"]
    )
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (*row[:2], row[2 + position]) for row in whole
    ]


def test_flagged_bars_match_full_history_values(spark, odd_rows, whole):
    flagged_df = bars(spark, odd_rows).withColumn(
        "wanted", F.expr("month(date) = 3 AND day(date) IN (2, 9)")
    )
    expected = [row for row in whole if row[1].month == 3 and row[1].day in (2, 9)]
    assert (
        collect_indicator_values(indicators.indicators_where(flagged_df, "wanted"))
        == expected
    )


@pytest.mark.parametrize("days_back", [140, 125, 30, 1])
def test_incremental_computation_matches_full_history_values(
    spark, odd_rows, whole, days_back
):
    cutoff = TODAY - timedelta(days=days_back)
    flagged_df = bars(spark, odd_rows).withColumn("is_new", F.col("date") > cutoff)
    tails_df = indicators.with_state(
        flagged_df.filter("NOT is_new"), "is_new", keep_last=indicators.lookback()
    )
    incremental_df = tails_df.select(*flagged_df.columns, STATE).unionByName(
        flagged_df.filter("is_new"), allowMissingColumns=True
    )
    assert collect_indicator_values(
        indicators.indicators_where(incremental_df, "is_new")
    ) == [row for row in whole if row[1] > cutoff]


def test_periods_and_columns_are_configurable(spark):
    rows = [
        {"coin": "A", "week no": i, "price": price}
        for i, price in enumerate([4, 8, 2, 10])
    ]
    selected = indicators.choose(
        {"trend_ema_fast": {"periods": 3}, "momentum_rate_of_change": {"periods": 2}}
    )
    selected.append(indicators.ema_fast(1).named("latest"))
    columns = BarColumns(series=("coin",), date="week no", close="price")
    result_df = add_indicators(
        make_df(spark, rows, "coin string, `week no` int, price long"),
        selected,
        columns,
    )
    assert collect_sorted_values(
        result_df, "week no", "trend_ema_fast", "momentum_rate_of_change", "latest"
    ) == [
        (0, None, None, 4.0),
        (1, None, None, 8.0),
        (2, 4.0, -50.0, 2.0),
        (3, 7.0, 25.0, 10.0),
    ]


def test_rejects_invalid_indicator_config(spark):
    with pytest.raises(ValueError, match="Unknown indicators"):
        indicators.choose({"moon_phase": {}})
    with pytest.raises(ValueError, match="at least 1"):
        indicators.rsi(0)
    with pytest.raises(ValueError, match="must differ"):
        add_indicators(bars(spark, []), [indicators.rsi(7), indicators.rsi(14)])


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 16, 50])
def test_rolling_statistics_match_sliding_window_aggregates(spark, rows):
    statistics = [
        stat_cls("close", rows)
        for stat_cls in (
            rolling.RollingSum,
            rolling.RollingMin,
            rolling.RollingMax,
            rolling.RollingFirst,
        )
    ]
    stddev = rolling.RollingStdDev("close", rows)
    window_spec = "PARTITION BY ticker ORDER BY date"
    agg_functions = ["sum", "min", "max", "first", "avg", "stddev_pop"]
    stat_columns = [
        *(statistic.name for statistic in statistics),
        f"{stddev.name}_mean",
        stddev.name,
    ]
    comparison_df = rolling.with_rolling(
        bars(spark, history("A", 70)), window_spec, [*statistics, stddev]
    ).selectExpr(
        f"row_number() OVER ({window_spec}) AS n",
        f"array({', '.join(stat_columns)}) AS blockwise",
        f"array({', '.join(f'{f}(close) OVER ({window_spec} ROWS {rows - 1} PRECEDING)' for f in agg_functions)}) AS sliding",
    )
    for row in collect_rows(comparison_df.filter(F.col("n") >= rows)):
        assert row["blockwise"] == pytest.approx(row["sliding"], rel=1e-11)


@pytest.mark.parametrize("chunk_rows", [1, 10, 1000])
def test_smoothed_averages_preserve_state_across_chunks(spark, chunk_rows):
    bar_numbers = [
        number for length in (3, 40, 1, 25) for number in range(1, length + 1)
    ]
    rows = [
        {"x": float(n), smoothing.BAR_NUMBER: n, smoothing.IS_FIRST: n == 1}
        for n in bar_numbers
    ]
    ordered_df = make_df(
        spark,
        rows,
        f"x double, {smoothing.BAR_NUMBER} int, {smoothing.IS_FIRST} boolean",
    ).coalesce(1)
    average = smoothing.SmoothedAverage("halving", ("x",), inertia=2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        result = collect_rows(
            smoothing.with_averages(
                ordered_df, [average], ["x", "halving"], chunk_rows=chunk_rows
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [row["halving"] for row in result] == [
        row["x"] - 1 + 0.5 ** (row["x"] - 1) for row in rows
    ]


def test_chunks_of_wide_rows_are_limited_by_byte_size():
    batch = pa.record_batch({"remark": ["x" * 1000] * 1000})
    chunks = list(smoothing._iter_chunks([batch] * 50, smoothing.CHUNK_ROWS))
    assert sum(chunk.num_rows for chunk in chunks) == 50_000
    assert max(chunk.num_rows for chunk in chunks) <= 10_000
