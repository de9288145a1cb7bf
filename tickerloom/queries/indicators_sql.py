"""DuckDB SQL reference implementations of the indicators, using sliding windows and one row-by-row recursive CTE."""

from tickerloom.queries.bars_sql import BAR_COLUMNS, CLEAN_BARS
from tickerloom.queries.snapshots_sql import LATEST_BARS


def _build_wilder_sql(previous: str, value: str, first_bar: int, periods: int) -> str:
    """Build SQL for Wilder smoothing: sum the seed bars, take their mean on the last one, then smooth recursively."""
    last_seed_bar = first_bar + periods - 1
    return f"""CASE WHEN b.n < {first_bar} THEN 0 WHEN b.n < {last_seed_bar} THEN {previous} + {value}
                    WHEN b.n = {last_seed_bar} THEN ({previous} + {value}) / {periods}
                    ELSE ({periods - 1} * {previous} + {value}) / {periods} END"""


def build_indicators_sql(
    bars_query: str, fast: int = 12, slow: int = 26, columns: str = BAR_COLUMNS
) -> str:
    """Build SQL that selects ``columns`` from ``bars_query``, followed by the 15 indicators."""
    dx_expr = "if(next_up + next_down = 0, 0, 100 * abs(next_up - next_down) / (next_up + next_down))"
    return f"""
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER w AS n, lag(close) OVER w AS before, lag(close, 12) OVER w AS before_12,
               high - lag(high) OVER w AS u, lag(low) OVER w - low AS d, (high + low + close) / 3 AS typical,
               lag((high + low + close) / 3) OVER w AS typical_before
        FROM ({bars_query}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
    ), measured AS MATERIALIZED (
        SELECT *, greatest(high - low, abs(high - before), abs(low - before)) AS true_range,
               if(typical > typical_before, typical * volume, 0) AS rising,
               if(typical < typical_before, typical * volume, 0) AS falling
        FROM steps
    ), smoothed(ticker, n, fast, slow, signal, atr, up, down, adx, gain, loss) AS (
        SELECT ticker, n, close, close, 0e0, true_range, 0e0, 0e0, 0e0, 0e0, 0e0 FROM measured WHERE n = 1
        UNION ALL
        SELECT b.ticker, b.n,
               fast + (close - fast) * 2 / {fast + 1} AS next_fast,
               slow + (close - slow) * 2 / {slow + 1} AS next_slow,
               if(b.n <= {slow}, next_fast - next_slow, signal + (next_fast - next_slow - signal) * 2 / 10),
               {_build_wilder_sql("atr", "true_range", 1, 10)},
               {_build_wilder_sql("up", "if(u > d AND u > 0, u, 0)", 2, 14)} AS next_up,
               {_build_wilder_sql("down", "if(d > u AND d > 0, d, 0)", 2, 14)} AS next_down,
               {_build_wilder_sql("adx", dx_expr, 15, 14)},
               gain + (greatest(close - before, 0) - gain) / 14, loss + (greatest(before - close, 0) - loss) / 14
        FROM smoothed s JOIN measured b ON b.ticker = s.ticker AND b.n = s.n + 1
    )
    SELECT {columns},
           (sum(if(close < before, -volume, volume)) OVER w)::BIGINT AS volume_on_balance,
           if(n < 14, NULL, sum(typical * volume) OVER w14 / nullif(sum(volume) OVER w14, 0))
               AS volume_weighted_avg_price,
           if(n < 14, NULL, 100 * sum(rising) OVER w14 / nullif(sum(rising + falling) OVER w14, 0))
               AS volume_money_flow_index,
           if(n < 10, NULL, atr) AS volatility_avg_true_range,
           if(n < 20, NULL, 400 * stddev_pop(close) OVER w20 / nullif(avg(close) OVER w20, 0))
               AS volatility_bollinger_bands_width,
           if(n < {fast}, NULL, fast) AS trend_ema_fast,
           if(n < {slow}, NULL, slow) AS trend_ema_slow,
           if(n < {slow}, NULL, fast - slow) AS trend_macd,
           if(n < {slow + 8}, NULL, signal) AS trend_macd_signal,
           if(n < 28, NULL, adx) AS trend_avg_directional_index,
           if(n < 14, NULL, if(loss = 0, 100, 100 * gain / (gain + loss))) AS relative_strength_index,
           if(n < 14, NULL, 100 * (close - min(low) OVER w14) / nullif(max(high) OVER w14 - min(low) OVER w14, 0))
               AS momentum_stochastic_oscillator,
           100 * (close / nullif(before_12, 0) - 1) AS momentum_rate_of_change,
           if(n < 34, NULL, avg((high + low) / 2) OVER w5 - avg((high + low) / 2) OVER w34)
               AS momentum_awesome_oscillator,
           100 * (close / nullif(before, 0) - 1) AS daily_return
    FROM measured JOIN smoothed USING (ticker, n)
    WINDOW w AS (PARTITION BY ticker ORDER BY n), w5 AS (w ROWS 4 PRECEDING), w14 AS (w ROWS 13 PRECEDING),
           w20 AS (w ROWS 19 PRECEDING), w34 AS (w ROWS 33 PRECEDING)"""


ALL_INDICATORS = build_indicators_sql(CLEAN_BARS)

ON_BALANCE_VOLUME = f"SELECT ticker, date, volume_on_balance FROM ({ALL_INDICATORS})"
VOLUME_WEIGHTED_PRICE = (
    f"SELECT ticker, date, volume_weighted_avg_price FROM ({ALL_INDICATORS})"
)
MONEY_FLOW_INDEX = (
    f"SELECT ticker, date, volume_money_flow_index FROM ({ALL_INDICATORS})"
)
AVERAGE_TRUE_RANGE = (
    f"SELECT ticker, date, volatility_avg_true_range FROM ({ALL_INDICATORS})"
)
BOLLINGER_WIDTH = (
    f"SELECT ticker, date, volatility_bollinger_bands_width FROM ({ALL_INDICATORS})"
)
EXPONENTIAL_AVERAGES = (
    f"SELECT ticker, date, trend_ema_fast, trend_ema_slow FROM ({ALL_INDICATORS})"
)
MACD = f"SELECT ticker, date, trend_macd, trend_macd_signal FROM ({ALL_INDICATORS})"
DIRECTIONAL_INDEX = (
    f"SELECT ticker, date, trend_avg_directional_index FROM ({ALL_INDICATORS})"
)
RELATIVE_STRENGTH = (
    f"SELECT ticker, date, relative_strength_index FROM ({ALL_INDICATORS})"
)
STOCHASTIC_OSCILLATOR = (
    f"SELECT ticker, date, momentum_stochastic_oscillator FROM ({ALL_INDICATORS})"
)
RATE_OF_CHANGE = f"SELECT ticker, date, momentum_rate_of_change FROM ({ALL_INDICATORS})"
AWESOME_OSCILLATOR = (
    f"SELECT ticker, date, momentum_awesome_oscillator FROM ({ALL_INDICATORS})"
)
DAILY_RETURN = f"SELECT ticker, date, daily_return FROM ({ALL_INDICATORS})"

_ADJUSTED_BARS = f"SELECT * REPLACE (adjclose AS close) FROM ({CLEAN_BARS}) WHERE adjclose IS NOT NULL"

LONG_TERM_INDICATORS = f"""
SELECT ticker, date, adjclose, trend_ema_fast, trend_ema_slow, volatility_bollinger_bands_width,
       relative_strength_index, daily_return
FROM ({build_indicators_sql(_ADJUSTED_BARS, fast=50, slow=200)})
"""


def _build_latest_indicators_sql(bars_query: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * REPLACE (volume_on_balance::DOUBLE AS volume_on_balance)
        FROM ({build_indicators_sql(bars_query, columns="ticker, date")})
        QUALIFY date = max(date) OVER (PARTITION BY ticker)
    ) UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (ticker, date))))"""


MONTH_DRIFT = f"""
SELECT ticker, indicator, date, whole.value AS full_value, restarted.value AS month_value
FROM ({_build_latest_indicators_sql(CLEAN_BARS)}) whole
JOIN ({_build_latest_indicators_sql(LATEST_BARS)}) restarted USING (ticker, date, indicator)
"""

_WEEKLY_BARS = f"""
SELECT ticker, monday AS date, count(*)::INT AS days, first(open ORDER BY day) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY day) AS close, sum(volume)::BIGINT AS volume
FROM (SELECT * EXCLUDE (date), date AS day, date_trunc('week', date)::DATE AS monday FROM ({CLEAN_BARS}))
GROUP BY ticker, monday
"""

WEEKLY_INDICATORS = f"""
SELECT ticker, date AS week_start, days, open, high, low, close, volume, daily_return AS weekly_return,
       trend_ema_fast, relative_strength_index, volatility_avg_true_range
FROM ({build_indicators_sql(_WEEKLY_BARS, columns="ticker, date, days, open, high, low, close, volume")})
"""
