"""DuckDB reference SQL for the market queries."""

from tickerloom.queries.bars_sql import CLEAN_BARS
from tickerloom.queries.indicators_sql import ALL_INDICATORS
from tickerloom.queries.prices_sql import BACKFILLED_PRICES
from tickerloom.queries.universe_sql import COMBINED_QUOTES

LATEST_PRICES = f"""
SELECT ticker, date, close, daily_return, volume_weighted_avg_price, market_cap
FROM ({BACKFILLED_PRICES})
JOIN (SELECT ticker, max(market_cap) AS market_cap FROM stored_universe GROUP BY ticker) USING (ticker)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

SIGNALS = f"""
WITH measured AS (
    SELECT ticker, date, close, relative_strength_index AS rsi,
           if(abs(trend_macd - trend_macd_signal) <= 1e-9 * abs(trend_ema_slow), 0,
              trend_macd - trend_macd_signal) AS distance
    FROM ({ALL_INDICATORS})
), marked AS (
    SELECT ticker, date, close, 100 * (lead(close, 7) OVER w / nullif(close, 0) - 1) AS return_after,
           distance > 0 AND lag(distance) OVER w <= 0 AS macd_up,
           distance < 0 AND lag(distance) OVER w >= 0 AS macd_down,
           rsi > 70 AND lag(rsi) OVER w <= 70 AS overbought, rsi < 30 AND lag(rsi) OVER w >= 30 AS oversold
    FROM measured WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, signal, close, return_after
FROM marked UNPIVOT (fired FOR signal IN (macd_up, macd_down, overbought, oversold)) WHERE fired
"""

SIGNAL_OUTCOMES = f"""
SELECT year(date)::INT AS year, signal, count(*) AS signals, count(return_after) AS with_outcome,
       avg((return_after > 0)::INT) AS share_higher, avg(return_after) AS mean_return
FROM ({SIGNALS}) GROUP BY year, signal
"""

DRAWDOWNS = f"""
WITH bars AS MATERIALIZED (SELECT * FROM ({CLEAN_BARS}) WHERE close > 0), falls AS (
    SELECT ticker, date AS trough_date, close AS trough_close,
           max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak_close, 100 * (close / peak_close - 1) AS drawdown
    FROM bars
), deepest AS (
    SELECT * FROM falls WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, peak_close, trough_close, trough_date) = 1
)
SELECT ticker, max(date) FILTER (date < trough_date) AS peak_date, peak_close, trough_date, trough_close, drawdown,
       min(date) FILTER (date > trough_date) AS recovery_date
FROM deepest JOIN bars USING (ticker) WHERE close >= peak_close
GROUP BY ticker, peak_close, trough_date, trough_close, drawdown
"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT *, if(daily_return > 0, 'gainer', 'loser') AS side FROM ({BACKFILLED_PRICES})
    QUALIFY lag(date) OVER (PARTITION BY ticker ORDER BY date) = date - 1 AND daily_return <> 0
)
SELECT date, side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
       ticker, close, volume, daily_return
FROM moves QUALIFY place <= 10
"""

BREADTH = f"""
SELECT *, (sum(advancing - declining) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) AS tickers, count(*) FILTER (daily_return > 0) AS advancing,
           count(*) FILTER (daily_return < 0) AS declining,
           count(*) FILTER (relative_strength_index > 70) AS overbought,
           count(*) FILTER (relative_strength_index < 30) AS oversold,
           median(daily_return) AS median_return, sum(volume)::BIGINT AS total_volume
    FROM ({ALL_INDICATORS}) GROUP BY date
)
"""

_INDEX_MEMBERS = f"""
WITH bars AS (
    SELECT * FROM ({BACKFILLED_PRICES}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY close > 0 AND lag(close) OVER w > 0 AND lag(date) OVER w = date - 1
), caps AS (
    SELECT * FROM ({COMBINED_QUOTES}) WHERE market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY payload_id DESC, pos, priority DESC) = 1
)
SELECT b.ticker, date, daily_return, market_cap::DOUBLE AS weight
FROM bars b ASOF JOIN caps c ON b.ticker = c.ticker AND epoch_us(date) > epoch_us(fetched_at)
"""

MARKET_INDEX = f"""
SELECT *, 100 * product(1 + index_return / 100) OVER (ORDER BY date) AS index_level
FROM (SELECT date, count(*) AS members, sum(weight) AS total_market_cap,
             sum(weight * daily_return) / sum(weight) AS index_return
      FROM ({_INDEX_MEMBERS}) GROUP BY date)
"""

MARKET_BETAS = f"""
WITH returns AS MATERIALIZED (
    SELECT ticker, date, daily_return, sum(weight * daily_return) OVER day / sum(weight) OVER day AS index_return
    FROM ({_INDEX_MEMBERS}) WINDOW day AS (PARTITION BY date)
)
SELECT r.*, count(*)::INT AS days,
       if(days >= 60 AND stddev_pop(w.index_return) >= 0.0001,
          covar_pop(w.daily_return, w.index_return) / var_pop(w.index_return), NULL) AS beta,
       if(beta IS NOT NULL AND stddev_pop(w.daily_return) >= 0.0001,
          corr(w.daily_return, w.index_return), NULL) AS correlation
FROM returns r JOIN returns w ON w.ticker = r.ticker AND w.date BETWEEN r.date - 89 AND r.date
GROUP BY r.ticker, r.date, r.daily_return, r.index_return
"""

MACD_TRADES = f"""
WITH tradable AS MATERIALIZED (SELECT ticker, date, close FROM ({BACKFILLED_PRICES}) WHERE close > 0), due AS (
    SELECT t.ticker, t.date, t.close, arg_max(signal, s.date) AS signal
    FROM (FROM ({SIGNALS}) WHERE signal LIKE 'macd%') s ASOF JOIN tradable t ON s.ticker = t.ticker AND s.date < t.date
    GROUP BY t.ticker, t.date, t.close
), deals AS (
    FROM due QUALIFY signal <> lag(signal, 1, 'macd_down') OVER (PARTITION BY ticker ORDER BY date)
), trades AS (
    SELECT ticker, date AS entry_date, close AS entry_price, lead(date) OVER w AS exit_date,
           coalesce(lead(close) OVER w, newest) AS exit_price
    FROM deals JOIN (SELECT ticker, arg_max(close, date) AS newest FROM tradable GROUP BY ticker) USING (ticker)
    WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY signal = 'macd_up'
)
SELECT *, 100 * (exit_price / entry_price - 1) AS trade_return, product(exit_price / entry_price) OVER w AS growth,
       exit_price / first(entry_price) OVER w AS hold_growth
FROM trades WINDOW w AS (PARTITION BY ticker ORDER BY entry_date)
"""

_RETURN_SERIES = f"""
WITH known AS (
    SELECT ticker, date, daily_return FROM ({ALL_INDICATORS})
    WHERE date BETWEEN DATE '2024-03-09' - 89 AND DATE '2024-03-09' AND daily_return IS NOT NULL
), calendar AS (
    SELECT ticker, DATE '2024-03-09' - unnest(range(90))::INT AS date
    FROM (SELECT ticker FROM known GROUP BY ticker HAVING count(*) >= 60)
)
SELECT ticker, date, coalesce(daily_return, 0) AS value FROM calendar LEFT JOIN known USING (ticker, date)
QUALIFY min(value) OVER (PARTITION BY ticker) < max(value) OVER (PARTITION BY ticker)
"""

# Use a brute-force self-join to validate the bucketed search.
CORRELATED_PAIRS = f"""
WITH series AS MATERIALIZED ({_RETURN_SERIES})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, corr(a.value, b.value) AS correlation
FROM series a JOIN series b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker HAVING correlation >= 0.9
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}), links(ticker, partner) AS (
    SELECT ticker_a, ticker_b FROM pairs UNION ALL SELECT ticker_b, ticker_a FROM pairs
), reachable(ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM ({_RETURN_SERIES})
    UNION
    SELECT r.ticker, l.partner FROM reachable r JOIN links l ON l.ticker = r.member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
"""
