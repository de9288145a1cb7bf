"""DuckDB SQL reference implementations of the bar and screening queries."""

DEDUP_ORDER = "volume DESC, close DESC, high DESC, low DESC, open DESC NULLS LAST, adjclose DESC NULLS LAST"
BAR_COLUMNS = "ticker, date, open, high, low, close, volume, adjclose"


def build_typed_rows_sql(table: str) -> str:
    """Build SQL that parses a raw table's dates, nulls non-finite prices and flags valid rows as ``usable``."""
    return rf"""
    SELECT *, date IS NOT NULL AND high + low + close + volume IS NOT NULL AS usable
    FROM (
        SELECT symbol AS ticker,
               if(regexp_matches(date, '^\d{{4}}-\d\d-\d\d'), try_cast(date[:10] AS DATE), NULL) AS date,
               if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
               if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume,
               if(isfinite(adjclose), adjclose, NULL) AS adjclose,
               * EXCLUDE (symbol, date, open, high, low, close, volume, adjclose)
        FROM {table}
    )"""


def clean_bars(table: str, order_by: str = DEDUP_ORDER) -> str:
    """Build SQL that deduplicates a raw table by ticker and date, keeping the first valid row by ``order_by``."""
    return f"""
    SELECT {BAR_COLUMNS} FROM ({build_typed_rows_sql(table)}) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {order_by}) = 1"""


TYPED_ROWS = build_typed_rows_sql("raw_bars")

CLEAN_BARS = clean_bars("raw_bars")

QUALITY_REPORT = f"""
WITH landed AS (
    SELECT ticker, count(*) AS landed_rows, count(*) FILTER (date IS NULL) AS undated_rows,
           count(*) FILTER (date IS NOT NULL AND NOT usable) AS incomplete_rows,
           count(*) FILTER (usable) AS usable_rows
    FROM ({TYPED_ROWS}) GROUP BY ticker
), chosen AS (
    SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
           count(*) FILTER (close > high OR close < low OR low <= 0 OR volume < 0) AS inconsistent_bars
    FROM ({CLEAN_BARS}) GROUP BY ticker
), conflicts AS (
    SELECT ticker, count(*) AS conflict_days
    FROM (SELECT ticker FROM ({TYPED_ROWS}) WHERE usable
          GROUP BY ticker, date HAVING count(DISTINCT (high, low, close, volume)) > 1)
    GROUP BY ticker
)
SELECT ticker, landed_rows, undated_rows, incomplete_rows, usable_rows - coalesce(bars, 0) AS surplus_rows,
       coalesce(bars, 0) AS bars, coalesce(conflict_days, 0) AS conflict_days,
       coalesce(inconsistent_bars, 0) AS inconsistent_bars, first_date, last_date
FROM landed LEFT JOIN chosen USING (ticker) LEFT JOIN conflicts USING (ticker)
"""

REJECTED_ROWS = r"""
SELECT *, CASE WHEN try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL THEN 'no_date'
               WHEN isfinite(high) IS NOT TRUE THEN 'no_high' WHEN isfinite(low) IS NOT TRUE THEN 'no_low'
               WHEN isfinite(close) IS NOT TRUE THEN 'no_close' WHEN volume IS NULL THEN 'no_volume' END AS reason
FROM raw_bars WHERE reason IS NOT NULL
"""

FROZEN_RUNS = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars, close, sum(volume)::BIGINT AS volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, high, low, close ORDER BY date) AS run
    FROM ({CLEAN_BARS})
)
GROUP BY ticker, high, low, close, run HAVING count(*) >= 3
"""

UNMATCHED_SYMBOLS = f"""
SELECT *, (SELECT min(ticker) FROM stored_universe WHERE upper(trim(ticker)) = upper(trim(symbol))) AS likely_ticker
FROM (
    SELECT ticker AS symbol, count(*) AS landed_rows, max(date) AS last_date
    FROM ({TYPED_ROWS}) ANTI JOIN stored_universe USING (ticker) GROUP BY ticker
)
"""

HISTORY_GAPS = f"""
SELECT ticker, lag(date) OVER w + 1 AS gap_start, date - 1 AS gap_end,
       (date - lag(date) OVER w - 1)::INT AS gap_days, lag(close) OVER w AS close_before, close AS close_after
FROM ({CLEAN_BARS}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY gap_days > 0
"""

REVISIONS = f"""
WITH versions AS (
    SELECT * FROM ({build_typed_rows_sql("(FROM raw_bars UNION ALL FROM daily_bars)")}) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY ticker, date, fetched_at ORDER BY {DEDUP_ORDER}) = 1
), marked AS (
    SELECT *, high <> lag(high) OVER w OR low <> lag(low) OVER w OR close <> lag(close) OVER w
              OR volume <> lag(volume) OVER w AS revised
    FROM versions WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at)
)
SELECT ticker, date, count(*) AS versions, count(*) FILTER (revised) AS revisions,
       arg_min(close, fetched_at) AS first_close, arg_max(close, fetched_at) AS last_close,
       arg_min(volume, fetched_at) AS first_volume, arg_max(volume, fetched_at) AS last_volume,
       max(fetched_at) FILTER (revised) AS last_revised_at
FROM marked GROUP BY ticker, date HAVING revisions > 0
"""

SCREEN_VERDICTS = f"""
WITH measured AS (
    SELECT u.ticker, start_date, count(date) AS dated_rows,
           (29 - count(DISTINCT date) FILTER (date >= DATE '2024-02-11'))::INT AS missing_days
    FROM (SELECT ticker, min(start_date) AS start_date FROM stored_universe GROUP BY ticker) u
    LEFT JOIN ({TYPED_ROWS}) r ON r.ticker = u.ticker AND date <= DATE '2024-03-10'
    GROUP BY u.ticker, start_date
)
SELECT *, CASE WHEN start_date IS NULL OR start_date > DATE '2023-03-10' THEN 'too_young'
               WHEN dated_rows = 0 THEN 'no_bars' WHEN dated_rows < 365 THEN 'short_history'
               WHEN missing_days > 1 THEN 'recent_gaps' ELSE 'kept' END AS verdict
FROM measured
"""

SCREENED_BARS = f"""
SELECT * FROM ({CLEAN_BARS})
WHERE date <= DATE '2024-03-10' AND ticker IN (SELECT ticker FROM ({SCREEN_VERDICTS}) WHERE verdict = 'kept')
"""

SCREENING_FUNNEL = f"""
WITH reached AS (
    SELECT list_position(['too_young', 'no_bars', 'short_history', 'recent_gaps', 'kept'], verdict) AS last_stage
    FROM ({SCREEN_VERDICTS})
)
SELECT stage_no, stage, (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS tickers
FROM (VALUES (1, 'universe'), (2, 'seasoned'), (3, 'with_bars'), (4, 'long_history'), (5, 'no_recent_gaps'))
     stages(stage_no, stage)
"""

MISSING_DAYS = f"""
SELECT *, (count(*) OVER (PARTITION BY ticker))::INT AS missing_days
FROM (
    SELECT symbol AS ticker, DATE '2024-02-11' + unnest(range(29))::INT AS missing_date
    FROM (SELECT DISTINCT symbol FROM raw_bars)
    EXCEPT
    SELECT ticker, date FROM ({TYPED_ROWS})
)
"""

MONTHLY_SCREEN = f"""
WITH seasoned AS (
    SELECT * FROM (
        SELECT ticker, start_date, last_day(DATE '2016-01-01' + to_months(unnest(range(98))::INT)) AS month_end
        FROM (SELECT ticker, min(start_date) AS start_date FROM stored_universe GROUP BY ticker)
    ) WHERE month_end - start_date >= 366
), passed AS (
    SELECT month_end, s.ticker, count(*) AS dated_rows,
           (29 - count(DISTINCT date) FILTER (date > month_end - 29))::INT AS missing_days
    FROM seasoned s JOIN ({TYPED_ROWS}) r ON r.ticker = s.ticker AND date <= month_end
    GROUP BY month_end, s.ticker HAVING dated_rows >= 365 AND missing_days <= 1
)
SELECT p.*, before.ticker IS NULL AS entered
FROM passed p LEFT JOIN passed before ON before.ticker = p.ticker AND last_day(before.month_end + 1) = p.month_end
"""
