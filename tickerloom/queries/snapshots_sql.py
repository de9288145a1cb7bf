"""DuckDB reference SQL for the snapshot queries. Commas inside quoted CSV fields are not supported."""

from tickerloom.queries.bars_sql import CLEAN_BARS, clean_bars

LATEST_BARS = f"""
SELECT * FROM ({CLEAN_BARS}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 30
"""


def _cell_expr(name: str) -> str:
    return f"""nullif(trim(cells[list_position(header, '{name}')], '"'), '')"""


def _price_expr(name: str) -> str:
    cast_expr = f"try_cast({_cell_expr(name)} AS DOUBLE)"
    return f"if(isfinite({cast_expr}), {cast_expr}, NULL) AS {name}"


SNAPSHOT_LINES = rf"""
WITH files AS (
    SELECT path, written_at, written_at = max(written_at) OVER () AS is_current,
           regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM snapshot_files WHERE finished
), lines AS (
    SELECT path, written_at, is_current, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line
    FROM files
)
SELECT path, written_at, is_current,
       if(list_contains(header, 'ticker'), {_cell_expr("ticker")}, {_cell_expr("symbol")}) AS ticker,
       try_cast(regexp_extract({_cell_expr("date")}, '^\d{{4}}-\d\d-\d\d') AS DATE) AS date,
       {_price_expr("open")}, {_price_expr("high")}, {_price_expr("low")}, {_price_expr("close")},
       try_cast(regexp_extract({_cell_expr("volume")}, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS volume,
       {_price_expr("adjclose")}
FROM (SELECT *, string_split(line, ',') AS cells FROM lines WHERE line <> '')
"""

TRACKED_TICKERS = f"""
SELECT ticker, max(date) AS snapshot_date FROM ({SNAPSHOT_LINES})
WHERE is_current AND ticker IS NOT NULL GROUP BY ticker
"""

FRESHNESS_SCHEDULE = f"""
WITH snapshots AS (
    SELECT written_at, max(date) AS max_date, count(DISTINCT ticker) AS tickers
    FROM (SELECT DISTINCT written_at FROM snapshot_files WHERE finished)
    LEFT JOIN ({SNAPSHOT_LINES}) USING (written_at)
    GROUP BY written_at
), runs AS (
    SELECT *, run - to_hours(if(isodow(run) = 7, 47, 23)) AS earliest
    FROM (SELECT *, unnest(range(TIMESTAMP '2024-03-06', TIMESTAMP '2024-03-12', INTERVAL 30 MINUTE)) AS run
          FROM snapshots)
)
SELECT written_at, timezone('UTC', run) AS as_of, max_date, tickers, timezone('UTC', earliest) AS threshold,
       coalesce(max_date::TIMESTAMP >= earliest, false) AS is_fresh
FROM runs
"""

TICKER_LAG = f"""
WITH latest AS (
    SELECT ticker, max(date) AS latest_date, arg_max(close, date) AS latest_close,
           (DATE '2024-03-18' - max(date))::INT AS days_behind
    FROM ({clean_bars("daily_bars")}) WHERE date <= DATE '2024-03-18' GROUP BY ticker
)
SELECT *, CASE WHEN days_behind IS NULL THEN 'silent' WHEN days_behind > 1 THEN 'stalled'
               ELSE 'current' END AS status
FROM ({TRACKED_TICKERS}) LEFT JOIN latest USING (ticker)
"""
