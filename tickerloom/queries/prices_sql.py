"""DuckDB reference SQL for the price job queries."""

from tickerloom.queries.bars_sql import BAR_COLUMNS, SCREENED_BARS, clean_bars
from tickerloom.queries.indicators_sql import build_indicators_sql
from tickerloom.queries.universe_sql import REFRESHED_UNIVERSE

BACKFILLED_PRICES = build_indicators_sql(SCREENED_BARS)

# The CTE shadows the stored_universe view so that screening reads the refreshed universe.
PIPELINE_PRICES = f"""
WITH stored_universe AS ({REFRESHED_UNIVERSE}), backfilled AS MATERIALIZED ({BACKFILLED_PRICES}), added AS (
    SELECT * FROM ({clean_bars("daily_bars")}) ANTI JOIN backfilled USING (ticker, date)
    WHERE date <= DATE '2024-03-18' AND ticker IN (SELECT ticker FROM backfilled)
)
SELECT *, 'backfill' AS loaded_by FROM backfilled
UNION ALL
SELECT *, 'daily' FROM ({build_indicators_sql(f"SELECT {BAR_COLUMNS} FROM backfilled UNION ALL FROM added")})
SEMI JOIN added USING (ticker, date)
"""

# A backfilled row becomes stale when the daily job inserts an earlier bar for the same ticker.
RESTATED_PRICES = f"""
WITH chained AS MATERIALIZED ({PIPELINE_PRICES})
SELECT * EXCLUDE (loaded_by)
FROM ({build_indicators_sql(f"SELECT {BAR_COLUMNS}, loaded_by FROM chained", columns=f"{BAR_COLUMNS}, loaded_by")})
QUALIFY loaded_by = 'backfill' AND date > min(date) FILTER (loaded_by = 'daily') OVER (PARTITION BY ticker)
"""
