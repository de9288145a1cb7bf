"""Compare each query with its independent DuckDB SQL implementation on the sample tables."""

import pytest

from tests.comparing import assert_matches_sql
from tickerloom.queries import (
    bars,
    bars_sql,
    indicators,
    indicators_sql,
    market,
    market_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    snapshots,
    snapshots_sql,
    universe,
    universe_sql,
)

SQL_BY_QUERY = {
    universe.universe_refresh: universe_sql.REFRESHED_UNIVERSE,
    universe.screener_quotes_read: universe_sql.SCREENER_QUOTES,
    universe.asset_profiles_read: universe_sql.ASSET_PROFILES,
    universe.universe_rejects: universe_sql.REJECTED_SYMBOLS,
    universe.universe_changes: universe_sql.UNIVERSE_CHANGES,
    universe.universe_history: universe_sql.UNIVERSE_VERSIONS,
    universe.market_cap_ranking: universe_sql.MARKET_CAP_RANKING,
    bars.bars_clean: bars_sql.CLEAN_BARS,
    bars.bars_quality_report: bars_sql.QUALITY_REPORT,
    bars.bars_rejected: bars_sql.REJECTED_ROWS,
    bars.frozen_price_runs: bars_sql.FROZEN_RUNS,
    bars.unmatched_symbols: bars_sql.UNMATCHED_SYMBOLS,
    bars.history_gaps: bars_sql.HISTORY_GAPS,
    bars.bar_revisions: bars_sql.REVISIONS,
    bars.ticker_screen: bars_sql.SCREEN_VERDICTS,
    bars.screening_funnel: bars_sql.SCREENING_FUNNEL,
    bars.missing_days_recent: bars_sql.MISSING_DAYS,
    bars.ticker_screen_monthly: bars_sql.MONTHLY_SCREEN,
    snapshots.snapshot_write: snapshots_sql.LATEST_BARS,
    snapshots.snapshot_read: snapshots_sql.SNAPSHOT_LINES,
    snapshots.snapshot_freshness: snapshots_sql.FRESHNESS_SCHEDULE,
    snapshots.tracked_ticker_lag: snapshots_sql.TICKER_LAG,
    indicators.indicators_all: indicators_sql.ALL_INDICATORS,
    indicators.indicators_selected: indicators_sql.LONG_TERM_INDICATORS,
    indicators.indicator_obv: indicators_sql.ON_BALANCE_VOLUME,
    indicators.indicator_vwap: indicators_sql.VOLUME_WEIGHTED_PRICE,
    indicators.indicator_mfi: indicators_sql.MONEY_FLOW_INDEX,
    indicators.indicator_atr: indicators_sql.AVERAGE_TRUE_RANGE,
    indicators.indicator_bollinger_width: indicators_sql.BOLLINGER_WIDTH,
    indicators.indicator_ema: indicators_sql.EXPONENTIAL_AVERAGES,
    indicators.indicator_macd: indicators_sql.MACD,
    indicators.indicator_adx: indicators_sql.DIRECTIONAL_INDEX,
    indicators.indicator_rsi: indicators_sql.RELATIVE_STRENGTH,
    indicators.indicator_stochastic: indicators_sql.STOCHASTIC_OSCILLATOR,
    indicators.indicator_roc: indicators_sql.RATE_OF_CHANGE,
    indicators.indicator_awesome: indicators_sql.AWESOME_OSCILLATOR,
    indicators.indicator_daily_return: indicators_sql.DAILY_RETURN,
    indicators.indicator_month_drift: indicators_sql.MONTH_DRIFT,
    indicators.weekly_indicators: indicators_sql.WEEKLY_INDICATORS,
    prices.price_backfill: prices_sql.BACKFILLED_PRICES,
    prices.price_jobs_chain: prices_sql.PIPELINE_PRICES,
    prices.price_table_restate: prices_sql.RESTATED_PRICES,
    market.screened_latest_prices: market_sql.LATEST_PRICES,
    market.indicator_signals: market_sql.SIGNALS,
    market.signal_outcomes: market_sql.SIGNAL_OUTCOMES,
    market.signal_backtest: market_sql.MACD_TRADES,
    market.market_cap_index: market_sql.MARKET_INDEX,
    market.ticker_market_beta: market_sql.MARKET_BETAS,
    market.ticker_drawdowns: market_sql.DRAWDOWNS,
    market.daily_top_movers: market_sql.TOP_MOVERS,
    market.market_breadth: market_sql.BREADTH,
    market.correlated_ticker_pairs: market_sql.CORRELATED_PAIRS,
    market.correlated_ticker_groups: market_sql.CORRELATED_GROUPS,
    news.news_store_compact: news_sql.COMPACTED_STORE,
    news.news_publish_missing: news_sql.MISSING_MESSAGES,
    news.news_topic_reconcile: news_sql.TOPIC_RECONCILIATION,
    news.news_author_reach: news_sql.AUTHOR_REACH,
    news.news_ticker_mentions: news_sql.TICKER_MENTIONS,
    news.news_price_reaction: news_sql.PRICE_REACTION,
    news.ticker_news_daily: news_sql.NEWS_ATTENTION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), SQL_BY_QUERY[query], sample_folder)
