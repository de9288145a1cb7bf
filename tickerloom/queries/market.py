"""Cross-ticker queries: latest prices, signals, top movers, breadth, the market index and correlation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import correlation, indicators, market, market_index
from tickerloom.operators.bars import REQUIRED_COLUMNS, clean_bars
from tickerloom.operators.correlated_groups import find_correlated_groups
from tickerloom.operators.screening import get_screened_bars, get_screened_histories
from tickerloom.operators.universe import union_quote_sources
from tickerloom.plans.market import build_index
from tickerloom.queries import BACKFILL_TIME, LAST_COMPLETE_DAY
from tickerloom.queries.indicators import indicator_daily_return
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing
from tickerloom.sources.scratch import materialize


def screened_latest_prices(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return the latest close, daily return and volume-weighted average price for each screened ticker."""
    landing = Landing(spark, folder)
    universe = landing.stored_universe()
    recent_bars = get_screened_bars(
        universe,
        landing.raw_bars(),
        as_of,
        REQUIRED_COLUMNS,
        indicators.lookback(market.QUOTE_INDICATORS),
    )
    return market.get_latest_prices(recent_bars, universe)


def indicator_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return MACD signal-line crossovers and RSI threshold crossings with their forward returns."""
    return market.detect_signals(
        clean_bars(Landing(spark, folder).raw_bars(), ["close"])
    )


def signal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of signals with a positive seven-bar forward return, by year and signal type."""
    return market.summarize_signal_outcomes(indicator_signals(spark, folder))


def signal_backtest(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return each MACD crossover trade for the screened tickers, with compounded growth versus buy-and-hold."""
    return market.backtest_macd(_load_screened_closes(Landing(spark, folder), as_of))


def market_cap_index(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Write and return the daily index of the screened tickers, weighted by market cap as of the start of each day."""
    landing = Landing(spark, folder)
    return build_index(
        _load_screened_closes(landing, as_of),
        _load_all_quotes(landing),
        Catalog.temporary(spark).market_index(),
    )


def ticker_market_beta(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return each index member's rolling 90-day beta against the index."""
    landing = Landing(spark, folder)
    members = market_index.get_index_members(
        _load_screened_closes(landing, as_of), _load_all_quotes(landing)
    )
    return market_index.compute_market_betas(materialize(members))


def ticker_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's maximum drawdown and its recovery date."""
    return market.compute_max_drawdowns(
        clean_bars(Landing(spark, folder).raw_bars(), ["close"])
    )


def daily_top_movers(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return each day's top ten gainers and losers among the screened tickers."""
    landing = Landing(spark, folder)
    return market.find_top_movers(
        get_screened_bars(
            landing.stored_universe(), landing.raw_bars(), as_of, ["close", "volume"]
        )
    )


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily advancing, declining, overbought and oversold ticker counts, median return and total volume."""
    bars = clean_bars(Landing(spark, folder).raw_bars(), ["close", "volume"])
    selected_indicators = [indicators.daily_return(), indicators.rsi()]
    return market.compute_breadth(
        indicators.add_indicators(bars, selected_indicators, keep=["date", "volume"])
    )


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of daily returns across all tickers, by month."""
    return market.estimate_return_quantiles(indicator_daily_return(spark, folder))


def active_tickers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of traded tickers by month, by year and overall."""
    return market.estimate_active_tickers(Landing(spark, folder).raw_bars())


def correlated_ticker_pairs(
    spark: SparkSession, folder: str, last_day: date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Return ticker pairs with a daily return correlation of at least 0.9 over the last 90 days."""
    return correlation.find_correlated_pairs(
        correlation.build_return_series(Landing(spark, folder).raw_bars(), last_day)
    )


def correlated_ticker_groups(
    spark: SparkSession, folder: str, last_day: date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Group correlated tickers that track the same asset, to avoid double-counting exposure."""
    return find_correlated_groups(
        correlation.build_return_series(Landing(spark, folder).raw_bars(), last_day)
    )


def _load_screened_closes(landing: Landing, as_of: datetime) -> DataFrame:
    return get_screened_histories(
        landing.stored_universe(), landing.raw_bars(), as_of, ["close"]
    )


def _load_all_quotes(landing: Landing) -> DataFrame:
    return union_quote_sources(landing.screener_payloads(), landing.screener_archive())
