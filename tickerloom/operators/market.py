"""Reports across all tickers, built on the price table and the quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import percent_change
from tickerloom.operators import indicators
from tickerloom.operators.bars import ticker_window, get_latest_bars, cast_raw_rows
from tickerloom.operators.ranking import compute_exact_medians, with_rank
from tickerloom.operators.rows import get_min_row_per_key
from tickerloom.operators.universe import get_latest_quotes
from tickerloom.sources.scratch import materialize

# Standard thresholds for the relative strength index (RSI).
OVERBOUGHT = 70
OVERSOLD = 30

QUOTE_INDICATORS = (indicators.daily_return(), indicators.vwap())
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# MACD and its signal line count as equal within this fraction of the price, to ignore floating-point noise.
_MACD_TOLERANCE = 1e-9
_MACD_INDICATORS = (indicators.ema_slow(), indicators.macd(), indicators.macd_signal())


def get_latest_prices(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each ticker's latest close, ``QUOTE_INDICATORS`` and market cap. Only the trailing bars are required."""
    latest_bars = get_latest_bars(indicators.add_indicators(bars, QUOTE_INDICATORS), 1)
    market_caps = universe.groupBy("ticker").agg(
        F.max("market_cap").alias("market_cap")
    )
    indicator_names = [indicator.name for indicator in QUOTE_INDICATORS]
    return latest_bars.join(market_caps, "ticker", "left").select(
        "ticker", "date", "close", *indicator_names, "market_cap"
    )


def detect_signals(bars: DataFrame, horizon_bars: int = 7) -> DataFrame:
    """Find MACD signal-line crossovers and RSI threshold crossings, with the forward return over ``horizon_bars``."""
    signal_indicators = [*_MACD_INDICATORS, indicators.rsi()]
    side = _macd_side()
    rsi = F.col("relative_strength_index")
    conditions = {
        "macd_up": side > 0,
        "macd_down": side < 0,
        "overbought": rsi > OVERBOUGHT,
        "oversold": rsi < OVERSOLD,
    }
    df = indicators.add_indicators(
        bars.select("ticker", "date", "close"), signal_indicators
    ).withColumns(conditions)
    signal_exprs = [
        F.when(F.col(name) & ~F.lag(name).over(ticker_window()), name)
        for name in conditions
    ]
    forward_close = F.lead("close", horizon_bars).over(ticker_window())
    bars_with_signals = df.withColumns(
        {
            "signals": F.array(signal_exprs),
            "return_after": percent_change(forward_close, F.col("close")),
        }
    )
    events = bars_with_signals.select(
        "ticker", "date", F.explode("signals").alias("signal"), "close", "return_after"
    )
    return events.filter(F.col("signal").isNotNull())


def _macd_side() -> Column:
    macd_diff = F.col("trend_macd") - F.col("trend_macd_signal")
    return F.when(
        F.abs(macd_diff) <= _MACD_TOLERANCE * F.abs("trend_ema_slow"), 0
    ).otherwise(F.signum(macd_diff))


def backtest_macd(bars: DataFrame) -> DataFrame:
    """Backtest buying on upward MACD crossovers and selling on downward ones, without fees. Return one row per trade.

    Orders fill at the next positive close, and open trades are valued at the latest one. ``growth`` compounds
    the ticker's trades to date, and ``hold_growth`` is the buy-and-hold benchmark since its first entry.
    """
    window = ticker_window()
    side = F.col("side")
    close = F.col("close")
    df = indicators.add_indicators(
        bars.select("ticker", "date", "close"), _MACD_INDICATORS
    ).withColumn("side", _macd_side())
    bars_with_signals = df.withColumn(
        "buy", F.when((side != 0) & (F.lag(side).over(window) != side), side > 0)
    )
    # A position is open after a bar if and only if the most recent crossover before that bar was upward.
    last_signal = F.last("buy", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tradable_bars = bars_with_signals.withColumn(
        "holds", F.coalesce(last_signal, F.lit(False))
    ).filter(close > 0)
    latest_close = F.last(close).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    positions = tradable_bars.withColumns(
        {"held": F.lag("holds", 1, False).over(window), "newest": latest_close}
    )
    exit_columns = {
        "exit_date": F.lead("date").over(window),
        "exit_price": F.coalesce(F.lead(close).over(window), "newest"),
    }
    exit_price = F.col("exit_price")
    trades = positions.filter("holds != held").withColumns(exit_columns).filter("holds")
    return trades.select(
        "ticker",
        F.col("date").alias("entry_date"),
        close.alias("entry_price"),
        *exit_columns,
        percent_change(exit_price, close).alias("trade_return"),
        F.product(exit_price / close).over(window).alias("growth"),
        (exit_price / F.first(close).over(window)).alias("hold_growth"),
    )


def summarize_signal_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate :func:`detect_signals` events by year and signal: counts, share of gains and mean forward return."""
    forward_return = F.col("return_after")
    return events.groupBy(F.year("date").alias("year"), "signal").agg(
        F.count("*").alias("signals"),
        F.count(forward_return).alias("with_outcome"),
        F.try_divide(F.count_if(forward_return > 0), F.count(forward_return)).alias(
            "share_higher"
        ),
        F.avg(forward_return).alias("mean_return"),
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each ticker's close, in percent, and its recovery date.

    Ties go to the earliest drawdown. Non-positive closes are feed errors and are ignored.
    """
    close = F.col("close")
    bars_with_peak = bars.filter(close > 0).withColumn(
        "peak", F.max(F.struct("close", "date")).over(ticker_window())
    )
    # Each peak starts a drawdown period that lasts until the close recovers to that peak.
    periods = bars_with_peak.groupBy("ticker", F.col("peak.date").alias("date")).agg(
        F.max(close).alias("peak_close"),
        F.min(F.struct("close", "date")).alias("trough"),
    )
    drawdowns = periods.select(
        "ticker",
        F.col("date").alias("peak_date"),
        "peak_close",
        F.col("trough.date").alias("trough_date"),
        F.col("trough.close").alias("trough_close"),
        percent_change(F.col("trough.close"), F.col("peak_close")).alias("drawdown"),
        F.lead("date").over(ticker_window()).alias("recovery_date"),
    )
    return get_min_row_per_key(
        drawdowns.filter(F.col("drawdown") < 0), ["ticker"], ["drawdown", "peak_date"]
    )


def find_top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Find each day's top gainers and losers, excluding returns that span a gap in the history."""
    is_consecutive = F.datediff("date", F.lag("date").over(ticker_window())) == 1
    df = indicators.add_indicators(
        bars.withColumn("consecutive", is_consecutive), [indicators.daily_return()]
    )
    daily_return = F.col("daily_return")
    movers = df.filter(F.col("consecutive") & (daily_return != 0))
    movers = movers.withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    # Spark applies the top-N limit to each input partition before it shuffles by day.
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    top_movers = movers.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return top_movers.select(
        "date", "side", "place", "ticker", "close", "volume", "daily_return"
    )


def compute_breadth(prices: DataFrame) -> DataFrame:
    """Count advancing, declining, overbought and oversold tickers per day, with median return and total volume."""
    daily_return = F.col("daily_return")
    rsi = F.col("relative_strength_index")
    df = materialize(
        prices.select(
            "date",
            "volume",
            daily_return,
            (rsi > OVERBOUGHT).alias("high"),
            (rsi < OVERSOLD).alias("low"),
        )
    )
    daily_stats = df.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if(daily_return > 0).alias("advancing"),
        F.count_if(daily_return < 0).alias("declining"),
        F.count_if("high").alias("overbought"),
        F.count_if("low").alias("oversold"),
        F.try_sum("volume").alias("total_volume"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    advance_decline_line = F.sum(F.col("advancing") - F.col("declining")).over(
        Window.orderBy("date")
    )
    return daily_stats.join(
        compute_exact_medians(df, "date", "daily_return", "median_return"),
        "date",
        "left",
    ).select(
        *daily_stats.columns[:-1],
        "median_return",
        "total_volume",
        advance_decline_line.alias("advance_decline_line"),
    )


def rank_by_market_cap(quotes: DataFrame) -> DataFrame:
    """Compute each quoted coin's market cap rank and share per refresh day, with its previous day's rank."""
    cap_quotes = quotes.select(
        "ticker", "fetched_at", "payload_id", "pos", "market_cap"
    )
    latest_quotes = get_latest_quotes(
        cap_quotes.withColumn("quote_day", utc_day(F.col("fetched_at"))), "quote_day"
    )
    market_caps = materialize(
        latest_quotes.filter(F.col("market_cap") > 0).select(
            "quote_day", "ticker", "market_cap"
        )
    )
    exact_total = F.sum(F.col("market_cap").cast("decimal(38,0)"))
    daily_totals = market_caps.groupBy("quote_day").agg(
        exact_total.cast("double").alias("total")
    )
    window = Window.partitionBy("ticker").orderBy("quote_day")
    is_consecutive = F.datediff("quote_day", F.lag("quote_day").over(window)) == 1
    # The totals have one row per calendar day, so they are small enough to broadcast.
    ranked_caps = with_rank(market_caps, "quote_day", "market_cap", "cap_rank").join(
        F.broadcast(daily_totals), "quote_day"
    )
    return ranked_caps.select(
        *market_caps.columns,
        "cap_rank",
        (F.col("market_cap") / F.col("total")).alias("cap_share"),
        F.when(is_consecutive, F.lag("cap_rank").over(window)).alias("previous_rank"),
    )


def estimate_return_quantiles(
    prices: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate ``QUANTILES`` of all daily returns in each month, using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "daily_return", list(QUANTILES.values()), round(1 / rank_error)
    )
    monthly_stats = (
        prices.filter(F.col("daily_return").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), approx_quantiles.alias("estimates"))
    )
    quantile_columns = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return monthly_stats.select("month_start", "return_count", *quantile_columns)


def estimate_active_tickers(raw_bars: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct tickers that traded in each month, each year and overall.

    The rows are read once into a HyperLogLog sketch per month, and the sketches are merged for longer periods.
    With 14 bits the standard error is below 1 percent.
    """
    active_bars = cast_raw_rows(raw_bars).filter(
        F.col("date").isNotNull() & (F.col("volume") > 0)
    )
    monthly_sketches = active_bars.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), sketch_bits).alias("sketch"),
    )
    month = F.col("month").cast("string")
    periods = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("active_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("tickers"),
        )
    )
