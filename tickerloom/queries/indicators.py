"""Technical indicator queries over each ticker's full history, without screening."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import indicators
from tickerloom.operators.bars import (
    KEY_COLUMNS,
    REQUIRED_COLUMNS,
    clean_bars,
    resample_weekly,
)
from tickerloom.operators.indicators import BarColumns, Indicator, add_indicators
from tickerloom.operators.price_updates import compute_month_drift
from tickerloom.sources.landing import Landing

LONG_TERM_INDICATOR_SET = (
    indicators.ema_fast(50),
    indicators.ema_slow(200),
    indicators.bollinger_width(),
    indicators.rsi(),
    indicators.daily_return(),
)


def indicators_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all 15 indicators for every bar."""
    return add_indicators(clean_bars(Landing(spark, folder).raw_bars()))


def indicators_selected(
    spark: SparkSession,
    folder: str,
    chosen: Sequence[Indicator] = LONG_TERM_INDICATOR_SET,
    close: str = "adjclose",
) -> DataFrame:
    """Compute ``chosen`` indicators on bars with a non-null ``close`` column (default: long-term set, adjusted close)."""
    bars = clean_bars(Landing(spark, folder).raw_bars()).dropna(subset=[close])
    return add_indicators(
        bars, chosen, BarColumns(close=close), keep=[*KEY_COLUMNS, close]
    )


def indicator_obv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative volume, signed by the direction of the close."""
    return _compute_selected_indicators(
        spark, folder, ["close", "volume"], indicators.obv()
    )


def indicator_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling 14-bar volume-weighted average price (VWAP)."""
    return _compute_selected_indicators(
        spark, folder, REQUIRED_COLUMNS, indicators.vwap()
    )


def indicator_mfi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar money flow index (MFI): the percentage of money flow that occurred on rising prices."""
    return _compute_selected_indicators(
        spark, folder, REQUIRED_COLUMNS, indicators.mfi()
    )


def indicator_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 10-bar average true range (ATR)."""
    return _compute_selected_indicators(
        spark, folder, ["high", "low", "close"], indicators.atr()
    )


def indicator_bollinger_width(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Band width (20 bars, two standard deviations) as a percentage of the middle band."""
    return _compute_selected_indicators(
        spark, folder, ["close"], indicators.bollinger_width()
    )


def indicator_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages (EMA) of the close."""
    return _compute_selected_indicators(
        spark, folder, ["close"], indicators.ema_fast(), indicators.ema_slow()
    )


def indicator_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line and its 9-bar signal line."""
    return _compute_selected_indicators(
        spark, folder, ["close"], indicators.macd(), indicators.macd_signal()
    )


def indicator_adx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar average directional index (ADX), a measure of trend strength."""
    return _compute_selected_indicators(
        spark, folder, ["high", "low"], indicators.adx()
    )


def indicator_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return _compute_selected_indicators(spark, folder, ["close"], indicators.rsi())


def indicator_stochastic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stochastic oscillator: the position of the close within the 14-bar high-low range."""
    return _compute_selected_indicators(
        spark, folder, ["high", "low", "close"], indicators.stochastic()
    )


def indicator_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12-bar rate of change (ROC) of the close, in percent."""
    return _compute_selected_indicators(spark, folder, ["close"], indicators.roc())


def indicator_awesome(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the awesome oscillator: the 5-bar minus the 34-bar moving average of the high-low midpoint."""
    return _compute_selected_indicators(
        spark, folder, ["high", "low"], indicators.awesome()
    )


def indicator_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage change in the close from the previous bar."""
    return _compute_selected_indicators(
        spark, folder, ["close"], indicators.daily_return()
    )


def indicator_month_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare indicators computed from only the last 30 bars with their full-history values."""
    return compute_month_drift(
        clean_bars(Landing(spark, folder).raw_bars(), REQUIRED_COLUMNS)
    )


def weekly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to weekly bars and compute their return, fast EMA, RSI and ATR."""
    weekly_bars = resample_weekly(
        clean_bars(Landing(spark, folder).raw_bars(), ["open", *REQUIRED_COLUMNS])
    )
    weekly_return = indicators.daily_return().named("weekly_return")
    chosen = [weekly_return, indicators.ema_fast(), indicators.rsi(), indicators.atr()]
    return add_indicators(weekly_bars, chosen, BarColumns(date="week_start"))


def _compute_selected_indicators(
    spark: SparkSession, folder: str, values: Sequence[str], *chosen: Indicator
) -> DataFrame:
    return add_indicators(
        clean_bars(Landing(spark, folder).raw_bars(), values), chosen, keep=KEY_COLUMNS
    )
