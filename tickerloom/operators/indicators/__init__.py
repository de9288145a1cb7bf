"""The 15 technical indicators.

``definitions`` declares the indicators, and ``evaluation`` adds any subset of them to a DataFrame of bars::

    add_indicators(bars, [ema_slow(200), rsi()], BarColumns(close="adjclose"))
"""

from tickerloom.operators.indicators.definitions import (
    ALL,
    Indicator,
    adx,
    atr,
    awesome,
    bollinger_width,
    choose,
    daily_return,
    ema_fast,
    ema_slow,
    macd,
    macd_signal,
    mfi,
    obv,
    roc,
    rsi,
    stochastic,
    vwap,
)
from tickerloom.operators.indicators.evaluation import (
    LATER_BARS,
    STATE,
    BarColumns,
    add_indicators,
    from_state,
    indicators_where,
    lookback,
    state_type,
    with_state,
    without_spare_state,
)

__all__ = [
    "ALL",
    "LATER_BARS",
    "STATE",
    "BarColumns",
    "Indicator",
    "add_indicators",
    "adx",
    "atr",
    "awesome",
    "bollinger_width",
    "choose",
    "daily_return",
    "ema_fast",
    "ema_slow",
    "from_state",
    "indicators_where",
    "lookback",
    "macd",
    "macd_signal",
    "mfi",
    "obv",
    "roc",
    "rsi",
    "state_type",
    "stochastic",
    "vwap",
    "with_state",
    "without_spare_state",
]
