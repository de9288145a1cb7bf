"""Indicator definitions: the inputs, formula and warm-up period of each indicator.

Periods are measured in bars, not days. The formulas follow those published by Granville (on-balance volume),
Quong and Soudack (money flow), Wilder (true range, directional index, relative strength), Bollinger, Appel
(MACD), Lane (stochastic oscillator) and Williams (awesome oscillator).
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np

from tickerloom.operators.indicators.rolling import (
    RollingStdDev,
    RollingMax,
    RollingMin,
    RollingFirst,
    RollingStatistic,
    RollingSum,
)
from tickerloom.operators.indicators.smoothing import BAR_NUMBER, SmoothedAverage

# SQL templates for the indicator inputs derived from the current and previous bar.
_TYPICAL_PRICE = "({high} + {low} + {close}) / 3"
_PREVIOUS_TYPICAL_PRICE = "(_previous_high + _previous_low + _previous_close) / 3"
_UP = "({high} - _previous_high)"
_DOWN = "(_previous_low - {low})"
_REAL_MEASURES = {
    "_high": "{high}",
    "_low": "{low}",
    "_close": "{close}",
    "_volume": "double({volume})",
    "_mid": "({high} + {low}) / 2",
    "_flow": f"{_TYPICAL_PRICE} * {{volume}}",
    "_rising_flow": f"if({_TYPICAL_PRICE} > {_PREVIOUS_TYPICAL_PRICE}, {_TYPICAL_PRICE} * {{volume}}, 0)",
    "_falling_flow": f"if({_TYPICAL_PRICE} < {_PREVIOUS_TYPICAL_PRICE}, {_TYPICAL_PRICE} * {{volume}}, 0)",
    "_change": "coalesce({close} - _previous_close, 0)",
    "_true_range": "greatest({high} - {low}, abs({high} - _previous_close), abs({low} - _previous_close))",
    # Directional movement: positive when the up move is larger (+DM), negative when the down move is larger (-DM).
    "_move": f"if({_UP} > greatest({_DOWN}, 0), {_UP}, if({_DOWN} > greatest({_UP}, 0), -{_DOWN}, 0))",
}
# Missing floating-point measures are NaN instead of null, so the many downstream steps can skip null checks.
MEASURES = {
    **{name: f"coalesce({sql}, double('NaN'))" for name, sql in _REAL_MEASURES.items()},
    "_signed_volume": "try_multiply(bigint({volume}), if({close} < _previous_close, -1, 1))",
}


@dataclass(frozen=True)
class RunningTotal:
    """The exact running sum of an integer measure; null once it overflows 64 bits."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}_total"


@dataclass(frozen=True)
class Indicator:
    """An indicator column. ``formula`` is a SQL template whose placeholders ``{0}``, ``{1}``, ... refer to ``inputs``."""

    name: str
    first_bar: int
    inputs: tuple[RollingStatistic | RunningTotal | SmoothedAverage, ...]
    formula: str = "{0}"

    def __post_init__(self) -> None:
        for source in self.inputs:
            if getattr(source, "rows", 1) < 1 or getattr(source, "inertia", 1) < 1:
                raise ValueError(f"The periods of {self.name} must be at least 1.")

    @property
    def is_recursive(self) -> bool:
        return any(isinstance(source, SmoothedAverage) for source in self.inputs)

    def named(self, name: str) -> "Indicator":
        """Return a copy with a different column name, so one indicator can be computed for several periods at once."""
        return replace(self, name=name)

    @property
    def sql(self) -> str:
        """The aliased SQL expression, which is null during the warm-up period and wherever the result is not finite."""
        value = self.formula.format(*(source.name for source in self.inputs))
        is_finite = f"abs(double({value})) < double('Infinity')"
        return f"if({BAR_NUMBER} >= {self.first_bar} AND {is_finite}, {value}, NULL) AS `{self.name}`"


def obv() -> Indicator:
    """On-balance volume: a running total that subtracts volume on bars that close lower and adds it otherwise."""
    return Indicator("volume_on_balance", 1, (RunningTotal("_signed_volume"),))


def vwap(periods: int = 14) -> Indicator:
    """Volume-weighted average price: the rolling mean of the typical price, (high + low + close) / 3, weighted by volume."""
    inputs = (RollingSum("_flow", periods), RollingSum("_volume", periods))
    return Indicator(
        "volume_weighted_avg_price", periods, inputs, "try_divide({0}, {1})"
    )


def mfi(periods: int = 14) -> Indicator:
    """Money flow index: positive money flow as a percentage of positive plus negative money flow."""
    inputs = (RollingSum("_rising_flow", periods), RollingSum("_falling_flow", periods))
    return Indicator(
        "volume_money_flow_index", periods, inputs, "100 * try_divide({0}, {0} + {1})"
    )


def atr(periods: int = 10) -> Indicator:
    """Average true range: the smoothed high-low range, extended to include the previous close."""
    average = SmoothedAverage(
        f"_true_range{periods}", ("_true_range",), periods, seed_bars=periods
    )
    return Indicator("volatility_avg_true_range", periods, (average,))


def bollinger_width(periods: int = 20, deviations: float = 2) -> Indicator:
    """Bollinger band width: the distance between the bands as a percentage of the mean close."""
    formula = f"{200 * deviations}D * try_divide({{0}}, {{0}}_mean)"
    return Indicator(
        "volatility_bollinger_bands_width",
        periods,
        (RollingStdDev("_close", periods),),
        formula,
    )


def ema_fast(periods: int = 12) -> Indicator:
    """Fast exponential moving average (EMA) of the close."""
    return Indicator("trend_ema_fast", periods, (_exponential(periods),))


def ema_slow(periods: int = 26) -> Indicator:
    """Slow exponential moving average (EMA) of the close."""
    return Indicator("trend_ema_slow", periods, (_exponential(periods),))


def macd(fast: int = 12, slow: int = 26) -> Indicator:
    """MACD line: the fast EMA of the close minus the slow EMA."""
    return Indicator(
        "trend_macd",
        max(fast, slow),
        (_exponential(fast), _exponential(slow)),
        "{0} - {1}",
    )


def macd_signal(periods: int = 9, fast: int = 12, slow: int = 26) -> Indicator:
    """MACD signal line: the EMA of the MACD line, starting at the first bar where that line has a value."""
    macd_line = macd(fast, slow)
    name = f"_signal{periods}_{fast}_{slow}"
    signal = SmoothedAverage(
        name,
        macd_line.inputs,
        (periods + 1) / 2,
        macd_line.first_bar,
        combine=np.subtract,
    )
    return Indicator("trend_macd_signal", macd_line.first_bar + periods - 1, (signal,))


def adx(periods: int = 14) -> Indicator:
    """Average directional index: trend strength from 0 to 100, based on the directional movement of highs and lows."""
    plus_dm = SmoothedAverage(
        f"_up{periods}", ("_move",), periods, 2, periods, _positive_part
    )
    minus_dm = SmoothedAverage(
        f"_down{periods}", ("_move",), periods, 2, periods, _negative_part
    )
    smoothed_dx = SmoothedAverage(
        f"_direction{periods}",
        (plus_dm, minus_dm),
        periods,
        periods + 1,
        periods,
        _directional_index,
    )
    return Indicator("trend_avg_directional_index", 2 * periods, (smoothed_dx,))


def rsi(periods: int = 14) -> Indicator:
    """Relative strength index: smoothed gains as a percentage of smoothed gains plus losses; 100 if there are no losses."""
    gain = SmoothedAverage(
        f"_gain{periods}", ("_change",), periods, combine=_positive_part
    )
    loss = SmoothedAverage(
        f"_loss{periods}", ("_change",), periods, combine=_negative_part
    )
    formula = "if({1} = 0, 100, 100 * try_divide({0}, {0} + {1}))"
    return Indicator("relative_strength_index", periods, (gain, loss), formula)


def stochastic(periods: int = 14) -> Indicator:
    """Stochastic oscillator (unsmoothed %K): the position of the close between the lowest low and highest high."""
    inputs = (
        RollingFirst("_close", 1),
        RollingMin("_low", periods),
        RollingMax("_high", periods),
    )
    formula = "100 * try_divide({0} - {1}, {2} - {1})"
    return Indicator("momentum_stochastic_oscillator", periods, inputs, formula)


def roc(periods: int = 12) -> Indicator:
    """Rate of change: the percentage change in the close over ``periods`` bars."""
    inputs = (RollingFirst("_close", 1), RollingFirst("_close", periods + 1))
    return Indicator(
        "momentum_rate_of_change",
        periods + 1,
        inputs,
        "100 * (try_divide({0}, {1}) - 1)",
    )


def awesome(fast: int = 5, slow: int = 34) -> Indicator:
    """Awesome oscillator: the fast minus the slow simple moving average of the mid price, (high + low) / 2."""
    inputs = (RollingSum("_mid", fast), RollingSum("_mid", slow))
    formula = f"{{0}} / {fast} - {{1}} / {slow}"
    return Indicator("momentum_awesome_oscillator", max(fast, slow), inputs, formula)


def daily_return() -> Indicator:
    """Daily return: the percentage change in the close since the previous bar, regardless of any gap in dates."""
    return roc(1).named("daily_return")


def _exponential(periods: int) -> SmoothedAverage:
    return SmoothedAverage(f"_exponential{periods}", ("_close",), (periods + 1) / 2)


def _positive_part(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0.0)


def _negative_part(values: np.ndarray) -> np.ndarray:
    return np.maximum(-values, 0.0)


def _directional_index(up: np.ndarray, down: np.ndarray) -> np.ndarray:
    return np.where(up + down == 0, 0.0, 100 * (np.abs(up - down) / (up + down)))


FAMILIES: Mapping[str, tuple[Callable[..., Indicator], ...]] = {
    "volume": (obv, vwap, mfi),
    "volatility": (atr, bollinger_width),
    "trend": (ema_fast, ema_slow, macd, macd_signal, adx),
    "momentum": (rsi, stochastic, roc, awesome),
    "other": (daily_return,),
}
_INDICATORS_BY_NAME = {
    factory().name: factory for family in FAMILIES.values() for factory in family
}

ALL = tuple(factory() for factory in _INDICATORS_BY_NAME.values())


def choose(settings: Mapping[str, Mapping[str, float]]) -> list[Indicator]:
    """Build indicators from a mapping of column name to arguments, e.g. ``{"trend_ema_slow": {"periods": 200}}``."""
    unknown = sorted(set(settings) - set(_INDICATORS_BY_NAME))
    if unknown:
        raise ValueError(
            f"Unknown indicators {unknown}; choose from {list(_INDICATORS_BY_NAME)}."
        )
    return [_INDICATORS_BY_NAME[name](**kwargs) for name, kwargs in settings.items()]
