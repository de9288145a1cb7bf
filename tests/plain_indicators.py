"""Pure-Python reference implementations of the 15 indicator formulas, used to verify the Spark versions."""

from itertools import accumulate, groupby
from statistics import fmean, pstdev


def _exponential(values: list[float], alpha: float) -> list[float]:
    return list(
        accumulate(values, lambda average, value: average + (value - average) * alpha)
    )


def _wilder_moving_average(values: list[float], periods: int) -> list[float]:
    """Return Wilder's moving average for each input, starting at the last value of the seed window."""
    if len(values) < periods:
        return []
    return _exponential([fmean(values[:periods]), *values[periods:]], 1 / periods)


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _compute_indicator_series(bars: list[dict]) -> dict[str, list]:
    """Return each indicator's series without its warm-up period. All series end at the last bar."""
    high, low, close, volume = (
        [bar[name] for bar in bars] for name in ("high", "low", "close", "volume")
    )
    tail_indices = range(1, len(bars))

    def rolling_windows(periods: int) -> list[slice]:
        return [slice(end - periods, end) for end in range(periods, len(bars) + 1)]

    def pct_change(periods: int) -> list[float | None]:
        return [
            100 * (new / old - 1) if old else None
            for old, new in zip(close, close[periods:])
        ]

    typical_price = [(h + lo + c) / 3 for h, lo, c in zip(high, low, close)]
    median_price = [(h + lo) / 2 for h, lo in zip(high, low)]
    money_flow = [price * vol for price, vol in zip(typical_price, volume)]
    positive_flow = [0.0] + [
        money_flow[i] * (typical_price[i] > typical_price[i - 1]) for i in tail_indices
    ]
    negative_flow = [0.0] + [
        money_flow[i] * (typical_price[i] < typical_price[i - 1]) for i in tail_indices
    ]
    signed_volume = volume[:1] + [
        -volume[i] if close[i] < close[i - 1] else volume[i] for i in tail_indices
    ]
    true_range = [high[0] - low[0]]
    true_range += [
        max(high[i] - low[i], abs(high[i] - close[i - 1]), abs(low[i] - close[i - 1]))
        for i in tail_indices
    ]
    ema_fast = _exponential(close, 2 / 13)
    ema_slow = _exponential(close, 2 / 27)
    macd = [fast - slow for fast, slow in zip(ema_fast, ema_slow)][25:]
    moves = [(high[i] - high[i - 1], low[i - 1] - low[i]) for i in tail_indices]
    plus_dm = _wilder_moving_average(
        [up if up > max(down, 0) else 0.0 for up, down in moves], 14
    )
    minus_dm = _wilder_moving_average(
        [down if down > max(up, 0) else 0.0 for up, down in moves], 14
    )
    directional_index = [
        _safe_divide(100 * abs(up - down), up + down) or 0.0
        for up, down in zip(plus_dm, minus_dm)
    ]
    avg_gain = _exponential(
        [0.0] + [max(close[i] - close[i - 1], 0.0) for i in tail_indices], 1 / 14
    )
    avg_loss = _exponential(
        [0.0] + [max(close[i - 1] - close[i], 0.0) for i in tail_indices], 1 / 14
    )
    return {
        "volume_on_balance": list(accumulate(signed_volume)),
        "volume_weighted_avg_price": [
            _safe_divide(sum(money_flow[w]), sum(volume[w]))
            for w in rolling_windows(14)
        ],
        "volume_money_flow_index": [
            _safe_divide(
                100 * sum(positive_flow[w]), sum(positive_flow[w] + negative_flow[w])
            )
            for w in rolling_windows(14)
        ],
        "volatility_avg_true_range": _wilder_moving_average(true_range, 10),
        "volatility_bollinger_bands_width": [
            _safe_divide(400 * pstdev(close[w]), fmean(close[w]))
            for w in rolling_windows(20)
        ],
        "trend_ema_fast": ema_fast[11:],
        "trend_ema_slow": ema_slow[25:],
        "trend_macd": macd,
        "trend_macd_signal": _exponential(macd, 2 / 10)[8:],
        "trend_avg_directional_index": _wilder_moving_average(directional_index, 14),
        "relative_strength_index": [
            100 * gain / (gain + loss) if loss else 100.0
            for gain, loss in zip(avg_gain, avg_loss)
        ][13:],
        "momentum_stochastic_oscillator": [
            _safe_divide(100 * (close[w][-1] - min(low[w])), max(high[w]) - min(low[w]))
            for w in rolling_windows(14)
        ],
        "momentum_rate_of_change": pct_change(12),
        "momentum_awesome_oscillator": [
            fmean(median_price[w][-5:]) - fmean(median_price[w])
            for w in rolling_windows(34)
        ],
        "daily_return": pct_change(1),
    }


def with_indicators(bars: list[dict]) -> list[dict]:
    """Return the bars sorted by ticker and date, with indicator values added."""
    rows = []
    for _, group in groupby(
        sorted(bars, key=lambda b: (b["ticker"], b["date"])), lambda b: b["ticker"]
    ):
        ticker_bars = list(group)
        padded = {
            name: [None] * (len(ticker_bars) - len(values)) + values
            for name, values in _compute_indicator_series(ticker_bars).items()
        }
        rows += [
            {**bar, **{name: values[i] for name, values in padded.items()}}
            for i, bar in enumerate(ticker_bars)
        ]
    return rows
