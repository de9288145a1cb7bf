"""Adds indicators to a table that has one bar per ticker and day.

All chosen indicators share one shuffle by ticker, one sort and their common inputs. Python is entered
once, and only if one of them is recursive.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tickerloom.operators.indicators.definitions import (
    ALL,
    MEASURES,
    Indicator,
    RunningTotal,
)
from tickerloom.operators.indicators.rolling import RollingStatistic, with_rolling
from tickerloom.operators.indicators.smoothing import (
    BAR_NUMBER,
    IS_FIRST,
    SmoothedAverage,
    with_averages,
)
from tickerloom.operators.rows import quote_identifiers

STATE = "indicator_state"
LATER_BARS = "later_bars"
_NEEDED_FOR_OUTPUT = "_feeds_wanted"


@dataclass(frozen=True)
class BarColumns:
    """Which columns play which part. Those that the chosen indicators use must not be null."""

    series: tuple[str, ...] = ("ticker",)
    date: str = "date"
    high: str = "high"
    low: str = "low"
    close: str = "close"
    volume: str = "volume"

    @property
    def window(self) -> str:
        """SQL for the window of each series in date order."""
        return f"PARTITION BY {', '.join(quote_identifiers(self.series))} ORDER BY `{self.date}`"

    @property
    def whole_series(self) -> str:
        """SQL for that window with all of the series as its frame."""
        return f"{self.window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def add_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator] = ALL,
    columns: BarColumns = BarColumns(),
    keep: Sequence[str] | None = None,
    tail: int = 0,
) -> DataFrame:
    """Every bar with its own columns, or those in ``keep``, followed by one column per indicator.

    With a ``tail``, that many last bars of each series also get ``LATER_BARS``, and the first of a full tail its
    ``STATE``, as in :func:`with_state`. Both are null elsewhere. A tail is enough to continue its series.
    """
    kept = bars.columns if keep is None else list(keep)
    if len({*kept, *_get_names(indicators)}) < len(kept) + len(indicators):
        raise ValueError(
            "Indicator names must differ from each other and from the columns of the bars."
        )
    windowed = [indicator for indicator in indicators if not indicator.is_recursive]
    totals = _collect_dependencies(indicators, RunningTotal)
    averages = _collect_dependencies(indicators, SmoothedAverage)
    counted = [f"int(count(*) OVER ({columns.whole_series})) AS _bars"] if tail else []
    rows = _append_columns(
        _with_bar_numbers(bars, columns, *counted), _measure_exprs(indicators, columns)
    )
    rows = _with_running_totals(rows, totals, columns)
    rows = with_rolling(
        rows, columns.window, _collect_dependencies(indicators, RollingStatistic)
    )
    rows = _append_columns(rows, [indicator.sql for indicator in windowed])
    for_tail = ["_bars", *_get_names(totals)] if tail else []
    rows = _apply_smoothing(
        rows, [*kept, BAR_NUMBER, *_get_names(windowed), *for_tail], averages, columns
    )
    values = [
        indicator.sql if indicator.is_recursive else f"`{indicator.name}`"
        for indicator in indicators
    ]
    if tail:
        later = f"_bars - {BAR_NUMBER}"
        state = f"struct({', '.join([BAR_NUMBER, *_get_names([*totals, *averages])])})"
        values.append(f"if({later} < {tail}, {later}, NULL) AS {LATER_BARS}")
        values.append(f"if({later} = {tail - 1}, {state}, NULL) AS {STATE}")
    return rows.selectExpr(*quote_identifiers(kept), *values)


def indicators_where(
    bars: DataFrame,
    wanted: str,
    indicators: Sequence[Indicator] = ALL,
    columns: BarColumns = BarColumns(),
) -> DataFrame:
    """The rows of :func:`add_indicators` in which the boolean column ``wanted`` is true.

    Cheaper when they are a few bars at the end of long histories, as older bars only feed the state.
    """
    return from_state(
        with_state(bars, wanted, 0, indicators, columns), wanted, indicators, columns
    )


def with_state(
    bars: DataFrame,
    wanted: str,
    keep_last: int = 0,
    indicators: Sequence[Indicator] = ALL,
    columns: BarColumns = BarColumns(),
) -> DataFrame:
    """The end of each series, with all that the indicators remember of its past in the column ``STATE``.

    The end starts :func:`lookback` bars before the first bar in which the column ``wanted`` is true, and
    has at least the last ``keep_last`` bars. ``LATER_BARS`` counts the bars after each one.

    If a series' first bar comes with a ``STATE`` from an earlier call, it stands for the whole history
    before it, and the results are the same to the last bit.
    """
    window = columns.window
    whole_series = columns.whole_series
    day = f"`{columns.date}`"
    resumes = STATE in bars.columns
    known_number = f"{STATE}.{BAR_NUMBER}" if resumes else "int(NULL)"
    rows = _with_bar_numbers(
        _append_columns(
            bars,
            [
                f"if(`{wanted}`, {day}, NULL) AS _wanted_day",
                f"{known_number} AS _known",
            ],
        ),
        columns,
        f"min(_wanted_day) OVER ({whole_series}) AS _first_wanted",
        f"count(*) OVER ({whole_series}) AS _bars",
        f"first(_known) OVER ({whole_series}) AS _first_number",
        f"lead({day}, {lookback(indicators)}) OVER ({window}) AS _last_fed",
    )
    totals = _collect_dependencies(indicators, RunningTotal)
    averages = _collect_dependencies(indicators, SmoothedAverage)
    carried = _get_names([*totals, *averages])
    feeds_wanted = "coalesce(_last_fed >= _first_wanted, _first_wanted IS NOT NULL)"
    marks = {
        LATER_BARS: f"int(_bars - {BAR_NUMBER})",
        _NEEDED_FOR_OUTPUT: feeds_wanted,
        "_needed": f"{feeds_wanted} OR _bars - {BAR_NUMBER} < {keep_last}",
        BAR_NUMBER: f"{BAR_NUMBER} + coalesce(_first_number - 1, 0)",
        **{
            f"{name}_resumed": f"if({IS_FIRST}, {STATE}.{name}, NULL)"
            for name in carried
            if resumes
        },
    }
    rows = rows.filter(f"_first_wanted IS NOT NULL OR {keep_last} > 0")
    rows = rows.withColumns({name: F.expr(sql) for name, sql in marks.items()})
    rows = _with_running_totals(
        _append_columns(rows, _measure_exprs(indicators, columns)), totals, columns
    )
    kept = [
        *(name for name in bars.columns if name != STATE),
        LATER_BARS,
        _NEEDED_FOR_OUTPUT,
    ]
    rows = _apply_smoothing(
        rows,
        [*kept, BAR_NUMBER, *_get_names(totals)],
        averages,
        columns,
        only="_needed",
    )
    return rows.selectExpr(
        *quote_identifiers(kept),
        f"struct({', '.join([BAR_NUMBER, *carried])}) AS {STATE}",
    )


def without_spare_state(ends: DataFrame, wanted: str, tail: int) -> DataFrame:
    """Rows of :func:`with_state` at a third of their size, for storing.

    ``STATE`` stays only where it is read again: on the ``wanted`` bars, and on the first of a series' last ``tail``.
    """
    return ends.withColumn(
        STATE, F.expr(f"if(`{wanted}` OR {LATER_BARS} = {tail - 1}, {STATE}, NULL)")
    )


def from_state(
    ends: DataFrame,
    wanted: str,
    indicators: Sequence[Indicator] = ALL,
    columns: BarColumns = BarColumns(),
) -> DataFrame:
    """The ``wanted`` rows of :func:`with_state` with their indicators, in place of the columns that it added."""
    kept = [
        name
        for name in ends.columns
        if name not in (STATE, LATER_BARS, _NEEDED_FOR_OUTPUT)
    ]
    recursive = [indicator for indicator in indicators if indicator.is_recursive]
    rows = _append_columns(
        _append_columns(ends.filter(_NEEDED_FOR_OUTPUT), [f"{STATE}.*"]),
        [indicator.sql for indicator in recursive],
    )
    rows = _append_columns(
        _append_columns(rows, _previous_price_exprs(ends, columns)),
        _measure_exprs(indicators, columns),
    )
    rows = with_rolling(
        rows, columns.window, _collect_dependencies(indicators, RollingStatistic)
    )
    values = [
        f"`{indicator.name}`" if indicator.is_recursive else indicator.sql
        for indicator in indicators
    ]
    return rows.filter(f"`{wanted}`").selectExpr(*quote_identifiers(kept), *values)


def state_type(indicators: Sequence[Indicator] = ALL) -> StructType:
    """The type of ``STATE``: the bar's number, the running totals and the recursive averages."""
    carried = [
        StructField(
            source.name,
            LongType() if isinstance(source, RunningTotal) else DoubleType(),
        )
        for source in _collect_dependencies(indicators, (RunningTotal, SmoothedAverage))
    ]
    return StructType([StructField(BAR_NUMBER, IntegerType()), *carried])


def lookback(indicators: Sequence[Indicator] = ALL) -> int:
    """How many bars before a bar its indicators read at most, apart from the state."""
    return max(
        (
            statistic.rows
            for statistic in _collect_dependencies(indicators, RollingStatistic)
        ),
        default=1,
    )


def _with_bar_numbers(bars: DataFrame, columns: BarColumns, *more: str) -> DataFrame:
    """The first pass over each series: bar numbers, the previous bar's prices, and ``more`` window SQL."""
    number = f"row_number() OVER ({columns.window}) AS {BAR_NUMBER}"
    rows = _append_columns(bars, [number, *_previous_price_exprs(bars, columns), *more])
    return _append_columns(rows, [f"{BAR_NUMBER} = 1 AS {IS_FIRST}"])


def _previous_price_exprs(bars: DataFrame, columns: BarColumns) -> list[str]:
    return [
        f"double(lag(`{getattr(columns, role)}`) OVER ({columns.window})) AS _previous_{role}"
        for role in ("high", "low", "close")
        if getattr(columns, role) in bars.columns
    ]


def _measure_exprs(indicators: Sequence[Indicator], columns: BarColumns) -> list[str]:
    roles = {
        role: f"double(`{getattr(columns, role)}`)" for role in ("high", "low", "close")
    }
    roles["volume"] = f"`{columns.volume}`"
    return [
        f"{MEASURES[name].format(**roles)} AS {name}"
        for name in _collect_dependencies(indicators, str)
    ]


def _with_running_totals(
    rows: DataFrame, totals: Sequence[RunningTotal], columns: BarColumns
) -> DataFrame:
    def running(total: RunningTotal) -> str:
        resumed = f"{total.name}_resumed"
        term = (
            f"coalesce({resumed}, {total.column})"
            if resumed in rows.columns
            else total.column
        )
        return f"try_sum({term}) OVER ({columns.window} ROWS UNBOUNDED PRECEDING) AS {total.name}"

    return _append_columns(rows, [running(total) for total in totals])


def _apply_smoothing(
    rows: DataFrame,
    kept: list[str],
    averages: list[SmoothedAverage],
    columns: BarColumns,
    only: str | None = None,
) -> DataFrame:
    """The ``kept`` columns and the averages. Nothing else is sent to Python or back."""
    if not averages:
        return (rows.filter(only) if only else rows).selectExpr(quote_identifiers(kept))
    read = {
        IS_FIRST,
        only,
        *(a.resumed for a in averages),
        *(s for a in averages for s in a.sources),
    }
    sent = rows.selectExpr(
        quote_identifiers(name for name in rows.columns if name in kept or name in read)
    )
    # The windows have left the rows in this order already, so stating it costs no second sort.
    ordered = sent.sortWithinPartitions(*columns.series, columns.date)
    return with_averages(ordered, averages, kept + _get_names(averages), only)


def _collect_dependencies(
    indicators: Sequence[Indicator], kind: type | tuple[type, ...]
) -> list:
    """The distinct inputs of one kind that the indicators use, directly or through another input."""

    def walk(sources: Iterable) -> Iterator:
        for source in sources:
            if not isinstance(source, str):
                yield from walk(
                    source.sources
                    if isinstance(source, SmoothedAverage)
                    else [source.column]
                )
            yield source

    used = walk(source for indicator in indicators for source in indicator.inputs)
    return list(dict.fromkeys(source for source in used if isinstance(source, kind)))


def _append_columns(rows: DataFrame, expressions: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", *expressions) if expressions else rows


def _get_names(
    named: Iterable[Indicator | RunningTotal | SmoothedAverage],
) -> list[str]:
    return [item.name for item in named]
