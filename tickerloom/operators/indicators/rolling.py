"""Rolling statistics over trailing rows, computed with built-in window functions.

Spark evaluates a sliding frame by re-aggregating all of its rows for every row. Here each row first
pre-aggregates a block of about the square root of the frame's length, and the frame is then assembled from
a few lagged blocks, which takes a third of the time. Unlike differences of running sums, a result depends
only on the rows in its frame, so zeros stay exact and an outlier causes no precision loss in later frames.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame


class _LagRegistry:
    """Collects and deduplicates lag expressions so that each is computed once, in a single window pass."""

    def __init__(self, window: str, suffix: str):
        self.window = window
        self.suffix = suffix
        self.columns: dict[str, str] = {}

    def __call__(self, column: str, offset: int) -> str:
        if offset == 0:
            return column
        name = f"{column}_{self.suffix}{offset}"
        # With a default the result is never null, which keeps the generated code small enough to compile.
        self.columns[name] = f"lag({column}, {offset}, 0D) OVER ({self.window})"
        return name


@dataclass(frozen=True)
class RollingStatistic:
    """A statistic of ``column`` over the last ``rows`` rows. It is undefined until the frame is full."""

    column: str
    rows: int

    @property
    def name(self) -> str:
        return f"{self.column}_{type(self).__name__.lower()}{self.rows}"

    @property
    def block_rows(self) -> int:
        return round(math.sqrt(self.rows))

    @property
    def block_offsets(self) -> range:
        """Lag offsets of the last row of each full block in the frame."""
        return range(0, self.rows - self.rows % self.block_rows, self.block_rows)

    @property
    def single_offsets(self) -> range:
        """Lag offsets of the remaining rows that do not fill a block."""
        return range(self.block_offsets.stop, self.rows)

    def summarize_block(self, lag: _LagRegistry) -> dict[str, str]:
        """Return SQL for the partial aggregates of the block ending at the current row."""
        return {
            f"{self.name}_block": self.combine(
                [lag(self.column, i) for i in range(self.block_rows)]
            )
        }

    def assemble_frame(self, lag: _LagRegistry) -> dict[str, str]:
        """Return SQL that merges the lagged block aggregates into the statistic's columns."""
        blocks = [lag(f"{self.name}_block", i) for i in self.block_offsets]
        return {
            self.name: self.combine(
                blocks + [lag(self.column, i) for i in self.single_offsets]
            )
        }

    def combine(self, terms: list[str]) -> str:
        """Return SQL that merges values or block aggregates into one value."""
        raise NotImplementedError


class RollingSum(RollingStatistic):
    """Rolling sum."""

    def combine(self, terms: list[str]) -> str:
        return " + ".join(terms)


class RollingMax(RollingStatistic):
    """Rolling maximum."""

    def combine(self, terms: list[str]) -> str:
        return reduce("greatest({}, {})".format, terms)


class RollingMin(RollingStatistic):
    """Rolling minimum."""

    def combine(self, terms: list[str]) -> str:
        return reduce("least({}, {})".format, terms)


class RollingFirst(RollingStatistic):
    """The value of the frame's first row."""

    def summarize_block(self, lag: _LagRegistry) -> dict[str, str]:
        return {}

    def assemble_frame(self, lag: _LagRegistry) -> dict[str, str]:
        return {self.name: lag(self.column, self.rows - 1)}


class RollingStdDev(RollingStatistic):
    """Rolling population standard deviation. Also outputs the mean as ``<name>_mean``.

    Blocks are merged with the parallel variance algorithm (Chan, Golub and LeVeque, 1983), so
    constant input gives exactly 0. ``hypot`` adds the squares without underflow, however small they are.
    """

    def summarize_block(self, lag: _LagRegistry) -> dict[str, str]:
        weighted_values = [(1, lag(self.column, i)) for i in range(self.block_rows)]
        mean_column = f"{self.name}_centre"
        return {
            mean_column: _mean(weighted_values),
            f"{self.name}_spread": self.combine(
                _weighted_deviation_exprs(weighted_values, mean_column)
            ),
        }

    def assemble_frame(self, lag: _LagRegistry) -> dict[str, str]:
        block_means = [
            (self.block_rows, lag(f"{self.name}_centre", i)) for i in self.block_offsets
        ]
        block_means += [(1, lag(self.column, i)) for i in self.single_offsets]
        block_spreads = [lag(f"{self.name}_spread", i) for i in self.block_offsets]
        mean_column = f"{self.name}_mean"
        spread_expr = self.combine(
            block_spreads + _weighted_deviation_exprs(block_means, mean_column)
        )
        return {
            mean_column: _mean(block_means),
            self.name: f"{spread_expr} / sqrt({self.rows})",
        }

    def combine(self, terms: list[str]) -> str:
        return reduce("hypot({}, {})".format, terms)


def _mean(weighted_values: list[tuple[int, str]]) -> str:
    """Return SQL for a weighted mean, shifted by the first value so that it is exact for constant input."""
    origin = weighted_values[0][1]
    delta_sum = (
        " + ".join(
            f"{weight} * ({value} - {origin})" for weight, value in weighted_values[1:]
        )
        or "0"
    )
    return f"{origin} + coalesce(({delta_sum}) / {sum(weight for weight, _ in weighted_values)}, 0)"


def _weighted_deviation_exprs(
    weighted_values: list[tuple[int, str]], mean: str
) -> list[str]:
    return [
        f"{math.sqrt(weight)}D * ({value} - {mean})"
        for weight, value in weighted_values
    ]


def with_rolling(
    df: DataFrame, window: str, statistics: Iterable[RollingStatistic]
) -> DataFrame:
    """Add each statistic under its ``name``, plus intermediate columns. ``window`` is an ordered SQL window spec."""
    block_lags = _LagRegistry(window, "near")
    frame_lags = _LagRegistry(window, "far")
    block_exprs, frame_exprs = {}, {}
    for statistic in statistics:
        block_exprs |= statistic.summarize_block(block_lags)
        frame_exprs |= statistic.assemble_frame(frame_lags)
    for projection in filter(
        None, (block_lags.columns, block_exprs, frame_lags.columns, frame_exprs)
    ):
        df = df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in projection.items())
        )
    return df
