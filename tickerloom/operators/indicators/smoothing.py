"""Recursive averages, the only part of the indicators that a window frame cannot express.

Spark partitions and sorts the series. Each task then streams through its rows in chunks of bounded size
and vectorizes the recurrence across all series in a chunk, one bar per array operation.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.operators.workers import iter_with_memory_release

# Required input columns: the row number within the series, and a flag for the series' first row.
BAR_NUMBER = "_bar_number"
IS_FIRST = "_is_first"

CHUNK_ROWS = 131_072
# Rows can be arbitrarily wide, so a row limit alone does not bound a chunk's memory use.
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class SmoothedAverage:
    """An exponential moving average with smoothing factor ``1 / inertia``.

    Its input is ``combine`` applied to the ``sources``, which are columns or other averages. Input before
    ``first_bar`` is ignored, and the average is seeded with the simple mean of its first ``seed_bars`` values.
    """

    name: str
    sources: tuple["str | Average", ...]
    inertia: float
    first_bar: int = 1
    seed_bars: int = 1
    combine: Callable[..., np.ndarray] = field(default=np.asarray, compare=False)

    @property
    def resumed(self) -> str:
        """Name of an optional column that, where not null, holds the saved average for a series' first row."""
        return f"{self.name}_resumed"

    @property
    def depth(self) -> int:
        """Length of the longest chain of averages that this one depends on."""
        return max(
            (
                1 + source.depth
                for source in self.sources
                if isinstance(source, SmoothedAverage)
            ),
            default=0,
        )


def with_averages(
    df: DataFrame,
    averages: Sequence[SmoothedAverage],
    output_columns: Sequence[str],
    filter_column: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute ``averages`` over ``df``. Each series must be contiguous and sorted within a single partition.

    Each of ``output_columns`` is an input column or the name of an average. If the boolean ``filter_column``
    is given, all rows contribute to the averages but only those where it is true are returned.
    """
    average_names = {average.name for average in averages}
    schema = StructType(
        [
            StructField(n, DoubleType(), False) if n in average_names else df.schema[n]
            for n in output_columns
        ]
    )
    stages = [
        list(stage)
        for _, stage in groupby(sorted(averages, key=_get_depth), key=_get_depth)
    ]

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(average_names, 0.0)
        for chunk in _iter_chunks(batches, chunk_rows):
            series = _InterleavedSeries(chunk[IS_FIRST].to_numpy())
            for stage in stages:
                for average, values in zip(
                    stage, _compute_stage(chunk, series, stage, last_values)
                ):
                    last_values[average.name] = values[-1]
                    chunk = chunk.append_column(average.name, pa.array(values))
            result = chunk.select(list(output_columns))
            yield from (
                result if filter_column is None else result.filter(chunk[filter_column])
            ).to_batches()

    return df.mapInArrow(
        lambda batches: iter_with_memory_release(smooth_partition(batches)), schema
    )


def _get_depth(average: SmoothedAverage) -> int:
    return average.depth


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        buffered_bytes += batch.nbytes
        if buffered_rows >= chunk_rows or buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


class _InterleavedSeries:
    """Maps a chunk's rows to interleaved order: every series' first row, then every second row, and so on.

    Longer series come first within a step, so the active series are always a leading slice.
    """

    def __init__(self, is_first: np.ndarray):
        starts = np.union1d([0], np.flatnonzero(is_first))
        lengths = np.diff(starts, append=len(is_first))
        lanes = np.argsort(np.argsort(-lengths))
        steps = np.arange(len(is_first)) - np.repeat(starts, lengths)
        self.widths = np.bincount(steps)
        self.places = (np.cumsum(self.widths) - self.widths)[steps] + np.repeat(
            lanes, lengths
        )
        self.continued_lane = None if is_first[0] else lanes[0]


def _compute_stage(
    chunk: pa.Table,
    series: _InterleavedSeries,
    stage: Sequence[SmoothedAverage],
    last_values: dict[str, float],
) -> list[np.ndarray]:
    """Compute mutually independent averages, returning one array per average in the chunk's row order."""
    values, divisors = np.empty((2, chunk.num_rows, len(stage)))
    previous = np.zeros((series.widths[0], len(stage)))
    if series.continued_lane is not None:
        previous[series.continued_lane] = [
            last_values[average.name] for average in stage
        ]
    with np.errstate(all="ignore"):
        for i, average in enumerate(stage):
            values[series.places, i], divisors[series.places, i] = (
                _get_inputs_and_divisors(chunk, average)
            )
        start = 0
        for width in series.widths.tolist():
            step, previous = slice(start, start + width), previous[:width]
            values[step] = previous = (
                previous + (values[step] - previous) / divisors[step]
            )
            start += width
    return [values[series.places, i] for i in range(len(stage))]


def _get_inputs_and_divisors(
    chunk: pa.Table, average: SmoothedAverage
) -> tuple[np.ndarray, np.ndarray]:
    sources = (
        source.name if isinstance(source, SmoothedAverage) else source
        for source in average.sources
    )
    inputs = average.combine(*(chunk[source].to_numpy() for source in sources))
    sample_counts = chunk[BAR_NUMBER].to_numpy() - (average.first_bar - 1)
    inputs = np.where(sample_counts >= 1, inputs, 0.0)
    divisors = np.where(
        sample_counts > average.seed_bars, average.inertia, np.maximum(sample_counts, 1)
    )
    if average.resumed in chunk.column_names:
        has_state = chunk[average.resumed].is_valid().to_numpy()
        return np.where(has_state, chunk[average.resumed].to_numpy(), inputs), np.where(
            has_state, 1, divisors
        )
    return inputs, divisors
