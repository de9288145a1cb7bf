"""Helpers for the Arrow batches and ragged NumPy arrays that tasks work on.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, with the constants of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = 2 << 20
) -> Batches:
    """The batches cut so that each holds about ``size`` bytes of ``text``, which bounds a task's working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def iter_group_batches(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """One batch for each value of the integer column ``key``, by which the rows are sorted.

    Unlike a grouped map, this lets a task keep what it has loaded from one group to the next.
    """
    for parts in map(list, iter_group_streams(batches, key)):
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def iter_group_streams(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Batches]:
    """Like :func:`sorted_groups` for groups of any size: each comes as a stream, to be read before the next."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(find_run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(runs(), key=lambda run: run[0]):
        yield (part for _, part in group)
