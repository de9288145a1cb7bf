"""Run Python functions over Arrow batches with bounded memory, regardless of a task's input size."""

import time
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

MAX_BATCH_BYTES = 4 << 20
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the batch size and releasing unused worker memory."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: iter_with_memory_release(func(batches)), schema
    )


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already has a limit configured."""
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, MAX_BATCH_BYTES)


def iter_with_memory_release(results: Iterator[T]) -> Iterator[T]:
    """Yield a task's results, releasing unused Arrow memory to the OS every second and when the task ends.

    Workers are reused across tasks and would otherwise retain their peak memory allocation.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    released_at = time.monotonic()
    pa.set_memory_pool(system_pool)
    try:
        for result in results:
            yield result
            del result
            if time.monotonic() - released_at > 1:
                default_pool.release_unused()
                system_pool.release_unused()
                released_at = time.monotonic()
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()
