"""Materialize intermediate results to shared storage so they survive executor loss.

Each result is written to a new, uniquely named folder under ``spark.checkpoint.dir``. These are the
only folders the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import files, formats

_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. Only local mode can fall back to the local temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing scratch scope or the application exits."""
    path = files.join(get_shared_root(spark), f"tickerloom-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scope := _cleanup_scope.get()) is not None:
        scope.callback(_remove_temp_folder, spark, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all temp folders created within the block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_cleanup_scope.reset, _cleanup_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a scan of the result, for plans that reuse them.

    Unlike a checkpoint, the scan supports column pruning and provides accurate size statistics for join planning.
    """
    return _write_and_read_back(rows, create_temp_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    folder = create_temp_folder(spark)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits."""
    folder = create_temp_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        _remove_temp_folder(rows.sparkSession, folder)


def _remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`create_temp_folder` in this run."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    path = files.join(folder, "rows")
    formats.write_files(rows, path)
    return formats.read_written_files(rows.sparkSession, path, rows.schema)
