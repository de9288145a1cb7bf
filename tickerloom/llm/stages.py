"""Runs a pipeline of corpus stages, passing each stage's output to the next as Parquet on shared storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.scratch import materialize_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the stages in order and return the last stage's materialized output.

    A stage's intermediate input and temporary files are deleted as soon as its output is written.
    """
    if not stages:
        return docs
    *upstream_stages, (_, last_stage) = stages
    return materialize_result(
        spark,
        lambda: last_stage(
            spark, run_stages(spark, docs, folder, upstream_stages), folder
        ),
    )
