"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import T
from tickerloom.sources.scratch import materialize

MAX_BROADCAST_CELLS = 4_000_000


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts_df.filter(F.col("doc_id").isNotNull())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric DataFrame if it has at most ``MAX_BROADCAST_CELLS`` values.

    Broadcasting avoids shuffling the texts on the other side of the join. The join result is the same either way.
    """
    return (
        F.broadcast(df) if df.count() * len(df.columns) <= MAX_BROADCAST_CELLS else df
    )


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size together with its class, and return a function that loads it in a task."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def with_offsets(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size_col`` over the preceding rows of the same group.

    Group columns must not be null. Rows are range-partitioned and only the per-partition totals are combined in a
    single task, so groups can be of any size.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(size_col).over(window), F.lit(0))

    range_keys = [*group_cols, "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*range_keys).agg(F.sum(size_col).alias(size_col))
    starts_df = totals_df.select(
        *range_keys, sum_preceding(group_cols, ["_range"]).alias("_start")
    )
    return partitioned_df.join(starts_df, range_keys).select(
        *df.columns,
        (F.col("_start") + sum_preceding(range_keys, order_cols)).alias("offset"),
    )
