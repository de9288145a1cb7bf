"""Exact ranks and medians within groups that are too large for one task.

A day holds every ticker and a month every author, so a window over such a group would not scale. The
values are instead counted in narrow, order-preserving bands. A group has a bounded number of bands, a
running sum over them places each band, and only the distinct values of one band ever meet in a task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.rows import salted_join
from tickerloom.sources.scratch import materialize

# Neighbouring bands differ by a factor of about 1.001, which gives under 100,000 bands for 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 1024


def with_rank(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of the group's rows with a greater value, so ties share a rank.

    Neither column may be null. ``rows`` is read four times, so materialize it if it is costly.
    """
    banded = rows.select(group, value, _log_bucket(value))
    higher_bands = _preceding_row_count(
        Window.partitionBy(group).orderBy(F.desc("_band"))
    )
    bands = (
        banded.groupBy(group, "_band")
        .count()
        .select(group, "_band", higher_bands.alias("_above_band"))
    )
    higher_values = _preceding_row_count(
        Window.partitionBy(group, "_band").orderBy(F.desc(value))
    )
    ranks = (
        banded.groupBy(group, "_band", value)
        .count()
        .withColumn("_above_value", higher_values)
        .join(bands, [group, "_band"])
        .select(
            group,
            value,
            (F.col("_above_band") + F.col("_above_value") + 1).cast("int").alias(name),
        )
    )
    return salted_join(rows, ranks, [group, value], F.struct("*")).select(
        *rows.columns, name
    )


def compute_exact_medians(
    rows: DataFrame, group: str, value: str, name: str
) -> DataFrame:
    """Per group, the median of its non-null values: for an even number, the mean of the middle two.

    The first pass finds the bands that hold the middle, and the second looks at those bands alone.
    """
    banded = rows.filter(F.col(value).isNotNull()).select(
        group, value, _log_bucket(value, coarser=64)
    )
    total = F.sum("count").over(Window.partitionBy(group))
    bands = (
        banded.groupBy(group, "_band")
        .count()
        .withColumns(
            {
                "_before": _preceding_row_count(
                    Window.partitionBy(group).orderBy("_band")
                ),
                "_lower": F.floor((total + 1) / 2),
                "_upper": F.floor(total / 2) + 1,
            }
        )
    )
    holds_middle = F.expr("_before < _upper AND _before + count >= _lower")
    # At most two rows per group. Written out they have a known size, which spares the values a shuffle.
    middle_bands = materialize(bands.filter(holds_middle).drop("count"))
    candidates = (
        banded.join(middle_bands, [group, "_band"])
        .groupBy(*middle_bands.columns, value)
        .count()
    )
    before = F.col("_before") + _preceding_row_count(
        Window.partitionBy(group, "_band").orderBy(value)
    )
    middle = candidates.withColumn("_before", before).filter(holds_middle)
    return middle.groupBy(group).agg((F.min(value) / 2 + F.max(value) / 2).alias(name))


def _log_bucket(value: str, coarser: int = 1) -> Column:
    number = F.col(value).cast("double")
    return F.floor(
        F.signum(number) * F.log1p(F.abs(number)) * (_BUCKETS_PER_LOG_UNIT / coarser)
    ).alias("_band")


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")
