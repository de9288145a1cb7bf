"""DataFrame helpers for skew-safe aggregations and joins, repartitioning, and avoiding repeated parsing."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeyFilter = Callable[[DataFrame], DataFrame]

_NUM_SALT_BUCKETS = 4096
# Sorting this many bars with all their indicators takes about 500 MB per task.
ROWS_PER_TASK = 1_000_000


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Wrap column names in backticks for use in SQL expressions."""
    return [f"`{name}`" for name in names]


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    only: KeyFilter | None = None,
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, a list of columns or SQL expressions. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation before the shuffle
    handles skew: even a key with a third of all rows shuffles only one row per input partition.

    ``only`` filters keys with semi or anti joins. Spark pushes these below the shuffle when it can broadcast them,
    which it does not do for a join on the result.
    """
    return _deduplicate_by_key(df, keys, order_by, "max", only)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_by``. See :func:`get_max_row_per_key` for details."""
    return _deduplicate_by_key(df, keys, order_by, "min")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    only: KeyFilter | None = None,
) -> DataFrame:
    tiebreak_cols = quote_identifiers(
        name for name in df.columns if name not in (*keys, *order_by)
    )
    deduplicated = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join([*order_by, *tiebreak_cols])})) AS _row")
    )
    filtered = only(deduplicated) if only else deduplicated
    return filtered.selectExpr(
        [name if name in keys else f"_row.`{name}`" for name in df.columns]
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **agg_specs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, as a skew-safe alternative to a window aggregate.

    Each spec is a pair such as ``(F.min, value)``. Partial aggregation runs before the shuffle, and the join back
    to the rows is salted with a hash of ``salt_by``.
    """
    salted = _with_salt(df, salt_by)
    aggregates = [
        agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()
    ]
    groups = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).select(*df.columns, *agg_specs)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that tolerates skewed join keys in ``df``, regardless of session config.

    Rows are salted with a hash of ``salt_by``. Each key's few ``lookup`` rows are replicated only for the salts it uses.
    """
    salted = _with_salt(df, salt_by)
    lookup_with_salts = (
        salted.groupBy(*keys)
        .agg(F.collect_set("_salt").alias("_salt"))
        .join(lookup, list(keys))
    )
    return salted.join(
        lookup_with_salts.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"], how
    ).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str | Column) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), _NUM_SALT_BUCKETS).cast("short")
    )


def repartition_by_key(df: DataFrame, key: str, estimated_rows: int) -> DataFrame:
    """Repartition by ``key`` into enough partitions for each task to sort its share of ``estimated_rows`` in memory.

    With the session's fixed shuffle partition count, partitions would grow with the input until they spill.
    The computed count is rounded up to a power of two to align with table bucketing.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(estimated_rows / ROWS_PER_TASK)
    if min_partitions <= min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    ):
        return df.repartition(key)
    return df.repartition(1 << (min_partitions - 1).bit_length(), key)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not re-evaluate it.

    The optimizer inlines a column's expression into every filter on it, but does not inline generators.
    """
    return F.explode(F.array(expr))


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for rows that are expensive to parse.

    Pages and payloads compress so well that a few small files can take hours to parse. Streams and inputs
    that already have enough partitions, as any large scan does, are returned unchanged.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.isStreaming or documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism)
