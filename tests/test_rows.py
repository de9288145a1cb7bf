"""Tests for the row helpers that handle arbitrarily large groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_values
from tickerloom.operators.rows import (
    get_max_row_per_key,
    get_min_row_per_key,
    repartition_for_parsing,
    with_group_aggregates,
)

ROWS = [
    ("a", 2, "x"),
    ("a", 2, "y"),
    ("a", None, "z"),
    ("b", None, None),
    (None, 1, "n"),
]


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "reversed"])
def test_min_and_max_row_per_key_sort_nulls_lowest_and_break_ties_on_other_columns(
    spark, order
):
    rows = [dict(zip(("key", "rank", "text"), row)) for row in ROWS[::order]]
    df = make_df(spark, rows, "key string, rank int, text string")
    assert collect_sorted_values(
        get_max_row_per_key(df, ["key"], ["rank"]), *df.columns
    ) == [ROWS[4], ROWS[1], ROWS[3]]
    assert collect_sorted_values(
        get_min_row_per_key(df, ["key"], ["rank"]), *df.columns
    ) == [ROWS[4], ROWS[2], ROWS[3]]


def test_group_aggregates_match_window_functions_on_skewed_data(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key", "nullif(id % 7, 0) AS value"
    )
    window = Window.partitionBy("key")
    expected_df = skewed_df.withColumns(
        {"least": F.min("value").over(window), "size": F.count("*").over(window)}
    )
    actual_df = with_group_aggregates(
        skewed_df, ["key"], "id", least=(F.min, F.col("value")), size=(F.sum, F.lit(1))
    )
    assert_same_rows(actual_df, expected_df)


def test_repartitions_only_when_scan_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert repartition_for_parsing(partitioned_df) is partitioned_df
    assert (
        repartition_for_parsing(partitioned_df.coalesce(1))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )
