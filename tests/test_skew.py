"""Data skew tests: shuffles must stay balanced with a third of the rows on one key and skew mitigation disabled."""

import pytest
from pyspark.sql import functions as F

from tests.builders import session_settings
from tickerloom.operators.mentions import compute_price_reaction, find_ticker_mentions
from tickerloom.operators.ranking import with_rank
from tickerloom.sources.tables import FolderTable

ROWS = 180_000
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def rows(spark):
    """Yield synthetic articles, a third of which mention the same coin."""
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        yield spark.range(ROWS).selectExpr(
            "sha1(string(id)) AS news_url",
            "if(id % 3 = 0, 0, id) AS number",
            "concat('C', number) AS title",
            "'' AS source_article_description",
            "concat(title, '-USD') AS ticker",
            "DATE '2024-03-01' AS publish_time",
        )


def get_shuffle_partition_sizes(plan):
    """Yield the partition sizes, in bytes, of each completed shuffle in the plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_shuffle_partition_sizes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        if plan.nodeName() == "ShuffleQueryStage" and plan.mapStats().isDefined():
            yield list(plan.mapStats().get().bytesByPartitionId())
        yield from get_shuffle_partition_sizes(plan.plan())
    for child_index in range(plan.children().size()):
        yield from get_shuffle_partition_sizes(plan.children().apply(child_index))


def assert_balanced(result_df, expected_row_count):
    assert result_df.toArrow().num_rows == expected_row_count
    large_shuffles = [
        sizes
        for sizes in get_shuffle_partition_sizes(
            result_df._jdf.queryExecution().executedPlan()
        )
        if sum(sizes) > 200_000
    ]
    assert large_shuffles and all(
        max(sizes) < 0.08 * sum(sizes) for sizes in large_shuffles
    )


def test_ticker_mentions_avoid_skew_on_hot_ticker(rows):
    articles_df = rows.select("news_url", "title", "source_article_description")
    assert_balanced(find_ticker_mentions(articles_df, rows.select("ticker")), ROWS)


def test_price_reaction_avoids_skew_on_hot_date(rows):
    bars_df = rows.selectExpr(
        "ticker", "publish_time + 1 AS date", "1d AS close"
    ).distinct()
    assert_balanced(compute_price_reaction(rows, bars_df), ROWS)


def test_ranking_avoids_skew_on_tied_values(rows):
    assert_balanced(with_rank(rows, "publish_time", "number", "place"), ROWS)


def test_stored_keys_are_deduplicated_before_shuffle(spark, rows, tmp_path):
    stored_df = rows.select("ticker")
    table = FolderTable(
        spark, str(tmp_path), stored_df.schema, ["ticker"], initial=stored_df
    )
    new_keys_df = table.unstored(
        spark.range(ROWS).select(F.format_string("C%d-USD", "id").alias("ticker"))
    )
    assert_balanced(new_keys_df, ROWS // 3 - 1)
    plan = new_keys_df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.partition("concat(")[0].rpartition("Exchange")[2]
