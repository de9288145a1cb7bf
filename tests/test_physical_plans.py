"""Physical plan tests with automatic broadcast joins disabled to simulate large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.builders import (
    NOON,
    march_datetime,
    bars,
    history,
    make_landed_bars_df,
    march_date,
    session_settings,
    make_universe_df,
)
from tickerloom.operators import indicators
from tickerloom.operators.bars import clean_bars, get_latest_bars, filter_by_tickers
from tickerloom.operators.price_updates import merge_new_bars
from tickerloom.operators.screening import Screens
from tickerloom.plans.prices import add_new_tickers, apply_corrections, daily_update
from tickerloom.queries.index import discover_queries
from tickerloom.sources.landing import Landing
from tickerloom.sources.scratch import materialize

# Maximum number of hash-partitioning shuffles for each query that is a single lazy plan.
EXPECTED_SHUFFLE_COUNTS = {
    "screener_quotes_read": 0,
    "asset_profiles_read": 0,
    "universe_rejects": 2,
    "universe_changes": 4,
    "bars_quality_report": 2,
    "history_gaps": 2,
    "bar_revisions": 2,
    "ticker_screen": 2,
    "missing_days_recent": 1,
    "ticker_screen_monthly": 3,
    "snapshot_read": 0,
    "snapshot_freshness": 2,
    "tracked_ticker_lag": 2,
    "indicators_all": 2,
    "indicators_selected": 2,
    "weekly_indicators": 2,
    "indicator_month_drift": 4,
    "indicator_signals": 3,
    "screened_latest_prices": 6,
    "daily_top_movers": 5,
    "return_quantiles_approx": 3,
    "active_tickers_approx": 2,
    "news_cards_extract": 1,
    "news_new_cards": 2,
    "news_topic_reconcile": 2,
    "news_ticker_mentions": 9,
}
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def folder(spark, data_root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield str(data_root / "sf0.001")


def get_explain_output(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_no_extra_shuffle_cross_join_global_window_or_row_wise_udf(
    spark, folder, name
):
    plan = get_explain_output(discover_queries()[name](spark, folder))
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_landed_rows_are_partially_aggregated_before_first_shuffle(spark, folder):
    plan = get_explain_output(discover_queries()["indicators_all"](spark, folder))
    assert "partial_max" in plan.rpartition("Exchange")[2]


def test_all_indicators_share_one_sort_and_one_map_in_arrow(spark, folder):
    after_last_shuffle = get_explain_output(
        discover_queries()["indicators_all"](spark, folder)
    ).partition("Exchange")[0]
    assert (
        after_last_shuffle.count("Sort [")
        == after_last_shuffle.count("MapInArrow")
        == 1
    )


def test_windowed_indicator_avoids_map_in_arrow_and_prunes_columns(spark, folder):
    plan = get_explain_output(
        discover_queries()["indicator_vwap"](spark, folder), "formatted"
    )
    assert "MapInArrow" not in plan and "IsNotNull(volume)" in plan
    assert (
        "ReadSchema: struct<symbol:string,date:string,high:double,low:double,close:double,volume:bigint>"
        in plan
    )


def test_screening_prunes_price_columns(spark, folder):
    plan = get_explain_output(
        discover_queries()["ticker_screen"](spark, folder), "formatted"
    )
    assert "ReadSchema: struct<symbol:string,date:string>" in plan


def test_window_group_limits_apply_before_shuffle(spark, folder):
    latest_df = get_latest_bars(clean_bars(Landing(spark, folder).raw_bars()))
    for df in (latest_df, discover_queries()["daily_top_movers"](spark, folder)):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial", get_explain_output(df)
        )


def test_latest_prices_query_drops_old_rows_before_shuffle(spark, folder):
    plan = get_explain_output(
        discover_queries()["screened_latest_prices"](spark, folder)
    )
    subplan_match = re.search(r"dense_rank.*Partial((?s:.*?))FileScan", plan)
    assert subplan_match and "Exchange" not in subplan_match[1]


def test_daily_update_shuffles_stored_bars_once(spark, folder, catalog):
    landing = Landing(spark, folder)
    stored_df, fetched_df = (
        catalog.bars().replace(clean_bars(df))
        for df in (landing.raw_bars(), landing.daily_bars())
    )
    tracked_df = landing.stored_universe().select("ticker").distinct()
    state_df = indicators.with_state(
        merge_new_bars(
            filter_by_tickers(stored_df, tracked_df),
            filter_by_tickers(fetched_df, tracked_df),
        ),
        "is_new",
    )
    assert "Exchange" not in get_explain_output(state_df).partition("Union")[0]


def test_jobs_for_ticker_subset_prune_price_table_partitions(spark, catalog):
    prices = catalog.prices()
    snapshot = catalog.snapshot()
    partition_filter_columns = []
    prices.replace(
        indicators.add_indicators(
            bars(spark, [row for ticker in "ABCDEF" for row in history(ticker, 80)])
        )
    )
    snapshot.replace(bars(spark, history("A", 1)))

    def spy_read_near(df):
        result_df = catalog.prices().read_near(df)
        (partition_filters,) = re.findall(
            "PartitionFilters: (.*)", get_explain_output(result_df, "formatted")
        )
        partition_filter_columns.append(
            re.findall(r"(\w+)#\d+ = \d", partition_filters)
        )
        return result_df

    prices.read, prices.read_near = None, spy_read_near
    daily_update(
        make_landed_bars_df(spark, history("A", 5, march_date(12))),
        prices,
        snapshot,
        march_datetime(12),
        span="1mo",
    )
    apply_corrections(make_landed_bars_df(spark, history("B", 1, volume=1)), prices)
    new_ticker_sources = make_universe_df(spark, "G"), make_landed_bars_df(
        spark, history("G", 40)
    )
    add_new_tickers(*new_ticker_sources, prices, snapshot, NOON, Screens(min_rows=1))
    assert partition_filter_columns == [
        ["bucket_of_8", "bar_year"],
        ["bucket_of_8"],
        ["bucket_of_8"],
    ]


def test_small_article_batch_lookup_does_not_shuffle_store(spark, folder, catalog):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored_df = Landing(spark, folder).stored_news()
    plan = get_explain_output(
        catalog.articles(stored_df).unstored(materialize(stored_df.limit(5)))
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi", plan.rpartition("Exchange hashpartitioning")[2]
    )


def test_indicator_codegen_stays_below_jit_method_size_limit(spark, folder):
    bars_df = materialize(
        clean_bars(Landing(spark, folder).raw_bars()).selectExpr(
            "*", "volume > 0 AS is_new"
        )
    )
    state_df = materialize(indicators.with_state(bars_df, "is_new"))
    resumed_df = indicators.with_state(
        state_df.select(*bars_df.columns, indicators.STATE), "is_new"
    )
    for df in (
        indicators.add_indicators(bars_df),
        indicators.from_state(state_df, "is_new"),
        resumed_df,
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
