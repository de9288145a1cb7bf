"""Compute inserts and updates to the price table from fetched bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.bars import (
    KEY_COLUMNS,
    SNAPSHOT_BARS,
    VALUE_COLUMNS,
    ticker_window,
    get_latest_bars,
    get_provider_columns,
)
from tickerloom.operators.indicators import (
    ALL,
    STATE,
    BarColumns,
    add_indicators,
    indicators_where,
)
from tickerloom.operators.rows import quote_identifiers
from tickerloom.sources import schemas


def filter_last_month(bars: DataFrame, today: date) -> DataFrame:
    """Return the bars dated from one month before ``today`` through ``today``, inclusive."""
    return bars.filter(F.col("date").between(F.add_months(F.lit(today), -1), today))


def merge_new_bars(
    stored: DataFrame, fetched: DataFrame, latest_only: bool = False
) -> DataFrame:
    """Return the stored bars plus the fetched bars for dates not yet stored, flagging the latter ``is_new``.

    With ``latest_only``, only each ticker's latest fetched bar is considered.
    """
    candidates = get_latest_bars(fetched, 1) if latest_only else fetched
    merged = _union_bars(
        stored, candidates, [STATE, *get_provider_columns(fetched.columns)]
    )
    # A stored bar sorts before a fetched bar with the same date, so deduplication keeps the stored one.
    is_duplicate = F.lag("date").over(_merge_window()).eqNullSafe(F.col("date"))
    bars = merged.withColumn("_shadowed", is_duplicate).filter("NOT _shadowed")
    return bars.drop("_shadowed").withColumnRenamed("_fetched", "is_new")


def compute_restated_rows(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Recompute each ticker's rows starting from its earliest new or changed bar.

    ``action`` is ``inserted``, ``replaced``, or ``restated`` if only the indicators may have changed.
    """
    window = _merge_window()
    values = F.struct(*VALUE_COLUMNS)
    provider_cols = get_provider_columns(stored.columns)
    merged = _union_bars(stored, fetched, provider_cols).withColumns(
        {
            "_superseded": F.lead("date").over(window).eqNullSafe(F.col("date")),
            "_stored": F.when(
                F.lag("date").over(window) == F.col("date"), F.lag(values).over(window)
            ),
        }
    )
    action = (
        F.when(~F.col("_fetched") | (values == F.col("_stored")), "restated")
        .when(F.col("_stored").isNull(), "inserted")
        .otherwise("replaced")
    )
    bars = merged.filter(~F.col("_superseded")).select(
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        *quote_identifiers(provider_cols),
        action.alias("action"),
    )
    bars = bars.withColumn(
        "_affected", F.bool_or(F.col("action") != "restated").over(ticker_window())
    )
    return indicators_where(bars, "_affected").select(
        *schemas.PRICES.names, *quote_identifiers(provider_cols), "action"
    )


def find_stale_rows(prices: DataFrame) -> DataFrame:
    """Return the rows whose stored indicators are inconsistent with the stored bars, with recomputed values.

    Backfilling a gap leaves later rows stale, because the daily job never updates existing rows.
    """
    indicator_values = F.struct([indicator.name for indicator in ALL])
    provider_cols = quote_identifiers(get_provider_columns(prices.columns))
    recomputed = add_indicators(
        prices.select(
            *KEY_COLUMNS,
            *VALUE_COLUMNS,
            *provider_cols,
            F.xxhash64(indicator_values).alias("_stored"),
        )
    )
    return recomputed.filter(F.xxhash64(indicator_values) != F.col("_stored")).drop(
        "_stored"
    )


def compute_month_drift(bars: DataFrame, month_bars: int = SNAPSHOT_BARS) -> DataFrame:
    """Compute each ticker's latest indicators from both its full history and only its last ``month_bars`` bars."""
    flagged = bars.withColumns(
        {
            "_newest": F.lead("date").over(ticker_window()).isNull(),
            "_in_month": F.lead("date", month_bars).over(ticker_window()).isNull(),
        }
    )
    # Duplicate the trailing bars into a second series to compute both values in a single pass.
    restart_flags = F.expr("explode(if(_in_month, array(false, true), array(false)))")
    series = flagged.withColumn("_restarted", restart_flags).drop("_in_month")
    latest = indicators_where(
        series, "_newest", ALL, BarColumns(series=("ticker", "_restarted"))
    )
    unpivoted = latest.unpivot(
        [*KEY_COLUMNS, "_restarted"],
        [indicator.name for indicator in ALL],
        "indicator",
        "value",
    )
    return unpivoted.groupBy("ticker", "indicator", "date").agg(
        F.max(F.when(~F.col("_restarted"), F.col("value"))).alias("full_value"),
        F.max(F.when(F.col("_restarted"), F.col("value"))).alias("month_value"),
    )


def _union_bars(
    stored: DataFrame, fetched: DataFrame, optional_cols: Sequence[str]
) -> DataFrame:
    """Union stored and fetched bars. Matching them within the indicator shuffle avoids a full-table join."""

    def tag_source(bars: DataFrame, is_fetched: bool) -> DataFrame:
        present_cols = quote_identifiers(
            name for name in optional_cols if name in bars.columns
        )
        return bars.selectExpr(
            *KEY_COLUMNS, *VALUE_COLUMNS, *present_cols, f"{is_fetched} AS _fetched"
        )

    return tag_source(stored, False).unionByName(
        tag_source(fetched, True), allowMissingColumns=True
    )


def _merge_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date", "_fetched")
