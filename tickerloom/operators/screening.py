"""Select the tickers to track using three screens: age, history length and recent gaps.

Date coverage is encoded as integer bitmasks, so every metric is a plain aggregate and each ticker
shuffles one row per input partition regardless of its row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import as_utc, utc_midnight
from tickerloom.operators.bars import (
    VALUE_COLUMNS,
    clean_bars,
    clean_histories,
    filter_by_tickers,
    cast_raw_rows,
)

VERDICT_KEPT = "kept"
# Maps each funnel stage after the initial universe to the verdict for the tickers it rejects.
STAGES = {
    "seasoned": "too_young",
    "with_bars": "no_bars",
    "long_history": "short_history",
    "no_recent_gaps": "recent_gaps",
}

_DAYS_PER_MASK = 63


@dataclass(frozen=True)
class Screens:
    """Screening thresholds. ``min_rows`` counts raw dated rows, including duplicates and rows without prices."""

    min_age_days: int = 366
    min_rows: int = 365
    coverage_days: int = 29
    max_missing_days: int = 1


def screen_tickers(
    universe: DataFrame,
    raw_bars: DataFrame,
    as_of: datetime,
    screens: Screens = Screens(),
) -> DataFrame:
    """Return one row per ticker in the universe, with its metrics and the first screen it fails as ``verdict``."""
    as_of = as_utc(as_of)
    coverage = _compute_coverage(raw_bars, as_of.date(), screens.coverage_days)
    metrics = _get_start_dates(universe).join(coverage, "ticker", "left")
    metrics = metrics.fillna({"dated_rows": 0, "missing_days": screens.coverage_days})
    meets_min_age = utc_midnight(F.col("start_date")) < as_of - timedelta(
        days=screens.min_age_days
    )
    verdict = (
        F.when(F.col("start_date").isNull() | ~meets_min_age, STAGES["seasoned"])
        .when(F.col("dated_rows") == 0, STAGES["with_bars"])
        .when(F.col("dated_rows") < screens.min_rows, STAGES["long_history"])
        .when(
            F.col("missing_days") > screens.max_missing_days, STAGES["no_recent_gaps"]
        )
        .otherwise(VERDICT_KEPT)
    )
    return metrics.select(
        "ticker", "start_date", "dated_rows", "missing_days", verdict.alias("verdict")
    )


def get_passing_tickers(verdicts: DataFrame) -> DataFrame:
    """Return the tickers that passed every screen."""
    return verdicts.filter(F.col("verdict") == VERDICT_KEPT).select("ticker")


def get_screened_bars(
    universe: DataFrame,
    raw_bars: DataFrame,
    as_of: datetime,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    latest_n: int | None = None,
    screens: Screens = Screens(),
) -> DataFrame:
    """Return the bars a backfill at ``as_of`` would store. Passes ``value_cols`` and ``latest_n`` to :func:`clean_bars`."""
    passing_tickers = get_passing_tickers(
        screen_tickers(universe, raw_bars, as_of, screens)
    )
    return filter_by_tickers(
        clean_bars(raw_bars, value_cols, as_utc(as_of).date(), latest_n),
        passing_tickers,
    )


def get_screened_histories(
    universe: DataFrame,
    raw_bars: DataFrame,
    as_of: datetime,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    screens: Screens = Screens(),
) -> DataFrame:
    """Return all rows of :func:`get_screened_bars` using :func:`clean_histories`. Screening runs eagerly."""
    passing_tickers = get_passing_tickers(
        screen_tickers(universe, raw_bars, as_of, screens)
    )
    return clean_histories(
        raw_bars, as_utc(as_of).date(), tickers=passing_tickers, values=value_cols
    )


def build_funnel(verdicts: DataFrame) -> DataFrame:
    """Return five rows: the size of the universe, then the number of tickers remaining after each stage."""
    counts = {"universe": F.count("*")}
    rejected_verdicts = []
    for stage, verdict in STAGES.items():
        rejected_verdicts.append(verdict)
        counts[stage] = F.count_if(~F.col("verdict").isin(rejected_verdicts))
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            count.alias("tickers"),
        )
        for stage_no, (stage, count) in enumerate(counts.items(), start=1)
    ]
    return verdicts.agg(F.array(stages).alias("stages")).select(F.inline("stages"))


def missing_days(
    raw_bars: DataFrame, end_date: date, days: int = Screens.coverage_days
) -> DataFrame:
    """Return one row per ticker and date with no raw data in the ``days``-day window ending on ``end_date``."""
    is_missing = (
        f"getbit(covered[int(age DIV {_DAYS_PER_MASK})], age % {_DAYS_PER_MASK}) = 0"
    )
    return (
        _compute_coverage(raw_bars, end_date, days)
        .filter(F.col("missing_days") > 0)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .filter(is_missing)
        .select(
            "ticker",
            F.date_sub(F.lit(end_date), "age").alias("missing_date"),
            "missing_days",
        )
    )


def screen_monthly(
    universe: DataFrame,
    raw_bars: DataFrame,
    start: date,
    end: date,
    screens: Screens = Screens(),
) -> DataFrame:
    """Return the tickers that passed the screens at each month end from ``start`` to ``end``.

    Screening is point-in-time: it uses only rows up to each month end, so tickers delisted later are included.
    ``entered`` is true if the ticker is absent from the previous month's result.
    """
    if screens.max_missing_days >= min(28, screens.coverage_days):
        raise ValueError(
            "Monthly screening needs a gap limit that a month without rows cannot pass."
        )
    monthly_coverage = (
        cast_raw_rows(raw_bars)
        .filter(F.col("date") <= end)
        .groupBy("ticker", F.last_day("date").alias("month_end"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_or(shiftleft(1L, datediff(last_day(date), date)))").alias(
                "covered"
            ),
        )
    )
    window = Window.partitionBy("ticker").orderBy("month_end")

    def count_covered_days(months_back: int) -> Column:
        """Count the lagged month's days with data that fall in the current month end's coverage window."""
        remaining_days = screens.coverage_days - F.datediff(
            "month_end", F.lag("month_end", months_back).over(window)
        )
        window_mask = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.least(remaining_days, F.lit(31))
            )
            - 1
        )
        covered_mask = (
            F.lag("covered", months_back).over(window).bitwiseAND(window_mask)
        )
        return F.when(remaining_days > 0, F.bit_count(covered_mask)).otherwise(0)

    covered_days = sum(
        map(count_covered_days, range(math.ceil(screens.coverage_days / 28)))
    )
    metrics = monthly_coverage.select(
        "month_end",
        "ticker",
        F.sum("rows").over(window).alias("dated_rows"),
        (screens.coverage_days - covered_days).alias("missing_days"),
    )
    passed = metrics.join(_get_start_dates(universe), "ticker").filter(
        F.col("month_end").between(start, end)
        & (F.datediff("month_end", "start_date") >= screens.min_age_days)
        & (F.col("dated_rows") >= screens.min_rows)
        & (F.col("missing_days") <= screens.max_missing_days)
    )
    passed_previous_month = (
        F.lag("month_end")
        .over(window)
        .eqNullSafe(F.date_sub(F.trunc("month_end", "month"), 1))
    )
    return passed.select(*metrics.columns, (~passed_previous_month).alias("entered"))


def _get_start_dates(universe: DataFrame) -> DataFrame:
    return universe.groupBy("ticker").agg(F.min("start_date").alias("start_date"))


def _compute_coverage(raw_bars: DataFrame, end_date: date, days: int) -> DataFrame:
    """Compute each ticker's row count through ``end_date`` and its date coverage over the last ``days`` days."""
    masks = [
        f"bit_or(if(age BETWEEN {offset} AND {min(offset + _DAYS_PER_MASK, days) - 1}, shiftleft(1L, age - {offset}), 0))"
        for offset in range(0, days, _DAYS_PER_MASK)
    ]
    covered_days = " + ".join(f"bit_count({mask})" for mask in masks)
    return (
        cast_raw_rows(raw_bars)
        .select("ticker", F.datediff(F.lit(end_date), "date").alias("age"))
        .groupBy("ticker")
        .agg(
            F.count_if(F.col("age") >= 0).alias("dated_rows"),
            F.expr(f"array({', '.join(masks)})").alias("covered"),
            F.expr(f"{days} - ({covered_days})").alias("missing_days"),
        )
    )
