"""A market-cap-weighted index, and each ticker's beta and correlation against it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import finite, percent_change
from tickerloom.operators.bars import ticker_window
from tickerloom.operators.rows import repartition_by_key, get_max_row_per_key
from tickerloom.operators.universe import QUOTE_DEDUP_ORDER
from tickerloom.sources.scratch import materialize

# Returns with a standard deviation below this (in percent) count as constant, so it cannot be used as a divisor.
_ZERO_VARIANCE_TOLERANCE = 1e-4


def get_index_members(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the ``ticker``, ``date``, ``daily_return`` and ``weight`` of each day's index members.

    A member has a positive close on both the current and previous day. Its weight is the latest positive market cap
    in ``quotes`` as of the start of the day, which avoids look-ahead bias.
    """
    effective_date = F.date_add(utc_day(F.col("fetched_at")), 1).alias("date")
    valid_quotes = quotes.filter(
        (F.col("market_cap") > 0) & F.col("ticker").isNotNull()
    )
    dated_quotes = valid_quotes.select(
        "ticker",
        effective_date,
        "fetched_at",
        "payload_id",
        "pos",
        "priority",
        "market_cap",
    )
    market_caps = get_max_row_per_key(
        dated_quotes, ["ticker", "date"], QUOTE_DEDUP_ORDER
    ).select("ticker", "date", "market_cap")
    # As-of join: union market caps and bars into one timeline per ticker, forward-fill, and keep each day's last row.
    # Grouping by day instead would hold a task's rows in two hash tables in addition to the sort.
    caps_and_bars = materialize(
        market_caps.unionByName(
            bars.select("ticker", "date", "close"), allowMissingColumns=True
        )
    )
    timeline = repartition_by_key(caps_and_bars, "ticker", caps_and_bars.count())
    caps_first_window = Window.partitionBy("ticker").orderBy("date", "close")
    weight = F.last("market_cap", True).over(
        caps_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last_of_day = ~F.lead("date").over(caps_first_window).eqNullSafe(F.col("date"))
    daily_df = timeline.withColumns(
        {"weight": weight, "ends_day": is_last_of_day}
    ).filter("ends_day")
    previous_close = F.when(
        F.datediff("date", F.lag("date").over(ticker_window())) == 1,
        F.lag("close").over(ticker_window()),
    )
    candidates = daily_df.withColumn("before", previous_close)
    members = candidates.filter(
        (F.col("close") > 0) & (F.col("before") > 0) & F.col("weight").isNotNull()
    )
    daily_return = percent_change(F.col("close"), F.col("before")).alias("daily_return")
    return members.select(
        "ticker", "date", daily_return, F.col("weight").cast("double")
    )


def compute_index_levels(members: DataFrame) -> DataFrame:
    """Compute the daily member count, total weight, weighted mean return and index level (base 100)."""
    daily_stats = members.groupBy("date").agg(
        F.count("*").alias("members"),
        F.sum("weight").alias("total_market_cap"),
        (F.sum(F.col("weight") * F.col("daily_return")) / F.sum("weight")).alias(
            "index_return"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily_stats.withColumn(
        "index_level",
        100 * F.product(1 + F.col("index_return") / 100).over(Window.orderBy("date")),
    )


def compute_market_betas(
    members: DataFrame, days: int = 90, min_days: int = 60
) -> DataFrame:
    """Compute each member's rolling ``beta`` and ``correlation`` against the index over ``days`` calendar days.

    Each is null if the window has fewer than ``min_days`` rows or a standard deviation it divides by is near zero.
    ``members`` is counted eagerly and then read twice, so materialize it first.
    """
    returns = repartition_by_key(
        members.select("ticker", "date", "daily_return"), "ticker", members.count()
    )
    # The index has one row per calendar day, so it is small enough to broadcast.
    joined_df = returns.join(
        F.broadcast(compute_index_levels(members).select("date", "index_return")),
        "date",
    )
    window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    moments = joined_df.withColumns(
        {
            "days": F.count("*").over(window).cast("int"),
            "covariance": F.covar_pop("daily_return", "index_return").over(window),
            "own": F.stddev_pop("daily_return").over(window),
            "market": F.stddev_pop("index_return").over(window),
        }
    )
    ticker_stddev, market_stddev = (
        F.when(
            (F.col("days") >= min_days) & (F.col(n) >= _ZERO_VARIANCE_TOLERANCE),
            F.col(n),
        )
        for n in ("own", "market")
    )
    beta, correlation = (
        finite(F.col("covariance") / market_stddev / stddev)
        for stddev in (market_stddev, ticker_stddev)
    )
    return moments.select(
        "ticker",
        "date",
        "daily_return",
        "index_return",
        "days",
        beta.alias("beta"),
        correlation.alias("correlation"),
    )
