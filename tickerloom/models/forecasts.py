"""Next-day forecasts from the indicators, each using a single linear model trained on all tickers.

Features are ratios that are independent of a coin's price level and use only the current row's indicators.
The day before the test period is excluded from both sets to avoid leakage, as its label comes from a test bar.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite
from tickerloom.operators.bars import KEY_COLUMNS, ticker_window
from tickerloom.operators.indicators import ALL
from tickerloom.sources.scratch import materialize

# Added to a range before the log transform, so that flat days do not dominate the fit.
_RANGE_FLOOR = 0.5


def bar_range_pct() -> Column:
    """Return the high-low range as a percentage of the high, or null if the bar's prices are invalid."""
    high, low = F.col("high"), F.col("low")
    return F.when((low > 0) & (high >= low), 100 * F.try_divide(high - low, high))


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``went_up`` and ``next_range`` labels to bars or price rows; null if the next calendar day has no bar."""
    has_next_day = F.datediff(F.lead("date").over(ticker_window()), "date") == 1
    return df.withColumns(
        {
            "went_up": F.when(
                has_next_day, F.lead("close").over(ticker_window()) > F.col("close")
            ),
            "next_range": F.when(
                has_next_day, F.lead(bar_range_pct()).over(ticker_window())
            ),
        }
    )


def forecast_direction(prices: DataFrame, test_start_date: date) -> DataFrame:
    """Predict the ``probability`` of ``went_up`` for each complete row on or after ``test_start_date``.

    ``prices`` must contain the indicators and the columns added by :func:`with_labels`.
    """
    daily_return = F.col("daily_return")
    features = [
        daily_return / 5,
        F.try_divide(daily_return, _relative_true_range()),
        F.col("momentum_rate_of_change") / 20,
        (F.col("relative_strength_index") - 50) / 25,
    ]
    train_df, test_df = _train_test_split(
        prices, "went_up", [F.tanh(col) for col in features], test_start_date
    )
    estimator = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5)
    log_odds = _fit_linear_predictor(
        estimator, train_df, F.col("went_up").cast("double"), untrained=F.lit(0.0)
    )
    return test_df.select(
        *KEY_COLUMNS, "went_up", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def forecast_range(prices: DataFrame, test_start_date: date) -> DataFrame:
    """Return ``predicted_range`` and the actual ``next_range`` for each complete row on or after ``test_start_date``.

    The model is fitted in log space, so it estimates the typical range rather than the mean, which outliers
    would inflate. ``prices`` must contain the indicators and the columns added by :func:`with_labels`.
    """

    def log_scale(percent: Column) -> Column:
        return F.log(_clip_percentage(F.abs(percent)) + _RANGE_FLOOR)

    features = [
        bar_range_pct(),
        _relative_true_range(),
        F.col("volatility_bollinger_bands_width"),
        F.col("daily_return"),
    ]
    valid_df = prices.filter(bar_range_pct().isNotNull())
    train_df, test_df = _train_test_split(
        valid_df, "next_range", [log_scale(col) for col in features], test_start_date
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    log_range = _fit_linear_predictor(
        estimator,
        train_df,
        log_scale(F.col("next_range")),
        untrained=F.col("features")[0],
    )
    return test_df.select(
        *KEY_COLUMNS,
        "next_range",
        _clip_percentage(F.exp(log_range) - _RANGE_FLOOR).alias("predicted_range")
    )


def _fit_linear_predictor(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    label: Column,
    untrained: Column,
) -> Column:
    """Fit a linear predictor on ``features`` and return it as a column, or ``untrained`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return untrained
    model = estimator.fit(
        train_df.select(
            array_to_vector(F.col("features")).alias("features"), label.alias("label")
        )
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def _relative_true_range() -> Column:
    return 100 * F.try_divide("volatility_avg_true_range", F.abs("close"))


def _clip_percentage(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))


def _train_test_split(
    prices: DataFrame, label_col: str, features: list[Column], test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by date, dropping those with a missing label or indicator."""
    complete_df = prices.dropna(
        subset=[label_col, *(indicator.name for indicator in ALL)]
    )
    feature_array = F.array([F.zeroifnull(finite(feature)) for feature in features])
    examples = materialize(
        complete_df.select(*KEY_COLUMNS, label_col, feature_array.alias("features"))
    )
    day = F.col("date")
    return examples.filter(day < test_start_date - timedelta(days=1)), examples.filter(
        day >= test_start_date
    )
