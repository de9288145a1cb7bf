"""K-means clustering of tickers into groups such as pegged, illiquid and volatile coins."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.sources.scratch import materialize

FEATURES = ("mean_width", "mean_trend", "mean_log_volume")

_MAX_FIT_ATTEMPTS = 5
# Maximum ratio of within-cluster to total variance that is accepted without retrying with another seed.
_ACCEPTABLE_COST_RATIO = 0.5


def compute_ticker_features(prices: DataFrame, min_rows: int = 30) -> DataFrame:
    """Average each ticker's band width, trend strength and log volume over traded bars with non-null indicators."""
    width_col = "volatility_bollinger_bands_width"
    trend_col = "trend_avg_directional_index"
    mean_exprs = [
        F.avg(value).alias(name)
        for name, value in zip(FEATURES, (width_col, trend_col, F.log10("volume")))
    ]
    traded_bars = prices.filter(F.col("volume") > 0).dropna(
        subset=[width_col, trend_col]
    )
    ticker_features = traded_bars.groupBy("ticker").agg(
        F.count("*").alias("rows"), *mean_exprs
    )
    return ticker_features.filter(F.col("rows") >= min_rows).drop("rows")


def cluster_tickers(ticker_features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a zero-based ``cluster`` id by running k-means on the standardized ``FEATURES``."""
    tickers = materialize(ticker_features.sortWithinPartitions("ticker"))
    stat_exprs = (
        f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation, min({name}) < max({name}) AS varies) AS {name}"
        for name in FEATURES
    )
    stats = tickers.selectExpr("count(*) AS tickers", *stat_exprs).first()
    varying_cols = [name for name in FEATURES if stats[name].varies]
    if not varying_cols:
        return tickers.withColumn("cluster", F.lit(0))

    standardized = [
        (F.col(name) - stats[name].mean) / stats[name].deviation
        for name in varying_cols
    ]
    points = tickers.withColumn("features", array_to_vector(F.array(standardized)))
    return (
        _fit_kmeans(
            points, num_clusters, total_variance=stats.tickers * len(varying_cols)
        )
        .transform(points)
        .drop("features")
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    """Fit k-means, retrying with new seeds because a poor initialization can yield empty or single-outlier clusters."""
    attempts = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
        ).fit(points)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost_ratio = model.summary.trainingCost / total_variance
        attempts.append((num_empty_clusters, cost_ratio, seed, model))
        if num_empty_clusters == 0 and cost_ratio <= _ACCEPTABLE_COST_RATIO:
            break
    return min(attempts)[-1]
