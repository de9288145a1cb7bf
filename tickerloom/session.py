"""Default Spark configuration for the jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A captured page can reach 1 MB, so the default batch of 4,096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def get_spark_session(with_ui: bool = False) -> SparkSession:
    """Get or create a Spark session and apply ``DEFAULT_SPARK_CONF`` for any keys not already set."""
    builder = SparkSession.builder.appName("tickerloom").config(
        "spark.ui.enabled", with_ui
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
