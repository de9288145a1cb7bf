import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tickerloom.sources.catalog import Catalog

# Pin the process time zone, because collected timestamps are converted to it.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a time zone far from UTC to expose any dependence on the session time zone."""
    return (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    """Return the directory of sample tables for query tests. Set ``TEST_DATA_SET`` to use another subdirectory."""
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "tables"))
