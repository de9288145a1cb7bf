"""Job inputs: Parquet tables in a single landing folder, and externally written snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.sources import files, formats, schemas


@dataclass(frozen=True)
class Landing:
    """Reads each input from ``<folder>/<name>.parquet`` (a file or a folder) with its declared schema."""

    spark: SparkSession
    folder: str

    def screener_payloads(self) -> DataFrame:
        """Read the quote screener's JSON responses."""
        return self._scan("screener_payloads", schemas.PAYLOADS)

    def screener_archive(self) -> DataFrame:
        """Read the screener's responses from previous refreshes."""
        return self._scan("screener_archive", schemas.PAYLOADS)

    def profile_payloads(self) -> DataFrame:
        """Read the profile service's JSON responses."""
        return self._scan("profile_payloads", schemas.PAYLOADS)

    def stored_universe(self) -> DataFrame:
        """Read the universe stored by a previous refresh. A ticker may have multiple rows."""
        return self._scan("stored_universe", schemas.UNIVERSE)

    def raw_bars(self) -> DataFrame:
        """Read the full, unprocessed price histories."""
        return self._scan("raw_bars", schemas.LANDED_BARS)

    def daily_bars(self) -> DataFrame:
        """Read the overlapping one-month extracts fetched for the daily job."""
        return self._scan("daily_bars", schemas.LANDED_BARS)

    def snapshot_files(self) -> DataFrame:
        """Read the CSV files of previous snapshots, one file per row."""
        return self._scan("snapshot_files", schemas.SNAPSHOT_FILES)

    def listing_pages(self) -> DataFrame:
        """Read the HTML of each tag's listing page, captured after every scroll."""
        return self._scan("listing_pages", schemas.LISTING_PAGES)

    def stored_news(self) -> DataFrame:
        """Read the articles stored by previous runs."""
        return self._scan("stored_news", schemas.ARTICLES)

    def topic_messages(self) -> DataFrame:
        """Read the messages published to the article topic by previous runs."""
        return self._scan("topic_messages", schemas.TOPIC_MESSAGES)

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return formats.read_files(
            self.spark, files.join(self.folder, f"{name}.parquet"), schema
        )


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in the last subfolder (by name) with a ``_SUCCESS`` marker, or return an empty DataFrame."""
    for name in reversed(files.children(spark, folder)):
        if files.exists(spark, files.join(folder, name, "_SUCCESS")):
            return formats.read_files(
                spark, files.join(folder, name), schemas.BARS, "csv"
            )
    return formats.create_empty_df(spark, schemas.BARS)
