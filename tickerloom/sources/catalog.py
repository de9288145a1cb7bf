"""Names, keys and storage locations of all job outputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.operators.indicators import LATER_BARS, STATE
from tickerloom.sources import files, schemas
from tickerloom.sources.connectors import (
    ConnectorTable,
    DocumentCollection,
    RelationalTable,
)
from tickerloom.sources.scratch import create_temp_folder
from tickerloom.sources.tables import FolderTable, IndexedTable, Partition, Table

_BAR_KEY = ("ticker", "date")


@dataclass(frozen=True)
class Catalog:
    """The tables of one deployment, each stored in a folder of the same name under ``root``.

    When connector options are set, the universe and prices are stored in a database instead (``jdbc``), the articles
    in a document store (``mongodb``) and the messages on a broker (``kafka``). Where a method takes
    ``initial``, those rows seed the folder table; see :class:`FolderTable`.

    Prices are hash-partitioned by ticker into ``buckets`` buckets, then partitioned by year. The article index is
    hash-partitioned by URL into the same number. More buckets improve partition pruning for jobs that read only a
    few tickers. The bucket count can be changed and takes effect on the next rewrite.
    """

    spark: SparkSession
    root: str
    jdbc: Mapping[str, str] | None = None
    mongodb: Mapping[str, str] | None = None
    kafka: Mapping[str, str] | None = None
    buckets: int = 8

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Catalog":
        """Create an empty catalog on shared storage that lasts until the application exits."""
        return cls(spark, create_temp_folder(spark))

    def universe(self) -> Table:
        """Return the universe table, with one row per coin that has both a quote and a profile."""
        return self._relational("ticker_universe", schemas.UNIVERSE, ["ticker"])

    def prices(self) -> Table:
        """Return the table of daily bars with their 15 indicators."""
        partitions = [
            Partition.by_hash("ticker", self.buckets),
            Partition("bar_year", "date", "year(date)"),
        ]
        return self._relational(
            "ticker_data",
            schemas.PRICES,
            _BAR_KEY,
            partitions,
            notes=(LATER_BARS, STATE),
        )

    def listings(self) -> FolderTable:
        """Return the table of screener listing names per ticker and refresh day."""
        return self.folder(
            "universe_listings", schemas.LISTINGS, ["ticker", "refresh_day"]
        )

    def universe_history(self) -> FolderTable:
        """Return the SCD Type 2 table of periods in which each ticker was listed under the same names."""
        return self.folder(
            "universe_history", schemas.UNIVERSE_HISTORY, ["ticker", "valid_from"]
        )

    def market_index(self) -> Table:
        """Return the table for the daily market-cap-weighted index of the screened tickers."""
        return self._relational("market_cap_index", schemas.MARKET_INDEX, ["date"])

    def snapshot(self, initial: DataFrame | None = None) -> Table:
        """Return the CSV snapshot of the tracked tickers' latest bars, used as the daily job's state between runs."""
        return self.folder("snapshot", schemas.BARS, _BAR_KEY, "csv", initial)

    def live_snapshot(self) -> Table:
        """Return the snapshot of each ticker's latest bars as last fetched, including corrections."""
        return self.folder("live_snapshot", schemas.FETCHED_BARS, _BAR_KEY)

    def bars(self) -> Table:
        """Return the table of validated bars, with one row per ticker and day."""
        return self.folder("bars", schemas.BARS, _BAR_KEY)

    def rejected_bars(self) -> Table:
        """Return the table of raw price rows that failed validation, with the rejection reason."""
        return self.folder("rejected_bars", schemas.REJECTED_BARS)

    def articles(self, initial: DataFrame | None = None) -> Table:
        """Return the article store, which holds JSON documents with null fields omitted."""
        if self.mongodb is None:
            partitions = [Partition.by_hash("news_url", self.buckets)]
            index = self.folder(
                "news_index",
                schemas.ARTICLE_INDEX,
                ["news_url"],
                "parquet",
                initial,
                partitions,
            )
            return IndexedTable(files.join(self.root, "news"), schemas.ARTICLES, index)
        options = {"collection": "news", "ignoreNullValues": "true", **self.mongodb}
        return DocumentCollection(
            self.spark, "mongodb", options, schemas.ARTICLES, ["news_url"]
        )

    def rejected_articles(self) -> Table:
        """Return the table of articles removed during compaction because they have no URL."""
        return self.folder("rejected_news", schemas.ARTICLES, ["news_id"], "json")

    def topic(self, initial: DataFrame | None = None) -> Table:
        """Return the topic to which keyed article messages are published."""
        if self.kafka is None:
            return self.folder("news_topic", schemas.RECORDS, ["key"], initial=initial)
        return ConnectorTable(
            self.spark, "kafka", self.kafka_options(), schemas.RECORDS, ["key"]
        )

    def kafka_options(self) -> dict[str, str]:
        """Return the Kafka options, with the topic set for both producers and consumers."""
        options = {"topic": "news_topic", **(self.kafka or {})}
        return {"subscribe": options["topic"], **options}

    def work_list(self) -> Table:
        """Return the work queue for downstream full-text fetching, with one row per published article."""
        return self.folder("news_work_list", schemas.WORK_LIST, ["news_id"])

    def rejected_messages(self) -> Table:
        """Return the dead-letter table of invalid article messages, with their topic partition and offset."""
        return self.folder(
            "rejected_messages",
            schemas.TOPIC_MESSAGES,
            ["topic_partition", "topic_offset"],
        )

    def crawl_progress(self) -> Table:
        """Return the table of page capture and article counts per tag and hour."""
        return self.folder(
            "crawl_progress", schemas.CRAWL_PROGRESS, ["tag", "hour_start"]
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return files.join(self.root, "checkpoints", stream_name)

    def folder(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        initial: DataFrame | None = None,
        partitions: Sequence[Partition] = (),
        notes: Sequence[str] = (),
    ) -> FolderTable:
        """Return the folder table ``name`` under the catalog root."""
        path = files.join(self.root, name)
        return FolderTable(
            self.spark, path, schema, keys, file_format, initial, partitions, notes
        )

    def _relational(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        partitions: Sequence[Partition] = (),
        notes: Sequence[str] = (),
    ) -> Table:
        if self.jdbc is None:
            return self.folder(name, schema, keys, partitions=partitions, notes=notes)
        shared_options = {
            key: value
            for key, value in self.jdbc.items()
            if not isinstance(value, Mapping)
        }
        options = {"dbtable": name, **shared_options, **self.jdbc.get(name, {})}
        return RelationalTable(self.spark, "jdbc", options, schema, keys)
