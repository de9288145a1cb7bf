"""Tables and topics in external systems, accessed through Spark connectors.

Options are passed to the connector unchanged, and its JAR must be on the classpath.
"""

from collections.abc import Iterator, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import Table

# SQLSTATE codes for a missing table in PostgreSQL, MySQL/ODBC and Spark's file sources, respectively.
_TABLE_NOT_FOUND_SQLSTATES = frozenset({"42P01", "42S02", "42K03"})


class ConnectorTable(Table):
    """A table backed by a Spark data source that provides its own schema, such as a Kafka topic.

    Rows are materialized to shared storage before they are written, so a plan can read the table it
    modifies and a retried task writes the same rows. However, each task commits independently: add a
    unique index on the target's key columns if task retries must not insert duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        options: Mapping[str, str],
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, schema, keys)
        self.source = source
        self.options = dict(options)

    def read(self) -> DataFrame:
        return (
            self._reader()
            .load()
            .select([F.col(field.name).cast(field.dataType) for field in self.schema])
        )

    def replace(self, df: DataFrame) -> DataFrame:
        return self._send(df, "overwrite")

    def append(self, df: DataFrame) -> DataFrame:
        return self._send(df, "append")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.source).options(**self.options)

    def _send(self, df: DataFrame, mode: str, **options: str) -> DataFrame:
        df = materialize(df.select(self.schema.names))
        df.write.format(self.source).options(**self.options).save(mode=mode, **options)
        return df


class RelationalTable(ConnectorTable):
    """A table in a database such as PostgreSQL, created on first write. Spark cannot update its rows."""

    def read(self) -> DataFrame:
        try:
            return super().read()
        except (AnalysisException, Py4JJavaError) as error:
            if _TABLE_NOT_FOUND_SQLSTATES.isdisjoint(_iter_sql_states(error)):
                raise
            return self.no_rows()


class DocumentCollection(ConnectorTable):
    """A schemaless collection, such as one in MongoDB, read with the declared schema."""

    def upsert(self, df: DataFrame) -> None:
        """Write only the given documents, replacing any existing document with the same key."""
        self._send(
            df,
            "append",
            operationType="replace",
            idFieldList=",".join(self.keys),
            upsertDocument="true",
        )

    def _reader(self) -> DataFrameReader:
        return super()._reader().schema(self.schema)


def _iter_sql_states(error: AnalysisException | Py4JJavaError) -> Iterator[str]:
    """Yield the SQLSTATE codes of an error and of the database errors in its cause chain."""
    if isinstance(error, AnalysisException):
        yield error.getSqlState()
        return
    cause = error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            yield cause.getSQLState()
        cause = cause.getCause()


def to_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the landing schema for topic messages."""
    return kafka_df.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a Kafka topic as a stream, starting from the earliest offset by default."""
    reader = (
        spark.readStream.format("kafka")
        .option("startingOffsets", "earliest")
        .options(**options)
    )
    return to_topic_messages(reader.load())
